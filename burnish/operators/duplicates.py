"""Deduplication of rows and customer records.

Every operator uses partial aggregation, so duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.hashing import fingerprint, is_comparable
from burnish.functions.numbers import count_true
from burnish.functions.text import match_key
from burnish.operators.groups import first_per_group
from burnish.operators.missing import null_non_finite
from burnish.schema import (
    column,
    data_columns,
    quoted,
    resolve_row_id_columns,
    finite_or_null,
)

_BITS_PER_MASK = 63


def _row_order(df: DataFrame, row_ids: Sequence[str]) -> list[Column]:
    """Return the sort keys: the row ids or, if there are none, a row hash for deterministic ordering."""
    return [column(name) for name in row_ids] or [fingerprint(df.schema)]


def drop_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    row_ids: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `row_ids`. Nulls compare as equal.

    `keys` defaults to all data columns. `count_as` names an output column for each group's row count.
    """
    df, row_ids = null_non_finite(df), resolve_row_id_columns(df, row_ids)
    keys = data_columns(df, row_ids) if keys is None else list(keys)
    aggregates = {count_as: F.count("*")} if count_as else {}
    non_key_cols = [name for name in df.columns if name not in keys]
    non_comparable_keys = [
        name for name in keys if not is_comparable(df.schema[name].dataType)
    ]

    if (
        keys
        and not non_comparable_keys
        and (not non_key_cols or (len(non_key_cols) == 1 and non_key_cols == row_ids))
    ):
        # The key covers all data columns, so a hash aggregate is enough and no sort is needed.
        min_exprs = [F.min(column(name)).alias(name) for name in non_key_cols]
        grouped_df = df.groupBy(*map(column, keys)).agg(
            F.count("*").alias(count_as or "_copies"), *min_exprs
        )
        return grouped_df.selectExpr(*map(quoted, [*df.columns, *aggregates]))
    key_exprs = [
        F.to_json(column(name)) if name in non_comparable_keys else name
        for name in keys
    ]
    return first_per_group(
        df, key_exprs or [F.lit("")], _row_order(df, row_ids), **aggregates
    )


def count_surplus_rows(
    df: DataFrame, columns: Sequence[str], *conditions: Column
) -> list[int]:
    """Return the duplicate count on `columns`, followed by the row count for each condition on those columns.

    First occurrences do not count as duplicates. Conditions are packed into bitmasks alongside
    the row hash, so all counts come from a single scan.
    """
    bitmasks = {
        f"marks_{index}": sum(
            F.when(condition, 1 << bit).otherwise(0).cast("bigint")
            for bit, condition in enumerate(batch)
        )
        for index, batch in enumerate(batched(conditions, _BITS_PER_MASK))
    }
    row_hash = fingerprint(df.schema[name] for name in columns).alias("digest")
    hashed_df = null_non_finite(df).select(
        row_hash, *[mask.alias(name) for name, mask in bitmasks.items()]
    )
    counts_df = hashed_df.groupBy("digest.high", "digest.low", *bitmasks).count()
    condition_counts = [
        f"count * getbit(marks_{i // _BITS_PER_MASK}, {i % _BITS_PER_MASK})"
        for i in range(len(conditions))
    ]
    return list(
        counts_df.selectExpr(
            *[f"ifnull(sum({expr}), 0)" for expr in ["count - 1", *condition_counts]]
        ).first()
    )


def count_non_null(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the non-null values in `columns` for each row, treating non-finite numbers as null."""
    return count_true(F.isnotnull(finite_or_null(df, name)) for name in columns)


def build_business_key(key_group: Sequence[str]) -> Column:
    """Concatenate a key group's normalised values into one string, or null if all of them are blank."""
    parts = [
        F.ifnull(match_key(column(name).cast("string")), F.lit(""))
        for name in key_group
    ]
    # Normalised text contains no tabs, so a tab is a safe delimiter.
    return F.nullif(F.concat_ws("\t", *parts), F.lit("\t" * (len(key_group) - 1)))


def removed_count_name(key_group: Sequence[str]) -> str:
    """Return the name of the column in which `keep_most_complete` counts rows removed by a key group."""
    return "_removed_by_" + "_".join(key_group)


def keep_most_complete(
    df: DataFrame,
    key_groups: Sequence[Sequence[str]],
    row_ids: Sequence[str] = (),
    count_removed: bool = False,
    drop_repeats: bool = False,
) -> DataFrame:
    """Deduplicate on each key group in turn, keeping the row with the most non-null values.

    Keys ignore case and spacing, ties go to the first row, and rows with a blank key are all
    kept. Key groups that reference a missing column are skipped. With `count_removed`, each group
    adds a metadata column whose sum is the number of rows it removed. `drop_repeats` is
    equivalent to running `drop_duplicate_rows` first, but avoids the extra shuffle.
    """
    row_ids, count_cols = resolve_row_id_columns(df, row_ids), []
    columns, key_groups = data_columns(df, row_ids), [
        key_group for key_group in key_groups if set(key_group) <= set(df.columns)
    ]
    if not key_groups:
        return drop_duplicate_rows(df, row_ids=row_ids) if drop_repeats else df

    ranked_df = df.withColumn(
        "_rank", F.struct(-count_non_null(df, columns), *_row_order(df, row_ids))
    )
    # Group rows with a blank key by a fallback key, so that the table is scanned only once.
    fallback_key = (
        fingerprint(df.schema[name] for name in columns)
        if drop_repeats
        else F.col("_rank")
    )
    for key_group in key_groups:
        aggregates = {name: F.sum(column(name)) for name in count_cols}
        if count_removed:
            aggregates[removed_count_name(key_group)] = F.count("*") - 1
        count_cols = list(aggregates)
        keyed_df = ranked_df.withColumn("_key", build_business_key(key_group))
        is_blank = F.col("_key").isNull()
        if row_ids or drop_repeats:
            ranked_df = first_per_group(
                keyed_df,
                ["_key", F.when(is_blank, fallback_key)],
                ["_rank"],
                **aggregates,
            )
        else:
            deduplicated_df = first_per_group(
                keyed_df.where(~is_blank), ["_key"], ["_rank"], **aggregates
            )
            ranked_df = deduplicated_df.unionByName(
                keyed_df.where(is_blank), allowMissingColumns=True
            )
    return ranked_df.drop("_key", "_rank")
