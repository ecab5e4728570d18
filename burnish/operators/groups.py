"""Skew-resistant group operations.

A window partitioned by a key sends all of that key's rows to one task. These operators
produce the same results while spreading large groups across tasks.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnish.schema import column, quoted
from burnish.session import get_shuffle_partitions

_GROUP_COLUMNS = ("_group_hash", "_group")
_SLICES_PER_TASK = 4
_MIN_SLICES = 32
_ROWS_WORTH_A_SLICE = 100_000
_SAMPLED_ROWS_PER_SLICE = 16


def _slice_count(df: DataFrame) -> int:
    return _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _struct(names: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(map(quoted, names)) or 0})")


def _add_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the keys as a struct for null-safe joins, plus its hash, which is much faster to sort by."""
    return df.withColumns(
        {"_group_hash": F.xxhash64(_struct(keys)), "_group": _struct(keys)}
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by `order_by`, with any `aggregates` added as columns.

    Partial aggregation reduces each task's rows to one per group before the shuffle, so hot keys cause no skew.
    """
    return _select_row_per_group(df, keys, F.min_by, order_by, aggregates)


def last_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Like `first_per_group`, but return the last row of each group. Nulls sort first."""
    return _select_row_per_group(df, keys, F.max_by, order_by, aggregates)


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence,
    select_fn: Callable,
    order_by: Sequence,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # groupBy already returns the key columns, so leave them out of the struct to avoid shuffling them twice.
    key_names = [key for key in keys if isinstance(key, str)]
    row_columns = [name for name in df.columns if name not in aggregates]
    selected_row = select_fn(
        _struct([name for name in row_columns if name not in key_names]),
        F.struct(*order_by),
    )
    key_exprs = [column(key) if isinstance(key, str) else key for key in keys]
    # This is a sort-based aggregation. IDs share long prefixes, so a leading hash speeds up the sort.
    grouped_df = df.groupBy(F.xxhash64(*key_exprs), *key_exprs).agg(
        selected_row.alias("_winner"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    select_exprs = [
        quoted(name) if name in key_names else f"_winner.{quoted(name)}"
        for name in row_columns
    ]
    return grouped_df.selectExpr(*select_exprs, *map(quoted, aggregates))


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, specified as `name=(function, input)`.

    The function must be able to merge its own partial results, as sum, min, max and bool_and can.
    Groups are salted by `row_id`, so the window processes only one partial result per salt. The
    results are joined back on key and salt.
    """
    salted_df = _add_group_key(df, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(column(row_id)), F.lit(_slice_count(df)))
    )
    partial_df = salted_df.groupBy(*_GROUP_COLUMNS, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(*_GROUP_COLUMNS)
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(column(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [*_GROUP_COLUMNS, "_salt"], "left").drop(
        *_GROUP_COLUMNS, "_salt"
    )


class OrderedGroups:
    """Skew-resistant row number, lag, lead and forward fill over ordered groups.

    Groups too large for one task are range-partitioned on `order_by` into slices of similar size.
    Window functions run within each slice and are then adjusted using a summary with one row per
    slice. Sampling identifies the large groups and their cut points; it affects only load balancing,
    never the result. `order_by` must be unique within a group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys, self._order_by = keys, order_by
        self._place = F.struct(
            F.xxhash64(_struct(keys)).alias("group"), _struct(order_by).alias("order")
        )
        sort_keys_df = df.select(self._place.alias("place"))
        row_count = max(df.count(), 1)
        num_slices = min(
            _slice_count(df), max(_MIN_SLICES, row_count // _ROWS_WORTH_A_SLICE)
        )
        fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / row_count)
        sample_df = sort_keys_df.sample(fraction, seed=0).select(
            F.sort_array(F.collect_list("place")).alias("places")
        )

        def is_cut_point(sort_key: Column, i: Column) -> Column:
            slice_start = F.get("places", i - _SAMPLED_ROWS_PER_SLICE)
            return (i % _SAMPLED_ROWS_PER_SLICE == 0) & (
                slice_start["group"] == sort_key["group"]
            )

        cut_points_df = sample_df.select(F.filter("places", is_cut_point).alias("cuts"))
        # Collect the cut points to the driver so that a retried task cannot draw a different sample.
        cut_points_table = cut_points_df.toArrow()
        self._cut_groups = pc.struct_field(
            pc.list_flatten(cut_points_table["cuts"]), "group"
        ).to_pylist()
        # A scalar subquery is evaluated once. A literal with thousands of cut points would overload the planner.
        self._cuts = df.sparkSession.createDataFrame(
            cut_points_table, cut_points_df.schema
        ).scalar()

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Flag rows of split groups in `_is_cut` and assign their `_slice` by binary search over the cut points."""
        is_split = F.col("_group_hash").isin(set(self._cut_groups))
        slice_index = F.col("_slice")
        df = _add_group_key(df, self._keys).withColumns(
            {"_place": self._place, "_is_cut": is_split, "_slice": F.lit(0)}
        )
        for power in reversed(range(len(self._cut_groups).bit_length())):
            # The optimiser traces join keys back through every step, so each use of `slice_index` multiplies its work.
            reached_cut_point = F.col("_is_cut") & (
                F.get(self._cuts, slice_index + (2**power - 1)) <= F.col("_place")
            )
            df = df.withColumn(
                "_slice", slice_index + F.when(reached_cut_point, 2**power).otherwise(0)
            )
        return df.drop("_place")

    def annotate(
        self,
        df: DataFrame,
        number: str | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add a 1-based row number (`number`), lag columns (`previous`) and lead columns (`following`).

        Values in `latest` are forward-filled from the last non-null value, including the current row.
        `df` must be the DataFrame used to compute the cut points, or a subset of its rows.
        """
        # The last key is always true. It avoids Spark's single-partition warning when there are no group keys.
        summary_window = Window.partitionBy(
            *_GROUP_COLUMNS, F.col("_slice") >= 0
        ).orderBy("_slice")
        slice_window = Window.partitionBy(*_GROUP_COLUMNS, "_slice").orderBy(
            *map(column, self._order_by)
        )
        local_exprs = {}
        carry_exprs = {}
        adjusted_exprs = {}
        if number:
            local_exprs[number] = F.row_number().over(slice_window).cast("bigint")
            carry_exprs[number] = F.sum(F.count("*")).over(summary_window) - F.count(
                "*"
            )
            adjusted_exprs[number] = local_exprs[number] + F.coalesce(
                F.col("_carried")[number], F.lit(0)
            )
        for values, offset_fn, boundary_fn in (
            (previous, F.lag, F.max_by),
            (following, F.lead, F.min_by),
        ):
            for name, value in (values or {}).items():
                # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this slice.
                wrapped = F.struct(value.alias("value"))
                local_exprs[name] = offset_fn(value).over(slice_window)
                carry_exprs[name] = offset_fn(
                    boundary_fn(wrapped, _struct(self._order_by))
                ).over(summary_window)
                adjusted_exprs[name] = F.coalesce(
                    offset_fn(wrapped).over(slice_window), F.col("_carried")[name]
                )["value"]
        for name, value in (latest or {}).items():
            local_exprs[name] = F.last(value, ignorenulls=True).over(slice_window)
            last_in_slice = F.max_by(
                value, F.when(value.isNotNull(), _struct(self._order_by))
            )
            preceding_slices = summary_window.rowsBetween(Window.unboundedPreceding, -1)
            carry_exprs[name] = F.last(last_in_slice, ignorenulls=True).over(
                preceding_slices
            )
            adjusted_exprs[name] = F.coalesce(
                local_exprs[name], F.col("_carried")[name]
            )

        sliced_df = self._sliced(df)
        if self._cut_groups:
            summary_df = (
                sliced_df.where("_is_cut")
                .groupBy(*_GROUP_COLUMNS, "_slice")
                .agg(
                    F.struct(
                        *[value.alias(name) for name, value in carry_exprs.items()]
                    ).alias("_carried")
                )
            )
            # Safe to broadcast: each cut point adds at most two summary rows, regardless of table size.
            sliced_df = sliced_df.join(
                F.broadcast(summary_df), [*_GROUP_COLUMNS, "_slice"], "left"
            )
        annotated_df = sliced_df.withColumns(
            adjusted_exprs if self._cut_groups else local_exprs
        )
        return annotated_df.drop(*_GROUP_COLUMNS, "_is_cut", "_slice", "_carried")


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or within each group of `keys`."""
    return OrderedGroups(df, keys, order_by).annotate(df, number=name)
