"""The full medallion preset, for string-typed contact data from multiple source systems.

Bronze standardises text and adds lineage. Silver flattens JSON, conforms values, deduplicates
customers, applies range rules and quarantines incomplete rows. Gold adds customer analytics.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burnish.analytics.cohorts import add_cohort_features
from burnish.analytics.dimensions import (
    add_dimension_keys,
    build_date_dimension,
    build_dimension,
)
from burnish.analytics.periods import aggregate_periods
from burnish.analytics.quality import add_quality_score
from burnish.analytics.value import add_buyer_features, build_buyer_features
from burnish.functions.hashing import fingerprint
from burnish.operators import nested
from burnish.operators.casting import cast_values, normalize_time_zones
from burnish.operators.columns import standardize_column_names
from burnish.operators.duplicates import (
    build_business_key,
    count_non_null,
    keep_most_complete,
)
from burnish.operators.groups import add_group_aggregates
from burnish.operators.labels import build_label_table, standardize_labels
from burnish.operators.lineage import add_row_hash, add_row_numbers, stamp_source
from burnish.operators.missing import (
    add_missingness_flags,
    missing_flag_name,
    null_non_finite,
)
from burnish.operators.outliers import null_out_of_range
from burnish.operators.quarantine import quarantine_reason, split_incomplete
from burnish.operators.statistics import MissingCounts, count_missing
from burnish.operators.text import (
    normalize_email,
    normalize_phones,
    parse_currency,
    standardize_text,
)
from burnish.plans import recipes
from burnish.plans.layers import Preset
from burnish.plans.run import Run
from burnish.schema import (
    column,
    data_columns,
    get_numeric_columns,
    get_existing_columns,
    get_string_columns,
)
from burnish.session import run_concurrently
from burnish.settings import PII_NAMES, Settings
from burnish.storage import Scratch, materialize

CUSTOMER_DIMENSIONS = {"customer": "customer_id", "country": "country"}


def build_full_preset(
    labels: DataFrame | None = None, purchases: DataFrame | None = None
) -> Preset:
    """Build the full preset. `labels` overrides `settings.label_maps`; `purchases` is a side input to the gold layer."""
    build_silver = partial(_build_silver, labels=labels)
    build_gold = partial(_build_gold, purchases=purchases)
    return Preset(
        "full",
        _build_bronze,
        build_silver,
        build_gold,
        lineage=True,
        side_inputs={"silver": labels, "gold": purchases},
    )


def _standardize(run: Run) -> None:
    run.apply(
        standardize_text,
        get_string_columns(run.table, run.settings.row_ids),
        run.settings.null_tokens,
    )
    run.apply(null_non_finite)


def _build_bronze(run: Run) -> None:
    settings = run.settings
    run.apply(standardize_column_names, settings.column_aliases)
    run.apply(add_row_numbers, settings.row_ids)
    _standardize(run)
    run.apply(stamp_source, settings.source_system, settings.as_of)
    run.apply(add_row_hash, settings.row_ids)


def _flatten(run: Run) -> tuple[list[str], list[str]]:
    """Flatten the nested columns.

    Returns the new columns known to be dense, and the source and flattened columns that may
    contain nested PII.
    """
    settings = run.settings
    pii_keys = [*PII_NAMES, *run.settings.extra_pii_columns]
    candidate_columns = (
        nested.detect_nested_columns(run.table)
        if settings.json_columns is None
        else settings.json_columns
    )
    nested_columns = get_existing_columns(run.table, candidate_columns)
    row_count = run.table.count()
    dense_columns = []
    pii_columns = []
    # Skip JSON leaves that would later be dropped as sparse. This also bounds the number of columns.
    min_non_null = max(1, row_count - int(row_count * settings.missing_threshold))
    for name in nested_columns:
        if isinstance(run.table.schema[name].dataType, StructType):
            pii_columns += nested.find_pii_struct_columns(run.table, name, pii_keys)
            run.apply(nested.flatten_struct, name)
        else:
            leaves = nested.discover_leaves(run.table, name, min_non_null, pii_keys)
            leaf_columns = nested.resolve_leaf_column_names(
                run.table, name, [leaf.name for leaf in leaves]
            )
            dense_columns += leaf_columns
            pii_columns += [
                leaf_column
                for leaf_column, leaf in zip(leaf_columns, leaves)
                if leaf.personal
            ]
            run.apply(nested.add_leaves, name, leaves)
    return dense_columns, nested_columns + pii_columns


def _conform(
    run: Run, labels: DataFrame | None, dense_columns: Sequence[str]
) -> MissingCounts:
    """Standardise currency values, phone numbers and labels, and drop unusable columns. Returns the missing counts."""
    settings = run.settings
    run.apply(parse_currency, settings.currency_columns)
    run.apply(normalize_phones, settings.phone_columns, settings.phone_country_code)
    # Keep required columns even if sparse; otherwise rows missing those values could not be quarantined.
    missing_counts = count_missing(
        run.table,
        data_columns(
            run.table, [*settings.row_ids, *settings.required_columns, *dense_columns]
        ),
    )
    if labels is None:
        labels = build_label_table(run.table.sparkSession, settings.label_maps)
    run.apply(standardize_labels, labels)
    recipes.drop_unusable_columns(run, missing_counts)
    return missing_counts


def _apply_range_rules(df: DataFrame, settings: Settings) -> DataFrame:
    numeric_columns = get_numeric_columns(df, settings.row_ids)
    return null_out_of_range(
        df,
        {
            name: rule
            for name, rule in settings.numeric_ranges.items()
            if name in numeric_columns
        },
    )


def _build_silver(run: Run, labels: DataFrame | None) -> dict[str, DataFrame]:
    settings = run.settings
    dense_columns, pii_columns = _flatten(run)
    missing_counts = _conform(run, labels, dense_columns)
    if settings.duplicate_keys is not None:
        recipes.deduplicate(run)
    run.apply(
        keep_most_complete,
        settings.business_keys,
        settings.row_ids,
        drop_repeats=True,
        keeps_rows=False,
    )
    run.apply(normalize_email)
    run.table = run.table.drop(*pii_columns)
    recipes.remove_pii_and_cast(run)
    run.apply(
        normalize_time_zones,
        settings.columns_declared_as("timestamp"),
        settings.timezone,
    )
    run.apply(_apply_range_rules, settings)
    run.apply(
        add_missingness_flags,
        [name for name in run.data_columns() if name not in settings.required_columns],
    )
    dropped_columns = [
        name for name in settings.quality_columns if name not in run.table.columns
    ]
    run.table = run.table.withColumns(
        {missing_flag_name(name): F.lit(True) for name in dropped_columns}
    )
    run.table, quarantine_df = split_incomplete(run.table, settings.required_columns)
    recipes.clip_and_impute(run, missing_counts)
    return {"quarantine": quarantine_df}


def _build_gold(run: Run, purchases: DataFrame | None) -> dict[str, DataFrame]:
    settings = run.settings
    _, buyer_features = run_concurrently(
        run.table.sparkSession,
        lambda: recipes.enrich(run),
        lambda: (
            None
            if purchases is None
            else build_buyer_features(purchases, settings.as_of, run.scratch)
        ),
    )
    run.apply(add_quality_score, settings.quality_columns)
    natural_keys = {
        name: natural_key
        for name, natural_key in CUSTOMER_DIMENSIONS.items()
        if natural_key in run.table.columns
    }
    side_tables = {
        f"dim_{name}": build_dimension(run.table, name, natural_key)
        for name, natural_key in natural_keys.items()
    }
    has_signup_date = "signup_date" in run.table.columns
    run.apply(
        add_dimension_keys, natural_keys, "signup_date" if has_signup_date else None
    )
    if has_signup_date:
        side_tables["dim_date"] = build_date_dimension(run.table, "signup_date")
        run.apply(add_cohort_features, settings.as_of)
    if purchases is not None:
        run.apply(add_buyer_features, buyer_features)
        side_tables["period_aggregates"] = aggregate_periods(
            purchases, by=get_existing_columns(purchases, ["channel"])
        )
    return side_tables


def _select_reconciliation_columns(run: Run, keys: Mapping[str, Column]) -> DataFrame:
    """Select each conformed row's ID, non-null count, quarantine reason and deduplication `keys`."""
    df, settings = run.table, run.settings
    keyed_df = df.withColumns(
        {"_filled": count_non_null(df, run.data_columns()), **keys}
    )
    range_checked_df = _apply_range_rules(
        cast_values(keyed_df, settings.column_types, settings.date_formats), settings
    )
    reason = quarantine_reason(range_checked_df, settings.required_columns).alias(
        "_reason"
    )
    return range_checked_df.select(
        *settings.row_ids, "_filled", reason, *map(column, keys)
    )


def _mark_duplicates(
    df: DataFrame, row_id: str, key: str, priority: Column
) -> DataFrame:
    """Mark duplicates by `key` among rows with a null `fate`, setting their `fate` to the key's name.

    The row with the highest `priority` survives, with ties broken by the lowest row ID.
    """
    is_candidate = F.col("fate").isNull() & column(key).isNotNull()
    df = add_group_aggregates(
        df,
        [key],
        row_id,
        _best=(F.min, F.when(is_candidate, F.struct(-priority, column(row_id)))),
    )
    survivor_id = F.when(is_candidate, F.nullif(F.col("_best")[row_id], column(row_id)))
    outcome_columns = {
        "fate": F.when(survivor_id.isNotNull(), key),
        "replaced_by": survivor_id,
    }
    return df.withColumns(
        {name: F.coalesce(name, value) for name, value in outcome_columns.items()}
    ).drop("_best")


def reconcile_rows(
    raw_df: DataFrame, settings: Settings, labels: DataFrame | None = None
) -> DataFrame:
    """Report the outcome of every raw row in the silver build. Requires exactly one row ID column.

    `fate` is kept, quarantined (see quarantine_reason), exact_duplicate, or <key columns>_duplicate.
    For duplicates, replaced_by is the ID of the row retained in that step. Only keys and hashes are shuffled.
    """
    (row_id,) = settings.row_ids
    with Scratch(raw_df.sparkSession) as scratch:
        run = Run(raw_df, settings, scratch)
        run.apply(standardize_column_names, settings.column_aliases)
        _standardize(run)
        run.stage()
        dense_columns, _ = _flatten(run)
        _conform(run, labels, dense_columns)
        columns = run.data_columns()
        content_hash = fingerprint(
            run.table.schema[name] for name in settings.duplicate_keys or columns
        )
        business_keys = [
            key_columns
            for key_columns in settings.business_keys
            if set(key_columns) <= set(columns)
        ]
        keys = {
            "_".join([*key_columns, "duplicate"]): build_business_key(key_columns)
            for key_columns in business_keys
        }
        null_outcome_columns = {
            "fate": F.lit(None).cast("string"),
            "replaced_by": F.when(F.lit(False), column(row_id)),
        }
        outcomes_df = _select_reconciliation_columns(
            run, {"exact_duplicate": content_hash, **keys}
        ).withColumns(null_outcome_columns)
        *earlier_steps, last_step = [
            ("exact_duplicate", F.lit(0)),
            *[(key, F.col("_filled")) for key in keys],
        ]
        # Each step reads its input twice, so materialise the narrow table between steps.
        for key, priority in earlier_steps:
            outcomes_df = _mark_duplicates(
                scratch.stage(outcomes_df).table, row_id, key, priority
            ).drop(key)
        outcomes_df = _mark_duplicates(materialize(outcomes_df), row_id, *last_step)
    return outcomes_df.select(
        row_id,
        F.coalesce(
            "fate", F.nvl2("_reason", F.lit("quarantined"), F.lit("kept"))
        ).alias("fate"),
        "replaced_by",
        F.when(F.col("fate").isNull(), F.col("_reason")).alias("quarantine_reason"),
    )
