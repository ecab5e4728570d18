"""Data repair queries: column removal, range checks, outlier clipping, imputation and high-value flags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.analytics.ledger import deduplicate_purchases
from burnish.operators import columns, enrichment, missing, outliers
from burnish.operators.duplicates import count_non_null
from burnish.operators.profiling import approximate_quantile
from burnish.operators.statistics import count_missing, compute_moments
from burnish.queries.inputs import PROFILE_MEASURES, PROFILE_SETTINGS, RECORD_SETTINGS
from burnish.schema import conform_to_schema, data_columns, create_small_dataframe
from burnish.session import run_concurrently
from burnish.settings import HIGH_VALUE_PERCENTILE, OUTLIER_STDDEV_THRESHOLD, Settings
from burnish.sources.tables import load, get_range_bounds
from burnish.storage import new_temp_path, report, save, materialize


def _load_profile_measures(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    ddl = ", ".join(["profile_no bigint", *[f"{name} double" for name in names]])
    return missing.null_non_finite(
        conform_to_schema(load(spark, data_dir, "shop_profiles"), ddl)
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two input tables without their empty and sparse columns, and return the decision for each column."""

    def prune_and_save(table: str, settings: Settings) -> list[tuple]:
        df = load(spark, data_dir, table)
        counts = count_missing(df, data_columns(df, settings.row_ids))
        pruned = columns.drop_sparse_columns(
            columns.drop_empty_columns(df, counts), settings.missing_threshold, counts
        )
        save(pruned, new_temp_path(spark, table))
        decisions = dict.fromkeys(counts.empty(), "empty") | dict.fromkeys(
            pruned.columns, "kept"
        )
        return [
            (table, c, null_count, counts.share(c), decisions.get(c, "sparse"))
            for c, null_count in counts.nulls.items()
        ]

    record_decisions, profile_decisions = run_concurrently(
        spark,
        partial(prune_and_save, "customer_records", RECORD_SETTINGS),
        partial(prune_and_save, "shop_profiles", PROFILE_SETTINGS),
    )
    ddl = "input_name string, field_name string, null_count bigint, null_share double, decision string"
    return create_small_dataframe(spark, record_decisions + profile_decisions, ddl)


def remove_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer records after dropping the default PII columns and three additional ones."""
    records = load(spark, data_dir, "customer_records")
    redacted = columns.remove_pii_columns(records, ["notes", "fax", "passport_no"])
    report(
        spark,
        "removed_columns",
        [name for name in records.columns if name not in redacted.columns],
    )
    return save(
        missing.null_non_finite(redacted), new_temp_path(spark, "published")
    ).table


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set profile measures that violate a range rule to null and count the violations per row."""
    measures = missing.null_non_finite(
        load(spark, data_dir, "shop_profiles").select("profile_no", *PROFILE_MEASURES)
    )
    ranges = get_range_bounds(load(spark, data_dir, "range_rules"), PROFILE_MEASURES)
    return outliers.null_out_of_range(measures, ranges, count_as="violation_count")


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip profile measures to three standard deviations from the mean, and report the bounds and counts."""
    names = (*PROFILE_MEASURES, "app_minutes", "terms_version")
    measures = _load_profile_measures(spark, data_dir, *names)
    moments = compute_moments(measures, names)
    outlier_counts = outliers.count_outliers(measures, moments)
    metrics = {
        n: {
            "bounds": moments[n].bounds(OUTLIER_STDDEV_THRESHOLD),
            "clipped": outlier_counts.get(n, 0),
        }
        for n in names
    }
    report(spark, "clipping", metrics)
    return outliers.clip_outliers(measures, moments=moments, count_as="clipped_count")


def iterative_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipping bounds robust to extreme values by iterating the three-sigma rule until convergence."""
    names = ("age", "login_count", "session_minutes", "credit_balance")
    bounds = outliers.compute_converged_bounds(
        load(spark, data_dir, "shop_profiles"), names
    )
    return create_small_dataframe(
        spark,
        [
            (name, b.iterations, b.kept, b.discarded, b.lower, b.upper)
            for name, b in bounds.items()
        ],
        """field_name string, round_count int, kept_count bigint, discarded_count bigint,
           lower_bound double, upper_bound double""",
    )


def missingness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles with a flag per incomplete column, and return seven flags and each row's missing count."""
    profiles = load(spark, data_dir, "shop_profiles")
    flagged = save(
        missing.add_missingness_flags(profiles), new_temp_path(spark, "flagged")
    ).table
    flagged_columns = (
        "country",
        "city",
        "age",
        "login_count",
        "session_minutes",
        "credit_balance",
        "app_minutes",
    )
    flags_ddl = ", ".join(
        f"{missing.missing_flag_name(name)} boolean" for name in flagged_columns
    )
    names = data_columns(profiles, PROFILE_SETTINGS.row_ids)
    with_counts = flagged.withColumn(
        "missing_count", len(names) - count_non_null(flagged, names)
    )
    return conform_to_schema(
        with_counts, f"profile_no bigint, {flags_ddl}, missing_count int"
    ).fillna(False)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute five profile measures with each strategy: median, mean, mode and constant."""
    names = ("age", "login_count", "session_minutes", "credit_balance", "legacy_score")
    measures = _load_profile_measures(spark, data_dir, *names)
    fill_values = run_concurrently(
        spark,
        *[
            partial(missing.numeric_fills, measures, names, s)
            for s in missing.IMPUTATION_STRATEGIES
        ],
    )
    strategy_structs = [
        F.struct(
            F.lit(strategy),
            F.array(*[F.lit(values[name]).cast("double") for name in names]),
        )
        for strategy, values in zip(missing.IMPUTATION_STRATEGIES, fill_values)
    ]
    exploded = measures.select(
        "*", F.inline(F.array(*strategy_structs)).alias("strategy", "fills")
    )
    imputed_columns = [
        F.coalesce(name, F.col("fills")[index]).alias(name)
        for index, name in enumerate(names)
    ]
    return exploded.select("profile_no", "strategy", *imputed_columns)


def impute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute text columns of customer records with their mode, and a copy of `tier` with a constant."""
    records = load(spark, data_dir, "customer_records").selectExpr(
        "record_no",
        "customer_id",
        "email",
        "country",
        "tier",
        "notes",
        "fax",
        "tier AS tier_constant",
    )
    modes = missing.compute_text_fill_values(
        records, ["country", "tier", "notes", "fax"]
    )
    return missing.fill_missing(
        records,
        modes
        | missing.compute_text_fill_values(records, ["tier_constant"], "unassigned"),
    )


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases whose amount is at or above the exact 99th percentile."""
    amounts = materialize(
        deduplicate_purchases(load(spark, data_dir, "purchases"), "amount")
    )
    return _flag_high_value(
        amounts,
        "amount",
        enrichment.compute_percentile_threshold(amounts, "amount", 0.99),
    )


def approx_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute revenue and flag high values using approximate quantiles, each computed in a single pass."""
    revenue = missing.add_missingness_flags(
        load(spark, data_dir, "customer_records"), ["revenue"]
    )
    revenue = revenue.selectExpr(
        "record_no", "revenue_was_missing AS was_missing", "revenue"
    )
    imputed = missing.fill_missing(
        revenue, {"revenue": approximate_quantile(revenue, "revenue", 0.5)}
    )
    return _flag_high_value(
        imputed,
        "revenue",
        approximate_quantile(imputed, "revenue", HIGH_VALUE_PERCENTILE),
    )


def _flag_high_value(df: DataFrame, name: str, threshold: float | None) -> DataFrame:
    is_high_value = enrichment.meets_threshold(F.col(name), threshold)
    return df.withColumns(
        {"threshold": F.lit(threshold).cast("double"), "is_high_value": is_high_value}
    )
