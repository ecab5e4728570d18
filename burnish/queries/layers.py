"""Bronze, silver and gold queries: core layers for customer records and full layers for CRM contacts."""

from dataclasses import replace
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.plans.full_layers import build_full_preset, reconcile_rows
from burnish.plans.layers import Layer, build_layers
from burnish.queries.inputs import (
    CLEAN_RECORD_SCHEMA,
    CONTACT_COLUMNS,
    CONTACT_SETTINGS,
    ENRICHMENT_SCHEMA,
    RECORD_SETTINGS,
)
from burnish.schema import conform_to_schema, data_columns, create_small_dataframe
from burnish.session import run_concurrently
from burnish.settings import Settings
from burnish.sources.tables import load, get_range_bounds, get_table_path
from burnish.storage import new_temp_path


def _build_core_layers(
    spark: SparkSession, data_dir: str, level: str | None
) -> dict[str, Layer]:
    return build_layers(
        spark,
        get_table_path(data_dir, "customer_records"),
        level,
        new_temp_path(spark, "layers"),
        RECORD_SETTINGS,
    )


def bronze_core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core bronze from customer records: normalise column names and trim text, keeping all rows and columns."""
    return _build_core_layers(spark, data_dir, "bronze")["bronze"].table


def silver_core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core silver from bronze: deduplicate, cast types, clip outliers, impute nulls and drop PII columns."""
    return conform_to_schema(
        _build_core_layers(spark, data_dir, "silver")["silver"].table,
        CLEAN_RECORD_SCHEMA,
    )


def gold_core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core gold from silver: uppercase the country and add tenure, age bucket and a high-value flag."""
    return conform_to_schema(
        _build_core_layers(spark, data_dir, "gold")["gold"].table,
        f"{CLEAN_RECORD_SCHEMA}, {ENRICHMENT_SCHEMA}",
    )


def build_to_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-layer row and column counts for a build up to silver and a build to the default level."""
    builds = run_concurrently(
        spark,
        *[
            partial(_build_core_layers, spark, data_dir, level)
            for level in (" Silver ", None)
        ],
    )
    return create_small_dataframe(
        spark,
        [
            (
                list(layers)[-1],
                name,
                layer.rows,
                len(data_columns(layer.table, RECORD_SETTINGS.row_ids)),
            )
            for layers in builds
            for name, layer in layers.items()
        ],
        "target_level string, level_name string, row_count bigint, column_count int",
    )


def build_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest layer of a build whose level, thresholds, key, date formats and types are configured in YAML."""
    with resources.as_file(
        resources.files(__package__) / "lenient_silver.yaml"
    ) as path:
        settings = replace(
            Settings.from_file(path), layers_dir=new_temp_path(spark, "layers")
        )
    *_, (level, layer) = build_layers(
        spark, get_table_path(data_dir, "customer_records"), settings=settings
    ).items()
    layer_df = conform_to_schema(layer.table, f"{CLEAN_RECORD_SCHEMA}, notes string")
    return layer_df.select(
        "record_no", F.lit(level).alias("level_name"), *layer_df.columns[1:]
    )


def _load_contact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "label_maps").where(
        "field_name IN ('country', 'tier')"
    )


def _build_full_layer(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    ranges = (
        {}
        if level == "bronze"
        else get_range_bounds(load(spark, data_dir, "range_rules"), ["age", "revenue"])
    )
    preset = build_full_preset(
        _load_contact_labels(spark, data_dir), load(spark, data_dir, "purchases")
    )
    settings = replace(CONTACT_SETTINGS, numeric_ranges=ranges)
    layers_dir = new_temp_path(spark, "layers")
    return build_layers(
        spark,
        get_table_path(data_dir, "crm_contacts"),
        level,
        layers_dir,
        settings,
        preset,
    )[level].table


def bronze_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full bronze: contacts with canonical column names, repaired text, standardised nulls and lineage columns."""
    return _build_full_layer(spark, data_dir, "bronze").selectExpr(
        "contact_no",
        *[CONTACT_SETTINGS.column_aliases.get(name, name) for name in CONTACT_COLUMNS],
        "_source_file AS source_file",
        "_source_system AS source_system",
        "_ingested_at AS ingested_at",
        "_row_number AS row_no",
        "_row_hash AS row_hash",
    )


def silver_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full silver: one conformed, typed and cleaned contact per customer. Incomplete contacts are quarantined."""
    return conform_to_schema(
        _build_full_layer(spark, data_dir, "silver"),
        """contact_no bigint, customer_id string, full_name string, email string, phone string,
           signup_date timestamp_ntz, country string, age double, revenue double, is_active boolean, tier string,
           extras_address_city string, age_was_missing boolean, revenue_was_missing boolean,
           tier_was_missing boolean""",
    )


def gold_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full gold: one row per customer with tenure, value, RFM scores, segment, data quality score and cohort."""
    gold_df = conform_to_schema(
        _build_full_layer(spark, data_dir, "gold"),
        """contact_no bigint, customer_id string, customer_key string, country string, revenue double,
           tenure_days bigint, age_bucket string, is_high_value boolean, lifetime_value decimal(22,2),
           r_score int, f_score int, m_score int, segment string, quality_score double, cohort_month date,
           cohort_size bigint""",
    )
    return gold_df.fillna({"is_high_value": False})


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's outcome in the full silver build: kept, merged (with target) or quarantined (with reason)."""
    outcomes_df = reconcile_rows(
        load(spark, data_dir, "crm_contacts"),
        CONTACT_SETTINGS,
        _load_contact_labels(spark, data_dir),
    )
    return outcomes_df.replace("customer_id_duplicate", "id_duplicate", "fate")
