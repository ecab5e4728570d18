"""Streaming queries, each of which runs until its entire source table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from burnish.plans.customer_changes import STATE_COLUMNS
from burnish.queries.inputs import (
    CONTACT_COLUMNS,
    CONTACT_SETTINGS,
    RECORD_SETTINGS,
    REQUIRED_CONTACT_COLUMNS,
)
from burnish.queries.quality import union_with_destination
from burnish.sources.tables import SCHEMAS, load, get_table_path
from burnish.storage import new_temp_path
from burnish.streaming import current, ingest
from burnish.streaming.runtime import StreamTarget, read_parquet_stream


def _arrivals(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, get_table_path(data_dir, table), SCHEMAS[table])


def _target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(new_temp_path(spark, "stream"))


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize incoming contacts, add lineage columns, and append them to a bronze table exactly once."""
    bronze = ingest.ingest_bronze(
        _arrivals(spark, data_dir, "crm_contacts"), _target(spark), CONTACT_SETTINGS
    ).result()
    lineage_exprs = [
        f"_{name} AS {name}" for name in ("source_file", "source_system", "ingested_at")
    ]
    output_columns = (
        "customer_id",
        "full_name",
        "email",
        "phone",
        "signup_date",
        "country",
    )
    return bronze.selectExpr("contact_no", *output_columns, *lineage_exprs)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming customer records and route them to the valid or quarantine table."""
    valid, quarantine = ingest.route_records(
        _arrivals(spark, data_dir, "customer_records"), _target(spark), RECORD_SETTINGS
    )
    return union_with_destination(
        valid.result(),
        quarantine.result(),
        "record_no",
        *RECORD_SETTINGS.required_columns,
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once purchase stream into a table with one row per purchase."""
    return ingest.deduplicate(
        _arrivals(spark, data_dir, "purchases"), _target(spark), "purchase_id"
    ).result()


def stream_frozen_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip, impute and flag incoming revenue using statistics precomputed from customer records."""
    updates = _arrivals(spark, data_dir, "customer_updates")
    history = load(spark, data_dir, "customer_records")
    repaired = ingest.repair_stream(
        updates, history, _target(spark), "update_id"
    ).result()
    return repaired.select(
        "update_id", "revenue", "was_clipped", "was_missing", "is_high_value"
    )


def stream_most_complete_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most complete contact per email as contacts arrive."""
    contacts = _arrivals(spark, data_dir, "crm_contacts")
    return current.track_most_complete_contacts(
        contacts, _target(spark), CONTACT_COLUMNS
    ).result()


def stream_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per channel from a stream with late and duplicate purchases."""
    return current.track_daily_totals(
        _arrivals(spark, data_dir, "purchases"), _target(spark)
    ).result()


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order updates to maintain each customer's latest state."""
    customers = current.upsert_customers(
        _arrivals(spark, data_dir, "customer_updates"), _target(spark)
    ).result()
    return customers.select("customer_id", "update_id", "changed_at", *STATE_COLUMNS)


def stream_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's running purchase count, total spend, and first and last purchase times."""
    return current.track_lifetime_value(
        _arrivals(spark, data_dir, "purchases"), _target(spark)
    ).result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the missing rate of each required field per source file, flagging rates above 50%."""
    contacts = _arrivals(spark, data_dir, "crm_contacts")
    return current.monitor_missing_rates(
        contacts, _target(spark), REQUIRED_CONTACT_COLUMNS
    ).result()
