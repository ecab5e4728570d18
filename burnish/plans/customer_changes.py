"""Maintain current customer state and history from late-arriving and redelivered updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.analytics.customers import (
    get_first_records,
    has_customer_id,
    filter_valid_customer_ids,
)
from burnish.analytics.ledger import deduplicate_purchases
from burnish.operators.groups import OrderedGroups, last_per_group
from burnish.operators.missing import null_non_finite
from burnish.operators.quarantine import REASON_COLUMN
from burnish.operators.text import normalize_country, normalize_email, trim_text
from burnish.session import run_concurrently
from burnish.sources.keyed_table import KeyedTable
from burnish.storage import Scratch, WriteResult, join_path, save

STATE_COLUMNS = ("email", "country", "tier", "revenue")
_RECENCY_COLUMNS = ("changed_at", "update_id")


def _normalize_customer_state(df: DataFrame) -> DataFrame:
    return null_non_finite(normalize_country(normalize_email(trim_text(df, ["tier"]))))


class CustomerTable:
    """Stores current customer state in <root>/customers and updates without a customer ID in <root>/quarantine.

    Each row records its source update and is overwritten only by a newer one, so merges are
    idempotent and independent of update order and batching.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.customers = KeyedTable(
            spark, join_path(root, "customers"), ["customer_id"]
        )
        self.quarantine = KeyedTable(
            spark, join_path(root, "quarantine"), ["update_id"]
        )

    def start_from(self, export_df: DataFrame) -> None:
        """Initialise the table with each customer's first export record. Does nothing if the table exists."""
        if self.customers.exists():
            return
        initial_df = _normalize_customer_state(
            get_first_records(export_df, STATE_COLUMNS)
        )
        null_recency_columns = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
        }
        self.customers.upsert(
            initial_df.withColumns(
                {**null_recency_columns, "outcome": F.lit("unchanged")}
            )
        )

    def merge(self, updates_df: DataFrame) -> int:
        """Upsert each customer's latest update, overwriting all state columns. Returns the number of customers changed."""
        valid_df = filter_valid_customer_ids(updates_df)
        missing_id_df = updates_df.where(~has_customer_id())
        changed_count, _ = run_concurrently(
            updates_df.sparkSession,
            lambda: self._apply(valid_df),
            lambda: self._set_aside(missing_id_df),
        )
        return changed_count

    def _apply(self, updates_df: DataFrame) -> int:
        latest_df = last_per_group(
            updates_df.select("customer_id", *STATE_COLUMNS, *_RECENCY_COLUMNS),
            ["customer_id"],
            _RECENCY_COLUMNS,
        )
        if not self.customers.exists():
            return self.customers.upsert(
                _normalize_customer_state(latest_df).withColumn(
                    "outcome", F.lit("inserted")
                )
            )
        with Scratch(updates_df.sparkSession) as scratch:
            batch_df = scratch.stage(latest_df).table
            existing_df = self.customers.lookup(batch_df).select(
                "customer_id", F.struct(*_RECENCY_COLUMNS).alias("_stored"), "outcome"
            )
            is_newer = F.col("_stored").isNull() | (
                F.struct(*_RECENCY_COLUMNS) > F.col("_stored")
            )
            newer_df = (
                batch_df.join(existing_df, "customer_id", "left")
                .where(is_newer)
                .drop("_stored")
            )
            outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise(
                "inserted"
            )
            return self.customers.upsert(
                _normalize_customer_state(newer_df).withColumn("outcome", outcome)
            )

    def _set_aside(self, updates_df: DataFrame) -> None:
        if self.quarantine.exists():
            updates_df = updates_df.join(
                self.quarantine.lookup(updates_df), "update_id", "left_anti"
            )
        self.quarantine.upsert(
            updates_df.distinct().withColumn(
                REASON_COLUMN, F.lit("missing customer_id")
            )
        )


def build_scd2_history(
    updates_df: DataFrame, tracked_columns: tuple[str, ...] = ("country", "tier")
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period in which a customer's `tracked_columns` are unchanged."""
    timestamped_df = (
        filter_valid_customer_ids(updates_df)
        .select("customer_id", *_RECENCY_COLUMNS, *tracked_columns)
        .dropna(subset=["changed_at"])
    )
    customer_groups = OrderedGroups(timestamped_df, ["customer_id"], ["changed_at"])
    states_df = _normalize_customer_state(
        last_per_group(timestamped_df, ["customer_id", "changed_at"], ["update_id"])
    )
    state = F.struct(*tracked_columns)
    with_previous_df = customer_groups.annotate(states_df, previous={"_before": state})
    changes_df = with_previous_df.where(~state.eqNullSafe(F.col("_before"))).select(
        "customer_id", "changed_at", *tracked_columns
    )
    versions_df = customer_groups.annotate(
        changes_df, number="version_no", following={"valid_to": F.col("changed_at")}
    )
    return versions_df.select(
        "customer_id",
        "version_no",
        *tracked_columns,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def write_purchases_as_of_sale(
    purchases: DataFrame, updates_df: DataFrame, export_df: DataFrame, path: str
) -> WriteResult:
    """Write each purchase with the customer's country and tier as of the purchase time.

    `matched_on` gives their source: the history version valid at that time, the export, or none. The as-of join
    unions versions and purchases into one timeline per customer and forward-fills the state. Unlike a range
    join, this avoids pairing every purchase with every version for high-volume customers.
    """

    def build_state_events(
        df: DataFrame, source: str, valid_from: Column, version: Column
    ) -> DataFrame:
        state = F.struct(
            F.lit(source).alias("matched_on"),
            version.cast("int").alias("version_no"),
            "country",
            "tier",
        )
        return df.select(
            "customer_id",
            valid_from.cast("timestamp_ntz").alias("at"),
            state.alias("state"),
        )

    initial_df = build_state_events(
        _normalize_customer_state(get_first_records(export_df, ["country", "tier"])),
        "export",
        F.lit(None),
        F.lit(None),
    )
    versions_df = build_state_events(
        build_scd2_history(updates_df),
        "history",
        F.col("valid_from"),
        F.col("version_no"),
    )
    sales_df = deduplicate_purchases(
        purchases.withColumnRenamed("purchased_at", "at"), "customer_id", "at", "amount"
    )
    with Scratch(purchases.sparkSession) as scratch:
        timeline_df = scratch.stage(
            initial_df.union(versions_df).unionByName(
                sales_df, allowMissingColumns=True
            )
        ).table
        # Nulls sort first, so the export record comes first and a version precedes purchases with the same timestamp.
        customer_groups = OrderedGroups(
            timeline_df, ["customer_id"], ["at", "purchase_id"]
        )
        with_state_df = customer_groups.annotate(
            timeline_df, latest={"_then": F.col("state")}
        ).dropna(subset=["purchase_id"])
        facts_df = with_state_df.withColumn(
            "_then", F.when(F.isnotnull("at"), F.col("_then"))
        ).selectExpr(
            "purchase_id", "customer_id", "at AS purchased_at", "amount", "_then.*"
        )
        return save(facts_df.fillna({"matched_on": "none"}), path)
