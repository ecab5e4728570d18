"""Backfill quarantined records from later customer updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.analytics.customers import filter_valid_customer_ids
from burnish.functions.text import trim
from burnish.operators.quarantine import (
    REASON_COLUMN,
    QuarantineSplit,
    split_incomplete,
)
from burnish.schema import column
from burnish.settings import REQUIRED_COLUMNS
from burnish.storage import Scratch, join_path, save


def source_name(name: str) -> str:
    """Return the name of the lineage column that records which update filled column `name`."""
    return f"_{name}_update_id"


def _latest_value(name: str) -> Column:
    value = F.nullif(trim(column(name)), F.lit(""))
    return F.max(
        F.when(
            value.isNotNull(), F.struct("changed_at", "update_id", value.alias("value"))
        )
    ).alias(name)


def _fill_from_updates(
    quarantine_df: DataFrame, latest_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    repair_exprs = {}
    for name in columns:
        candidate = F.when(column(name).isNull(), F.col("_offers")[name])
        existing_update_id = (
            column(source_name(name))
            if source_name(name) in quarantine_df.columns
            else F.lit(None)
        )
        repair_exprs[name] = F.coalesce(column(name), candidate["value"])
        repair_exprs[source_name(name)] = F.coalesce(
            existing_update_id, candidate["update_id"]
        )
    joined_df = quarantine_df.withColumn("_customer", trim(F.col("customer_id"))).join(
        latest_df, "_customer", "left"
    )
    return joined_df.withColumns(repair_exprs).drop(*latest_df.columns)


def replay_updates(
    root: str,
    updates_df: DataFrame,
    row_id: str,
    columns: Sequence[str] = ("email", "country"),
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> QuarantineSplit:
    """Backfill nulls in <root>/quarantine and move the records that become complete to <root>/valid.

    Each null in `columns` is filled with the customer's latest non-empty value. Released records are appended
    to the valid table, unless already present, before they are removed from quarantine. An interrupted
    replay is therefore safe to retry, and replaying the same updates is idempotent.
    """
    spark = updates_df.sparkSession
    valid_path = join_path(root, "valid")
    quarantine_path = join_path(root, "quarantine")
    with Scratch(spark) as scratch:
        by_customer = filter_valid_customer_ids(updates_df).groupBy(
            F.col("customer_id").alias("_customer")
        )
        latest_df = scratch.stage(
            by_customer.agg(F.struct(*map(_latest_value, columns)).alias("_offers"))
        ).table
        pending_df = spark.read.parquet(quarantine_path, mergeSchema=True).join(
            spark.read.parquet(valid_path), row_id, "anti"
        )
        repaired_df = scratch.stage(
            _fill_from_updates(
                pending_df.drop(REASON_COLUMN).dropDuplicates([row_id]),
                latest_df,
                columns,
            )
        ).table
        released_df, quarantine_df = split_incomplete(repaired_df, required)
        return QuarantineSplit(
            save(released_df, valid_path, mode="append").table,
            save(quarantine_df, quarantine_path).table,
        )
