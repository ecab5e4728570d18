"""Queries over changing data: upserts, SCD Type 2 history and incrementally refreshed aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.dates import time_literal
from burnish.plans.customer_changes import (
    STATE_COLUMNS,
    CustomerTable,
    build_scd2_history,
    write_purchases_as_of_sale,
)
from burnish.plans.monthly_totals import MonthlyTotals
from burnish.sources.tables import load
from burnish.storage import new_temp_path, save


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates, including late and redelivered ones, into a persisted customer table and return it."""
    table = CustomerTable(spark, new_temp_path(spark, "customers"))
    table.start_from(load(spark, data_dir, "customer_records"))
    table.merge(load(spark, data_dir, "customer_updates"))
    return table.customers.read().selectExpr(
        "customer_id", *STATE_COLUMNS, "update_id AS last_update_id", "outcome"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 customer dimension with validity periods for country and tier."""
    history_df = build_scd2_history(load(spark, data_dir, "customer_updates"))
    return save(
        history_df.withColumn("version_no", F.col("version_no").cast("int")),
        new_temp_path(spark, "history"),
    ).table


def point_in_time_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a purchase fact table with the customer's country and tier as of the time of sale."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("purchases", "customer_updates", "customer_records")
    ]
    return write_purchases_as_of_sale(
        *inputs, new_temp_path(spark, "fact_purchase")
    ).table


def refresh_period_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals from purchases booked before July 2024, then refresh them with later bookings."""
    purchases_df = load(spark, data_dir, "purchases")
    totals = MonthlyTotals(spark, new_temp_path(spark, "monthly"))
    booked_before_cutoff = F.col("booked_at") < time_literal(datetime(2024, 7, 1))
    totals.load(purchases_df.where(booked_before_cutoff), load_no=1)
    totals.load(purchases_df.where(~booked_before_cutoff), load_no=2)
    return totals.read()
