"""Purchase metrics by calendar period: exact aggregates and mergeable HyperLogLog sketches of buyers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.analytics.ledger import deduplicate_purchases, mean_amount, total_amount
from burnish.functions.dates import period_start
from burnish.functions.text import label_or_unknown
from burnish.operators.profiling import SKETCH_PRECISION
from burnish.schema import transform_columns


def _explode_periods(days: Column, periods: Sequence[str]) -> Column:
    """Explode an array of dates into one (period_kind, period_start) row per distinct period."""

    def build_period_structs(period: str) -> Column:
        start_dates = F.array_distinct(
            F.transform(days, lambda day: period_start(day, period))
        )
        return F.transform(
            start_dates,
            lambda start: F.struct(
                F.lit(period).alias("period_kind"), start.alias("period_start")
            ),
        )

    return F.inline(F.concat(*map(build_period_structs, periods)))


def aggregate_periods(
    purchases: DataFrame,
    periods: Sequence[str] = ("week", "month", "quarter", "year"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute purchase count, exact distinct customers, total and mean amount per period and normalized `by` label.

    Pre-aggregation avoids exploding the ledger by the number of periods before a shuffle. Sums
    are computed per day and rolled up. Each customer's distinct purchase dates are collected once
    (at most one entry per calendar day), and the customer is counted once per active period.
    """
    valid_df = purchases.dropna(subset=["purchased_at"]).withColumn(
        "day", F.to_date("purchased_at")
    )
    valid_df = transform_columns(valid_df, by, label_or_unknown)
    daily_totals_df = (
        deduplicate_purchases(valid_df, "day", "amount", *by)
        .groupBy("day", *by)
        .agg(
            F.count("*").alias("purchases"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("amount"),
        )
        .select("*", _explode_periods(F.array("day"), periods))
    )
    customer_counts_df = (
        valid_df.dropna(subset=["customer_id"])
        .groupBy("customer_id", *by)
        .agg(F.collect_set("day").alias("days"))
        .select(*by, _explode_periods(F.col("days"), periods))
        .groupBy("period_kind", "period_start", *by)
        .agg(F.count("*").alias("customers"))
    )
    return (
        daily_totals_df.unionByName(customer_counts_df, allowMissingColumns=True)
        .groupBy("period_kind", "period_start", *by)
        .agg(
            F.sum("purchases").alias("purchase_count"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customer_count"),
            total_amount().alias("total_amount"),
            mean_amount(F.sum("amount"), F.sum("amounts")).alias("mean_amount"),
        )
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per day. Sketches ignore duplicates, so no deduplication is needed."""
    valid_df = purchases.dropna(subset=["customer_id", "purchased_at"])
    # Hash the IDs first because the sketch would skip an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION)
    return valid_df.groupBy(F.to_date("purchased_at").alias("day")).agg(
        sketch.alias("buyers")
    )


def _estimated_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_count")


def estimate_period_buyers(
    sketches: DataFrame, periods: Sequence[str] = ("day", "month", "year")
) -> DataFrame:
    """Estimate distinct buyers per period by merging the daily sketches."""
    exploded_df = sketches.select("buyers", _explode_periods(F.array("day"), periods))
    return exploded_df.groupBy("period_kind", "period_start").agg(_estimated_buyers())


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct buyers from `start_date` to `end_date`, inclusive."""
    return (
        sketches.where(F.col("day").between(start_date, end_date))
        .agg(_estimated_buyers())
        .first()[0]
    )
