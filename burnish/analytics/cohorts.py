"""Cohort analysis by customer signup month."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.analytics.ledger import deduplicate_purchases, total_amount
from burnish.functions.dates import calendar_months, period_start, time_literal
from burnish.operators.casting import cast_column


def _with_cohort_month(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "cohort_month",
        period_start(cast_column(customers, "signup_date", "timestamp"), "month"),
    )


def _cohort_sizes(cohort_df: DataFrame) -> DataFrame:
    """Count customers per cohort. The result has one row per month, so it is always small enough to broadcast."""
    return F.broadcast(
        cohort_df.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    )


def add_cohort_features(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Add cohort_month, months_since_signup and cohort_size. All are null if signup_date is missing or invalid."""
    cohort_df = _with_cohort_month(customers)
    months = calendar_months(F.col("cohort_month"), time_literal(as_of).cast("date"))
    joined_df = cohort_df.join(_cohort_sizes(cohort_df), "cohort_month", "left")
    return joined_df.select(
        cohort_df["*"], months.alias("months_since_signup"), "cohort_size"
    )


def retention_by_cohort(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute active buyers, retention rate and total spend per cohort and month since signup."""
    cohort_df = _with_cohort_month(customers).select("customer_id", "cohort_month")
    valid_df = purchases.dropna(subset=["customer_id", "purchased_at"])
    valid_df = valid_df.withColumn(
        "month", period_start(F.col("purchased_at"), "month")
    )
    # Pre-aggregate to one row per buyer and month so that no single customer skews the join.
    by_buyer_month = deduplicate_purchases(
        valid_df, "customer_id", "month", "amount"
    ).groupBy("customer_id", "month")
    activity_df = (
        by_buyer_month.agg(F.sum("amount").alias("amount"))
        .join(cohort_df, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months(F.col("cohort_month"), F.col("month")).alias(
                "month_offset"
            ),
        )
        .agg(F.count("*").alias("active_count"), total_amount().alias("total_amount"))
        .where(F.col("month_offset") >= 0)
    )
    joined_df = activity_df.join(_cohort_sizes(cohort_df), "cohort_month")
    return joined_df.withColumn(
        "retention", F.col("active_count") / F.col("cohort_size")
    )
