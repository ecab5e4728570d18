"""Customer analytics from the purchase ledger: value, segments, cohorts, periods and dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from burnish.analytics import cohorts, periods, value
from burnish.analytics.customers import distinct_customer_ids, get_first_records
from burnish.plans.publishing import write_purchase_star
from burnish.queries.inputs import AS_OF
from burnish.schema import conform_to_schema
from burnish.sources.tables import load
from burnish.storage import new_temp_path, save


def _load_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_records(load(spark, data_dir, "customer_records"), ["signup_date"])


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase count, total spend and mean purchase amount."""
    customers_df = distinct_customer_ids(load(spark, data_dir, "customer_records"))
    return value.add_lifetime_value(customers_df, load(spark, data_dir, "purchases"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by exact quintiles."""
    return value.score_buyers(load(spark, data_dir, "purchases"), AS_OF).drop("segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's segment, from champion to dormant, with the underlying RFM scores."""
    return value.score_buyers(load(spark, data_dir, "purchases"), AS_OF).drop(
        *value.RFM_SCORE_COLUMNS
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyer transitions between segments during 2024."""
    return value.count_segment_transitions(
        load(spark, data_dir, "purchases"), datetime(2024, 1, 1), AS_OF
    )


def period_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by week, month, quarter and year for each channel."""
    return conform_to_schema(
        periods.aggregate_periods(load(spark, data_dir, "purchases"), by=["channel"]),
        """period_kind string, period_start date, channel string, purchase_count bigint, customer_count bigint,
           total_amount decimal(22,2), mean_amount double""",
    )


def approx_period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month and year from persisted daily sketches."""
    sketches = save(
        periods.daily_buyer_sketches(load(spark, data_dir, "purchases")),
        new_temp_path(spark, "sketches"),
    )
    return periods.estimate_period_buyers(sketches.table)


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase fact table and its four dimensions, and return the facts with stable surrogate keys."""
    star_tables = write_purchase_star(
        load(spark, data_dir, "purchases"), new_temp_path(spark, "star")
    )
    keys = ("customer_key", "channel_key", "category_key", "date_key")
    return star_tables["fact_purchase"].table.select(
        "purchase_id", "customer_id", "channel", "category", *keys, "amount"
    )


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signup month, months since signup and cohort size."""
    return cohorts.add_cohort_features(_load_signups(spark, data_dir), AS_OF).drop(
        "signup_date"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, retention and spend for each signup cohort by months since signup."""
    return conform_to_schema(
        cohorts.retention_by_cohort(
            _load_signups(spark, data_dir), load(spark, data_dir, "purchases")
        ),
        """cohort_month date, month_offset int, cohort_size bigint, active_count bigint, retention double,
           total_amount decimal(22,2)""",
    )
