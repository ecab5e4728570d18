"""Customer features derived from the cleaned data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.dates import days_until
from burnish.operators.casting import cast_column
from burnish.operators.distribution import Distribution
from burnish.settings import HIGH_VALUE_PERCENTILE

# Maps each age bucket to its exclusive upper bound. The first bucket starts at 0.
AGE_BUCKETS = {
    "<18": 18,
    "18-24": 25,
    "25-34": 35,
    "35-49": 50,
    "50-64": 65,
    "65+": 120,
}


def add_tenure(
    df: DataFrame, as_of: datetime | None = None, start_col: str = "signup_date"
) -> DataFrame:
    """Add tenure_days: the number of 24-hour days from `start_col` to `as_of` (default: now), rounded down."""
    if start_col not in df.columns:
        return df
    return df.withColumn(
        "tenure_days",
        days_until(cast_column(df, start_col, "timestamp"), as_of or datetime.now(UTC)),
    )


def add_age_bucket(df: DataFrame, name: str = "age") -> DataFrame:
    """Add age_bucket, which is null for missing or out-of-range ages."""
    if name not in df.columns:
        return df
    age = cast_column(df, name, "double")
    bucket = F.when(age < 0, None)
    for label, upper_bound in AGE_BUCKETS.items():
        bucket = bucket.when(age < upper_bound, label)
    return df.withColumn("age_bucket", bucket)


def compute_percentile_threshold(
    df: DataFrame, name: str, percentile: float
) -> float | None:
    """Return the exact, linearly interpolated percentile of a column, or None if it has no values."""
    values_df = df.select(cast_column(df, name, "double").alias("value"))
    return Distribution(values_df, ["value"]).quantiles([percentile])["value"][0]


def meets_threshold(value: Column, threshold: Column | float | None) -> Column:
    """Check whether a value is at least the threshold; false if either is null."""
    return F.ifnull(value >= F.lit(threshold), F.lit(False))


def flag_high_value(
    df: DataFrame,
    name: str = "revenue",
    percentile: float = HIGH_VALUE_PERCENTILE,
    threshold: float | None = None,
) -> DataFrame:
    """Add is_high_value: whether the value is at least `threshold`, which defaults to the column's `percentile`."""
    if name not in df.columns:
        return df
    if threshold is None:
        threshold = compute_percentile_threshold(df, name, percentile)
    return df.withColumn(
        "is_high_value", meets_threshold(cast_column(df, name, "double"), threshold)
    )
