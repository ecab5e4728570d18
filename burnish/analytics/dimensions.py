"""Dimension keys and dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.functions.dates import date_key
from burnish.functions.hashing import surrogate_key
from burnish.functions.text import label_or_unknown
from burnish.schema import column


def add_dimension_keys(
    df: DataFrame, dimensions: Mapping[str, str], date_column: str | None = None
) -> DataFrame:
    """Add <dimension>_key for each `{dimension: natural key column}`, and date_key for `date_column`.

    Keys ignore case and surrounding whitespace. Missing natural keys map to the key for "unknown".
    """
    keys = {
        f"{name}_key": surrogate_key(label_or_unknown(column(natural_key)))
        for name, natural_key in dimensions.items()
    }
    if date_column:
        keys["date_key"] = date_key(column(date_column))
    return df.withColumns(keys)


def build_dimension(df: DataFrame, name: str, natural_key: str) -> DataFrame:
    """Build a dimension table of the distinct normalized natural keys and their surrogate keys."""
    members_df = df.select(
        label_or_unknown(column(natural_key)).alias(natural_key)
    ).distinct()
    return members_df.select(
        surrogate_key(column(natural_key)).alias(f"{name}_key"), column(natural_key)
    )


def build_date_dimension(df: DataFrame, date_column: str) -> DataFrame:
    """Build a date dimension with calendar attributes for each distinct date in `date_column`."""
    dates_df = (
        df.select(column(date_column).cast("date").alias("day")).dropna().distinct()
    )
    return dates_df.select(
        date_key(F.col("day")).alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        (F.weekday("day") + 1).alias("weekday"),
    )
