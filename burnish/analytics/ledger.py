"""Deduplication and aggregation helpers for the purchase ledger, which has at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_purchases(purchases: DataFrame, *columns: str) -> DataFrame:
    """Select purchase_id and `columns`, dropping duplicate rows.

    Redelivered purchases are exact duplicates, so only the required columns are shuffled, and
    partitions stay balanced even when customer_id is skewed.
    """
    return purchases.select("purchase_id", *columns).distinct()


def total_amount(amount: Column | str = "amount") -> Column:
    """Return an aggregate expression for the exact sum, or 0 if there are no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0))


def mean_amount(total: Column, count: Column) -> Column:
    """Compute the mean from an exact total and a count, or null if the count is 0."""
    return F.try_divide(total.cast("double"), count)
