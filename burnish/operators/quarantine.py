"""Quarantine rows that are missing required values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.schema import get_existing_columns, finite_or_null
from burnish.settings import REQUIRED_COLUMNS

REASON_COLUMN = "_quarantine_reason"


class QuarantineSplit(NamedTuple):
    """Valid and quarantined rows. Every input row is in exactly one of the two DataFrames."""

    valid: DataFrame
    quarantine: DataFrame


def quarantine_reason(
    df: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> Column:
    """Text such as "missing email; missing country", or null for a complete row."""
    reasons = [
        F.when(finite_or_null(df, name).isNull(), f"missing {name}")
        for name in get_existing_columns(df, required_columns)
    ]
    return F.nullif(F.concat_ws("; ", *reasons), F.lit(""))


def split_incomplete(
    df: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    earlier: DataFrame | None = None,
) -> QuarantineSplit:
    """Quarantine rows with a missing required value, appending them to the `earlier` quarantine if given.

    Required columns that are absent from the schema are ignored here and left to the validator.
    """
    is_complete = F.lit(True)
    for name in get_existing_columns(df, required_columns):
        is_complete &= finite_or_null(df, name).isNotNull()
    quarantine_df = df.where(~is_complete).withColumn(
        REASON_COLUMN, quarantine_reason(df, required_columns)
    )
    if earlier is not None:
        quarantine_df = earlier.unionByName(quarantine_df, allowMissingColumns=True)
    return QuarantineSplit(df.where(is_complete), quarantine_df)
