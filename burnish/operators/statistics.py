"""Compute table-wide statistics for multiple columns at once."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from burnish.schema import FLOATING_TYPES, data_columns, quoted


def _value_sql(df: DataFrame, name: str) -> str:
    """Return SQL equivalent to `schema.finite_or_null`. One string per statistic keeps planning fast on wide tables."""
    quoted_name = quoted(name)
    is_floating = isinstance(df.schema[name].dataType, FLOATING_TYPES)
    return (
        f"if(abs({quoted_name}) < double('inf'), {quoted_name}, NULL)"
        if is_floating
        else quoted_name
    )


def select_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns with positional aliases ("0", "1", ...), replacing non-finite values with null."""
    return df.selectExpr(
        *[f"{_value_sql(df, name)} AS `{i}`" for i, name in enumerate(columns)]
    )


@dataclass(frozen=True)
class MissingCounts:
    """A table's row count and the number of missing values in each column."""

    rows: int
    nulls: dict[str, int]

    @staticmethod
    def aggregate(df: DataFrame, columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result is passed to `from_counts`."""
        return F.expr(
            "array("
            + ", ".join(["count(1)", *[f"count({_value_sql(df, c)})" for c in columns]])
            + ")"
        )

    @classmethod
    def from_counts(
        cls, columns: Sequence[str], counts: Sequence[int]
    ) -> "MissingCounts":
        """Build an instance from the row count followed by each column's non-missing count."""
        row_count, *non_missing_counts = counts
        return cls(
            row_count,
            {
                name: row_count - count
                for name, count in zip(columns, non_missing_counts)
            },
        )

    def share(self, name: str) -> float | None:
        """Return the fraction of missing values in a column, or None if the table has no rows."""
        return self.nulls[name] / self.rows if self.rows else None

    def empty(self) -> list[str]:
        """Return the columns in which every value is missing, or an empty list if the table has no rows."""
        return [
            name
            for name, null_count in self.nulls.items()
            if self.rows and null_count == self.rows
        ]

    def above(self, threshold: float) -> list[str]:
        """Return the columns whose fraction of missing values is strictly above `threshold`."""
        return [
            name for name in self.nulls if self.rows and self.share(name) > threshold
        ]


def count_missing(df: DataFrame, columns: Sequence[str] | None = None) -> MissingCounts:
    """Count null and non-finite values in the given columns, or all data columns by default."""
    columns = data_columns(df) if columns is None else columns
    return MissingCounts.from_counts(
        columns, df.agg(MissingCounts.aggregate(df, columns)).first()[0]
    )


@dataclass(frozen=True)
class Moments:
    """Count, mean, sample standard deviation, min and max of a column's finite values."""

    count: int
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None

    @staticmethod
    def aggregate(df: DataFrame, columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result is passed to `from_rows`."""
        value_exprs = [f"double({_value_sql(df, name)})" for name in columns]
        stats_template = "struct(count({0}) AS n, avg({0}) AS mean, stddev_samp({0}) AS std, min({0}) AS lo, max({0}) AS hi)"
        return F.expr(
            "array(" + ", ".join(map(stats_template.format, value_exprs)) + ")"
        )

    @classmethod
    def from_rows(
        cls, columns: Sequence[str], rows: Sequence[Row]
    ) -> dict[str, "Moments"]:
        """Build one instance per column. A constant column uses its value as the mean to avoid floating-point error."""
        return {
            name: cls(count, low if low == high else mean, std, low, high)
            for name, (count, mean, std, low, high) in zip(columns, rows)
        }

    def bounds(self, deviations: float) -> tuple[float, float] | None:
        """Return the bounds `deviations` standard deviations from the mean, or None without a finite mean and stddev."""
        if self.std is None or not math.isfinite(self.mean + self.std):
            return None
        return self.mean - deviations * self.std, self.mean + deviations * self.std

    def has_outliers(self, deviations: float) -> bool:
        """Return whether any value lies outside the bounds."""
        bounds = self.bounds(deviations)
        return bounds is not None and (self.low < bounds[0] or self.high > bounds[1])


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each numeric column."""
    return (
        Moments.from_rows(columns, df.agg(Moments.aggregate(df, columns)).first()[0])
        if columns
        else {}
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, or None if all its values are missing. Ties resolve to the smallest value.

    Spark's `mode` merges every distinct value in a single task. This function instead counts values
    with a regular partial aggregation, then shuffles only each task's most frequent value.
    """
    modes = dict.fromkeys(columns)
    for data_type in {df.schema[name].dataType for name in columns}:
        names = [name for name in columns if df.schema[name].dataType == data_type]
        counts_df = (
            select_values(df, names)
            .unpivot([], None, "slot", "value")
            .dropna()
            .groupBy("slot", "value")
            .count()
        )
        modes_df = counts_df.groupBy("slot").agg(
            F.expr("min_by(value, (-count, value))")
        )
        modes |= {
            names[int(column_index)]: value
            for column_index, value in modes_df.collect()
        }
    return modes
