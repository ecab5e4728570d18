"""Exact quantiles without sorting or collecting the data.

Spark's exact `percentile` merges every distinct value in one task. A `Distribution` instead
builds a logarithmic histogram and splits only the bins that contain the target ranks, until
each rank is a bin's minimum or maximum. Every pass is a scan with a map-side aggregate that
covers all columns at once and returns a bounded number of bins. Two passes are enough for
millions of values; each further pass handles thousands of times as many.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.operators.statistics import Moments, select_values
from burnish.schema import FLOATING_TYPES, create_small_dataframe

Number = int | float | Decimal

# First-pass bins are 1.6% wide, so fewer than 190,000 cover the full range of a double.
_COARSE_BIN = "if(value = 0, 0, bigint(signum(value)) * (floor(ln(abs(double(value))) * 64) + 50000))"
# Pack the column index and bin into one join key, which Spark joins faster than a composite key.
_COARSE_KEY = f"slot * 262144L + {_COARSE_BIN} AS coarse"
_BINS_PER_PASS = 32768
_FEWEST_PARTS = 256


class Bin(NamedTuple):
    """A histogram bin with observed minimum `low` and maximum `high`; `scatter` is the sum of squared deviations."""

    low: Number
    high: Number
    size: int
    mean: float
    scatter: float


def combine_moments(bins: Sequence[Bin]) -> Moments:
    """Combine per-bin statistics into overall moments. `bins` must be in ascending order."""
    count = sum(b.size for b in bins)
    if not count:
        return Moments(0)
    mean = (
        bins[0].mean if len(bins) == 1 else sum(b.mean * b.size for b in bins) / count
    )
    sum_of_squares = sum(
        b.scatter + b.size * (b.mean - mean) * (b.mean - mean) for b in bins
    )
    std = math.sqrt(sum_of_squares / (count - 1)) if count > 1 else None
    return Moments(count, mean, std, float(bins[0].low), float(bins[-1].high))


class Position(NamedTuple):
    """A quantile's position: its lower and upper zero-based ranks and the interpolation `weight` between them."""

    ranks: tuple[int, int]
    weight: Fraction

    @classmethod
    def of(cls, quantile: float, count: int) -> "Position":
        """Return the position of `quantile` among `count` sorted values."""
        if not 0 <= quantile <= 1:
            raise ValueError(f"a quantile lies between 0 and 1, not at {quantile}")
        fractional_rank = Fraction(str(quantile)) * (count - 1)
        return cls(
            (math.floor(fractional_rank), math.ceil(fractional_rank)),
            fractional_rank % 1,
        )

    def between(self, lower: Number, upper: Number) -> float:
        """Interpolate linearly between the values at the two ranks."""
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * self.weight
        )


class Distribution:
    """Histograms of numeric columns, refined on demand.

    The DataFrame is scanned once per pass, so it should be materialised or cheap to recompute.
    Values keep their exact type unless one of the columns is floating-point.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        self.bins: dict[str, list[Bin]] = {name: [] for name in columns}
        self.missing: dict[str, int] = dict.fromkeys(columns, 0)
        if not columns:
            return
        values_df = select_values(df, columns)
        if any(
            isinstance(field.dataType, FLOATING_TYPES) for field in values_df.schema
        ):
            values_df = values_df.selectExpr(
                *[
                    f"double(`{col_name}`) AS `{col_name}`"
                    for col_name in values_df.columns
                ]
            )
        unpivoted_df = values_df.selectExpr("posexplode(array(*)) AS (slot, value)")
        self._values = unpivoted_df.selectExpr("slot", _COARSE_KEY, "value")
        self._add_bins(self._values, F.col("coarse"))

    def _add_bins(self, values_df: DataFrame, *keys: Column) -> None:
        summary = F.expr(
            "(min(value), max(value), count(1), avg(double(value)), var_pop(double(value))) AS summary"
        )
        stats_df = (
            values_df.groupBy("slot", *keys)
            .agg(summary)
            .selectExpr("slot", "summary.*")
        )
        for col_index, low, high, size, mean, variance in stats_df.collect():
            name = self._columns[col_index]
            if low is None:
                self.missing[name] = size
            elif low == high:
                self.bins[name].append(Bin(low, high, size, float(low), 0.0))
            else:
                self.bins[name].append(Bin(low, high, size, mean, variance * size))
        for bins in self.bins.values():
            bins.sort()

    def split(self, target_bins: Mapping[str, Collection[Bin]]) -> None:
        """Split each target bin into narrower bins, in a single table scan."""
        bounds = [
            (self._columns.index(name), b.low, b.high)
            for name, bins in target_bins.items()
            for b in bins
        ]
        value_type = self._values.schema["value"].dataType.simpleString()
        bounds_df = create_small_dataframe(
            self._values.sparkSession,
            bounds,
            f"slot int, value {value_type}, high {value_type}",
        )
        bounds_df = bounds_df.selectExpr(_COARSE_KEY, "value AS low", "high")
        # Pre-filter by range so that most values skip the logarithm and the join.
        lower_bounds, upper_bounds = (
            ", ".join(
                (
                    f"'{agg_fn(b[bound_index] for b in target_bins[name])}'"
                    if name in target_bins
                    else "NULL"
                )
                for name in self._columns
            )
            for bound_index, agg_fn in enumerate((min, max))
        )
        low, high = (
            f"get(CAST(array({edges}) AS array<{value_type}>), slot)"
            for edges in (lower_bounds, upper_bounds)
        )
        candidates_df = self._values.where(f"value >= {low} AND value <= {high}")
        matched_df = candidates_df.join(F.broadcast(bounds_df), "coarse").where(
            "value BETWEEN low AND high"
        )
        for name, bins in target_bins.items():
            self.bins[name] = [b for b in self.bins[name] if b not in bins]
        num_sub_bins = max(_FEWEST_PARTS, _BINS_PER_PASS // len(bounds))
        self._add_bins(
            matched_df,
            F.col("low"),
            F.expr(f"floor(double(value - low) / double(high - low) * {num_sub_bins})"),
        )

    def count(self, name: str) -> int:
        """Return the number of finite values in a column."""
        return sum(b.size for b in self.bins[name])

    def moments(self, name: str) -> Moments:
        """Return a column's moments from its existing bins, without another scan."""
        return combine_moments(self.bins[name])

    def values_at(
        self, ranks: Mapping[str, Collection[int]]
    ) -> dict[str, dict[int, Number]]:
        """Return each column's values at the given zero-based ranks in sorted order."""
        values = {name: {} for name in ranks}
        while True:
            bins_to_split = {}
            for name, target_ranks in ranks.items():
                start_ranks = [0, *accumulate(b.size for b in self.bins[name])]
                for rank in target_ranks:
                    index = bisect_right(start_ranks, rank) - 1
                    containing_bin = self.bins[name][index]
                    if (
                        containing_bin.low == containing_bin.high
                        or rank == start_ranks[index]
                    ):
                        values[name][rank] = containing_bin.low
                    elif rank == start_ranks[index + 1] - 1:
                        values[name][rank] = containing_bin.high
                    else:
                        bins_to_split.setdefault(name, set()).add(containing_bin)
            if not bins_to_split:
                return values
            self.split(bins_to_split)

    def quantiles(
        self, quantiles: Sequence[float], columns: Iterable[str] | None = None
    ) -> dict[str, list]:
        """Return exact, linearly interpolated quantiles per column; each is None if the column has no values."""
        counts = {
            name: self.count(name)
            for name in (self._columns if columns is None else columns)
        }
        positions = {
            name: [Position.of(q, count) for q in quantiles]
            for name, count in counts.items()
            if count
        }
        values = self.values_at(
            {
                name: [r for p in col_positions for r in p.ranks]
                for name, col_positions in positions.items()
            }
        )
        result = {name: [None] * len(quantiles) for name in counts}
        for name, col_positions in positions.items():
            result[name] = [
                p.between(*(values[name][rank] for rank in p.ranks))
                for p in col_positions
            ]
        return result
