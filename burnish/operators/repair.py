"""Compute the statistics for clipping, median imputation and high-value flagging from one histogram.

Run sequentially, each step would need its own scans of the previous step's output. Clipping
preserves sort order and imputation inserts a block of equal values at the median, so every
statistic can be derived from the ranks of the raw column instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from burnish.operators.distribution import Distribution, Position
from burnish.operators.statistics import Moments
from burnish.settings import Settings


@dataclass(frozen=True)
class ColumnRepairStats:
    """A column's raw moments, missing count, median after clipping and optional percentile after imputation."""

    moments: Moments
    missing: int
    median: float | None = None
    threshold: float | None = None


def _rank_before_imputation(
    rank: int, value_count: int, missing_count: int
) -> int | None:
    """Map a rank in the imputed column to its rank among non-missing values, or None for an imputed median."""
    median_rank = value_count // 2
    if rank < median_rank:
        return rank
    return rank - missing_count if rank >= median_rank + missing_count else None


def fit_repairs(
    df: DataFrame, columns: Sequence[str], settings: Settings = Settings()
) -> dict[str, ColumnRepairStats]:
    """Compute repair statistics for numeric columns, plus the high-value threshold for `settings.value_column`."""
    distribution = Distribution(df, columns)
    counts = {name: count for name in columns if (count := distribution.count(name))}
    median_positions = {name: Position.of(0.5, count) for name, count in counts.items()}
    ranks = {name: list(position.ranks) for name, position in median_positions.items()}

    value_column = settings.value_column
    if value_column in counts:
        threshold_position = Position.of(
            settings.high_value_percentile,
            counts[value_column] + distribution.missing[value_column],
        )
        threshold_ranks = [
            _rank_before_imputation(
                rank, counts[value_column], distribution.missing[value_column]
            )
            for rank in threshold_position.ranks
        ]
        ranks[value_column] += [rank for rank in threshold_ranks if rank is not None]

    repair_stats = {
        name: ColumnRepairStats(Moments(0), distribution.missing[name])
        for name in columns
    }
    for name, raw_values in distribution.values_at(ranks).items():
        moments = distribution.moments(name)
        lower, upper = moments.bounds(settings.outlier_deviations) or (
            moments.low,
            moments.high,
        )
        clipped = {
            rank: min(max(float(value), lower), upper)
            for rank, value in raw_values.items()
        }
        median = median_positions[name].between(
            *(clipped[rank] for rank in median_positions[name].ranks)
        )
        threshold = (
            threshold_position.between(
                *(clipped.get(rank, median) for rank in threshold_ranks)
            )
            if name == value_column
            else None
        )
        repair_stats[name] = ColumnRepairStats(
            moments, distribution.missing[name], median, threshold
        )
    return repair_stats
