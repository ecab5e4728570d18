"""Detect and repair out-of-range values and statistical outliers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.numbers import count_true
from burnish.operators.casting import cast_column
from burnish.operators.distribution import Bin, Distribution, combine_moments
from burnish.operators.statistics import Moments, compute_moments
from burnish.schema import (
    column,
    get_numeric_columns,
    get_existing_columns,
    finite_or_null,
)
from burnish.settings import OUTLIER_STDDEV_THRESHOLD

Ranges = Mapping[str, Mapping[str, float | None]]


def null_out_of_range(
    df: DataFrame, ranges: Ranges, count_as: str | None = None
) -> DataFrame:
    """Set values outside `{column: {"min": ..., "max": ...}}` to null so that they can be imputed.

    Bounds are inclusive and optional. Strings are compared as numbers; non-numeric strings are unchanged.
    `count_as` names an output column for the number of values nulled in each row.
    """
    violations = {}
    for name in get_existing_columns(df, ranges):
        limits = {
            side: limit
            for side, limit in ranges[name].items()
            if limit is not None and not math.isnan(limit)
        }
        number = cast_column(df, name, "double")
        violations[name] = (number < limits.get("min", -math.inf)) | (
            number > limits.get("max", math.inf)
        )
    updates = {
        name: F.when(out_of_range, None).otherwise(finite_or_null(df, name))
        for name, out_of_range in violations.items()
    }
    if count_as:
        updates[count_as] = count_true(violations.values())
    return df.withColumns(updates)


def clamp(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Cast `value` to double and clamp it to the bounds. Missing values become null; null bounds are ignored."""
    number = value.cast("double")
    return F.when(
        F.abs(number) < math.inf,
        F.least(F.greatest(number, F.lit(lower)), F.lit(upper)),
    )


def _get_outlier_bounds(
    moments: Mapping[str, Moments], deviations: float
) -> dict[str, tuple[float, float]]:
    return {
        name: m.bounds(deviations)
        for name, m in moments.items()
        if m.has_outliers(deviations)
    }


def clip_outliers(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    deviations: float = OUTLIER_STDDEV_THRESHOLD,
    moments: Mapping[str, Moments] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Clip numeric columns to their mean plus or minus `deviations` sample standard deviations.

    A column is cast to double only if it has outliers. Precomputed `moments` avoid a table scan and
    override `columns`. `count_as` names an output column for the number of values clipped in each row.
    """
    if moments is None:
        moments = compute_moments(
            df, get_numeric_columns(df) if columns is None else columns
        )
    bounds = _get_outlier_bounds(moments, deviations)
    updates = {name: clamp(column(name), *limits) for name, limits in bounds.items()}
    if count_as:
        updates[count_as] = count_true(
            clipped != column(name) for name, clipped in updates.items()
        )
    return df.withColumns(updates)


def build_outlier_flags(
    moments: Mapping[str, Moments], deviations: float = OUTLIER_STDDEV_THRESHOLD
) -> dict[str, Column]:
    """Build a boolean outlier flag expression for each column that has outliers."""
    bounds = _get_outlier_bounds(moments, deviations)
    return {
        name: clamp(column(name), *limits) != column(name)
        for name, limits in bounds.items()
    }


def count_outliers(
    df: DataFrame,
    moments: Mapping[str, Moments],
    deviations: float = OUTLIER_STDDEV_THRESHOLD,
) -> dict[str, int]:
    """Count outliers per column. Columns without outliers are omitted and not rescanned."""
    flags = build_outlier_flags(moments, deviations)
    return (
        dict(zip(flags, df.agg(*map(F.count_if, flags.values())).first()))
        if flags
        else {}
    )


@dataclass(frozen=True)
class ConvergedBounds:
    """A column's bounds and value counts after iteratively discarding outliers until none remain."""

    iterations: int
    kept: int
    discarded: int
    lower: float | None
    upper: float | None


def _trim_until_converged(
    bins: list[Bin], deviations: float
) -> tuple[ConvergedBounds, set[Bin]]:
    """Sigma-clip a histogram, also returning the bins that straddle a bound. The result is exact if there are none."""
    total_count = sum(b.size for b in bins)
    bins_to_split = set()
    iterations = 0
    while bounds := combine_moments(bins).bounds(deviations):
        lower, upper = bounds
        bins_to_split.update(
            b for b in bins if b.low < lower <= b.high or b.low <= upper < b.high
        )
        inlier_bins = [b for b in bins if lower <= b.mean <= upper]
        if len(inlier_bins) == len(bins):
            break
        bins, iterations = inlier_bins, iterations + 1
    inlier_count = sum(b.size for b in bins)
    return (
        ConvergedBounds(
            iterations,
            inlier_count,
            total_count - inlier_count,
            *(bounds or (None, None)),
        ),
        bins_to_split,
    )


def compute_converged_bounds(
    df: DataFrame, columns: Sequence[str], deviations: float = OUTLIER_STDDEV_THRESHOLD
) -> dict[str, ConvergedBounds]:
    """Compute robust bounds by sigma clipping: discard outliers and recompute until convergence.

    A long tail takes dozens of iterations. To avoid a table scan per iteration, all iterations
    run on a histogram, and a single scan splits every bin that straddles a bound.
    """
    distribution = Distribution(df, columns)
    while True:
        results = {
            name: _trim_until_converged(distribution.bins[name], deviations)
            for name in columns
        }
        bins_to_split = {name: bins for name, (_, bins) in results.items() if bins}
        if not bins_to_split:
            return {name: bounds for name, (bounds, _) in results.items()}
        distribution.split(bins_to_split)
