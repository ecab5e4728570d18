"""K-means customer segmentation on recency, frequency and monetary value (RFM).

A single random initialization can converge to a poor local optimum, and each of its dozens of
iterations scans all customers. So Spark first aggregates customers into a coarse grid, multiple
initializations are run on that small summary, and only the best is refined on the full dataset.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.analytics.value import RFM_SCORE_COLUMNS
from burnish.operators.statistics import compute_moments

# Grid cells are 0.25 standard deviations wide and capped at 4 on either side, giving at most 32 per axis.
_GRID_CELL = "transform(point, x -> least(greatest(floor(x * 4), -16), 15))"
_NUM_INITS = 12
_MOST_ITERATIONS = 10_000
_NOT_CONVERGED_MESSAGE = f"the segments did not settle in {_MOST_ITERATIONS} iterations"
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def _log_transform(name: str) -> Column:
    return F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))


def _mean_point() -> Column:
    return F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(RFM_SCORE_COLUMNS))]
    ).alias("mean")


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log-transformed RFM features, and the centroids in that space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def with_point(self, rfm_df: DataFrame) -> DataFrame:
        """Add `point`, an array of the standardized features."""
        scaled_features = [
            (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                RFM_SCORE_COLUMNS, self.means, self.deviations
            )
        ]
        return rfm_df.withColumn("point", F.array(*scaled_features))

    def nearest(self) -> Column:
        """Return (distance, segment_no) for the centroid nearest to `point`, using squared Euclidean distance."""
        candidates = []
        for segment_no, centroid in enumerate(self.centres):
            distance = " + ".join(
                f"pow(point[{axis}] - {coordinate!r}D, 2)"
                for axis, coordinate in enumerate(centroid)
            )
            candidates.append(
                f"struct({distance} AS distance, {segment_no} AS segment_no)"
            )
        return F.expr(f"array_min(array({', '.join(candidates)}))")

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add `segment_no`, the index of the nearest centroid."""
        return (
            self.with_point(rfm_df)
            .withColumn("segment_no", self.nearest()["segment_no"])
            .drop("point")
        )


def _cluster_cells(
    cells: np.ndarray, sizes: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ once on the grid cells and return the cost and centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centroids).sum(axis=2)

    centroids = rng.choice(cells, 1, p=sizes / sizes.sum())
    while (
        len(centroids) < k
        and (
            sampling_weights := sizes * compute_squared_distances(centroids).min(axis=1)
        ).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(_MOST_ITERATIONS):
        assignments = compute_squared_distances(centroids).argmin(axis=1)
        weights = (assignments == np.unique(assignments)[:, None]) * sizes
        centroids, previous_centroids = (
            weights @ cells / weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            return (
                sizes @ compute_squared_distances(centroids).min(axis=1),
                centroids.tolist(),
            )
    raise RuntimeError(_NOT_CONVERGED_MESSAGE)


def _best_initial_centroids(
    points_df: DataFrame, k: int, seed: int
) -> list[list[float]]:
    grid = sorted(
        points_df.groupBy(F.expr(_GRID_CELL))
        .agg(_mean_point(), F.count("*").alias("size"))
        .collect()
    )
    cells = np.array([cell["mean"] for cell in grid])
    sizes = np.array([cell["size"] for cell in grid])
    rng = np.random.default_rng(seed)
    return min(_cluster_cells(cells, sizes, k, rng) for _ in range(_NUM_INITS))[1]


def fit_segments(rfm_df: DataFrame, k: int = 5, seed: int = 0) -> SegmentModel:
    """Fit `k` segments on a materialized RFM table; returns fewer only if there are fewer than `k` distinct points."""
    moments = compute_moments(
        rfm_df.select(
            *[_log_transform(name).alias(name) for name in RFM_SCORE_COLUMNS]
        ),
        list(RFM_SCORE_COLUMNS),
    ).values()
    model = SegmentModel(
        [m.mean or 0.0 for m in moments],
        [m.std or 0.0 for m in moments],
        [[0.0] * len(RFM_SCORE_COLUMNS)],
    )
    if not any(model.deviations):
        return model

    points_df = model.with_point(rfm_df).select("point")
    model = replace(model, centres=sorted(_best_initial_centroids(points_df, k, seed)))
    farthest = F.max(F.struct("nearest.distance", "point")).alias("farthest")
    for _ in range(_MOST_ITERATIONS):
        assigned_df = points_df.withColumn("nearest", model.nearest())
        segment_stats = sorted(
            assigned_df.groupBy("nearest.segment_no")
            .agg(_mean_point(), farthest)
            .collect()
        )
        centroids = [segment["mean"] for segment in segment_stats]
        max_distance, farthest_point = max(
            segment["farthest"] for segment in segment_stats
        )
        if len(centroids) < k and not np.isclose(max_distance, 0, atol=1e-20):
            # Reinitialize an empty cluster with the point farthest from its assigned centroid.
            centroids.append(farthest_point)
        elif len(centroids) == len(model.centres) and np.allclose(
            centroids, model.centres, atol=_TOLERANCE
        ):
            return model
        model = replace(model, centres=centroids)
    raise RuntimeError(_NOT_CONVERGED_MESSAGE)
