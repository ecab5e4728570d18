"""Linear models bundled with their feature preprocessing statistics."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.base import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.operators.distribution import Distribution
from burnish.operators.outliers import clamp
from burnish.schema import column
from burnish.storage import read_metadata, write_metadata

# Features are clipped to their 1st and 99th percentiles, and to this many interquartile ranges beyond the quartiles.
_OUTLIER_THRESHOLD = 4


@dataclass(frozen=True)
class Feature:
    """The clipping bounds and median used to preprocess a numeric column."""

    name: str
    low: float
    median: float
    high: float

    def cleaned(self) -> Column:
        """Clip the column and fill missing values with the median. The result is always finite."""
        return F.coalesce(
            clamp(column(self.name), self.low, self.high), F.lit(self.median)
        )


def fit_features(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Feature]:
    """Compute preprocessing statistics for non-empty columns. Quantiles are exact, so refitting is deterministic."""
    features = {}
    for name, quantiles in (
        Distribution(train_df, columns).quantiles([0.01, 0.25, 0.5, 0.75, 0.99]).items()
    ):
        low, q1, median, q3, high = quantiles
        if median is not None:
            iqr_margin = _OUTLIER_THRESHOLD * (q3 - q1) or math.inf
            features[name] = Feature(
                name, max(low, q1 - iqr_margin), median, min(high, q3 + iqr_margin)
            )
    return features


@dataclass(frozen=True)
class LinearModel:
    """A linear model over preprocessed features. Scoring is a column expression, so it works in batch and streaming."""

    intercept: float
    features: Sequence[Feature] = ()
    weights: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        estimator: Predictor,
        train_df: DataFrame,
        label: Column,
        features: Sequence[Feature],
    ) -> Self:
        """Train a linear Spark ML estimator on preprocessed features."""
        vector = array_to_vector(F.array(*[feature.cleaned() for feature in features]))
        model = estimator.fit(
            train_df.select(label.alias("label"), vector.alias("features"))
        )
        return cls(
            model.intercept,
            tuple(features),
            tuple(model.coefficients.toArray().tolist()),
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of features for each row."""
        terms = (
            feature.cleaned() * weight
            for feature, weight in zip(self.features, self.weights)
        )
        return sum(terms, F.lit(self.intercept))

    def store(self, spark: SparkSession, path: str) -> None:
        """Save the weights and preprocessing statistics to a single JSON file."""
        write_metadata(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        metadata = read_metadata(spark, path)
        return cls(
            metadata["intercept"],
            tuple(Feature(**fields) for fields in metadata["features"]),
            tuple(metadata["weights"]),
        )
