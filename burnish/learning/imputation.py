"""Regression imputation of a numeric column from other numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.learning.linear import Feature, LinearModel, fit_features
from burnish.schema import finite_or_null


@dataclass(frozen=True)
class Imputer:
    """A regression imputer for one column. `target` and `model` are None if the column has no observed values."""

    name: str
    target: Feature | None = None
    model: LinearModel | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, target_col: str, feature_cols: Sequence[str]
    ) -> "Imputer":
        """Fit on rows with a finite target value. The target is also clipped so outliers don't skew the fit."""
        observed_df = train_df.where(finite_or_null(train_df, target_col).isNotNull())
        features = fit_features(observed_df, [target_col, *feature_cols])
        target = features.pop(target_col, None)
        if target is None:
            return cls(target_col)
        nonconstant_features = [
            feature for feature in features.values() if feature.low < feature.high
        ]
        if not nonconstant_features or target.low == target.high:
            return cls(target_col, target, LinearModel(target.median))
        estimator = LinearRegression(solver="normal", regParam=1e-6)
        return cls(
            target_col,
            target,
            LinearModel.fit(
                estimator, observed_df, target.cleaned(), nonconstant_features
            ),
        )

    def predict(self) -> Column:
        """Return each row's prediction, clipped to the target's training bounds."""
        if self.model is None:
            return F.lit(None).cast("double")
        return F.least(
            F.greatest(self.model.score(), F.lit(self.target.low)),
            F.lit(self.target.high),
        )

    def errors(self, holdout_df: DataFrame) -> dict[str, float | None]:
        """Return the mean absolute error of the model and of the training median, on rows with an observed target."""
        actual = finite_or_null(holdout_df, self.name)
        median = F.lit(self.target and self.target.median)
        metrics_df = holdout_df.agg(
            F.count(actual).alias("rows"),
            F.avg(F.abs(actual - self.predict())).alias("model_error"),
            F.avg(F.abs(actual - median)).alias("median_error"),
        )
        return metrics_df.first().asDict()
