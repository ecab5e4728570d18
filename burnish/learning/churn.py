"""Training, scoring and evaluation of the customer churn model."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.learning.linear import LinearModel, fit_features
from burnish.schema import column

_SCORE_STEPS = 10_000


def fit_churn_model(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression on the rows labelled 0 or 1.

    Falls back to the smoothed base rate if either class is missing or no feature varies.
    """
    labelled_df = train_df.where(column(label_col).isin(0, 1))
    num_churned, num_retained = labelled_df.agg(
        F.count_if(column(label_col) == 1), F.count_if(column(label_col) == 0)
    ).first()
    features = [
        feature
        for feature in fit_features(labelled_df, feature_cols).values()
        if feature.low < feature.high
    ]
    if not (num_churned and num_retained and features):
        return LinearModel(math.log((num_churned + 1) / (num_retained + 1)))
    return LinearModel.fit(
        LogisticRegression(regParam=1e-4, tol=1e-4),
        labelled_df,
        column(label_col),
        features,
    )


def churn_probability(model: LinearModel) -> Column:
    """Return each row's churn probability, which is never null."""
    return 1 / (1 + F.exp(-model.score()))


def evaluate_churn_model(
    model: LinearModel, holdout_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the row count, churn rate, mean predicted probability and ROC AUC for the labelled rows."""
    scored_df = holdout_df.where(column(label_col).isin(0, 1)).select(
        column(label_col).alias("left"), churn_probability(model).alias("p")
    )
    # Compute AUC over fixed-width score bins to avoid sorting or collecting individual rows.
    bins_df = scored_df.groupBy(F.floor(F.col("p") * _SCORE_STEPS)).agg(
        F.sum("left"), F.count("*"), F.sum("p")
    )
    num_churned = num_retained = concordant_pairs = probability_sum = 0
    for _, positives, bin_size, bin_sum in sorted(bins_df.collect()):
        concordant_pairs += positives * (num_retained + (bin_size - positives) / 2)
        num_churned = num_churned + positives
        num_retained = num_retained + bin_size - positives
        probability_sum = probability_sum + bin_sum
    total = num_churned + num_retained
    return {
        "rows": total,
        "churn_rate": num_churned / total if total else None,
        "mean_probability": probability_sum / total if total else None,
        "roc_auc": (
            concordant_pairs / (num_churned * num_retained)
            if num_churned and num_retained
            else None
        ),
    }
