"""Machine learning queries: churn prediction, imputation and customer segmentation."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.analytics.value import compute_rfm_measures
from burnish.functions.numbers import finite
from burnish.learning.churn import (
    churn_probability,
    evaluate_churn_model,
    fit_churn_model,
)
from burnish.learning.imputation import Imputer
from burnish.learning.segments import fit_segments
from burnish.queries.inputs import AS_OF, PROFILE_NUMERIC_COLUMNS
from burnish.sources.tables import load
from burnish.storage import (
    join_path,
    new_temp_path,
    report,
    materialize,
    write_metadata,
)


def _load_profiles_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all profiles and flag every fifth as `held_out`. Holdout rows are scored but excluded from training."""
    return load(spark, data_dir, "shop_profiles").withColumn(
        "held_out", F.col("profile_no") % 5 == 0
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's churn probability, and save the model and its holdout metrics."""
    profiles_df = _load_profiles_with_holdout(spark, data_dir)
    model = fit_churn_model(
        profiles_df.where("NOT held_out"),
        "churned",
        [name for name in PROFILE_NUMERIC_COLUMNS if name != "churned"],
    )
    model.store(spark, join_path(new_temp_path(spark, "model"), "churn.json"))
    report(
        spark,
        "held_out_churn_quality",
        evaluate_churn_model(model, profiles_df.where("held_out"), "churned"),
    )
    return profiles_df.select(
        "profile_no", "held_out", churn_probability(model).alias("churn_probability")
    )


def learned_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing session lengths from each profile's other features and save the holdout errors."""
    profiles_df = _load_profiles_with_holdout(spark, data_dir)
    feature_cols = [
        name
        for name in PROFILE_NUMERIC_COLUMNS
        if name not in ("session_minutes", "churned")
    ]
    imputer = Imputer.fit(
        profiles_df.where("NOT held_out"), "session_minutes", feature_cols
    )
    report(
        spark,
        "held_out_imputation_error",
        imputer.errors(profiles_df.where("held_out")),
    )
    observed = finite(F.col("session_minutes"))
    predicted = imputer.predict()
    return profiles_df.select(
        "profile_no",
        "held_out",
        observed.isNull().alias("was_missing"),
        predicted.alias("predicted_minutes"),
        F.coalesce(observed, predicted).alias("filled_minutes"),
    )


def learned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five RFM segments and save the centroids and scaling parameters."""
    rfm_df = materialize(
        compute_rfm_measures(load(spark, data_dir, "purchases"), AS_OF)
    )
    model = fit_segments(rfm_df)
    write_metadata(
        spark, join_path(new_temp_path(spark, "model"), "segments.json"), asdict(model)
    )
    return model.assign(rfm_df)
