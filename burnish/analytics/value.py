"""Customer lifetime value and recency, frequency and monetary (RFM) scores.

Purchases are aggregated to one row per buyer before any join. A hot key, such as a guest account
with a large share of the ledger, is partially aggregated map-side and does not overload one task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnish.analytics.ledger import deduplicate_purchases, mean_amount, total_amount
from burnish.functions.dates import days_until, time_literal
from burnish.functions.headers import unique_names
from burnish.functions.numbers import count_true
from burnish.operators.distribution import Distribution
from burnish.storage import Scratch, materialize

# Maps each RFM measure to its score column. Lower recency_days gives a higher score.
RFM_SCORE_COLUMNS = {
    "recency_days": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}
MAX_SCORE = 5


def _aggregate_by_buyer(
    purchases: DataFrame, columns: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    valid_df = purchases.dropna(subset=["customer_id"])
    return (
        deduplicate_purchases(valid_df, "customer_id", *columns)
        .groupBy("customer_id")
        .agg(*measures)
    )


def add_lifetime_value(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add purchase_count, total_amount and mean_amount. The count and total are 0 for customers with no purchases."""
    measures = [
        F.count("*").alias("purchase_count"),
        F.sum("amount").alias("total_amount"),
        mean_amount(F.sum("amount"), F.count("amount")).alias("mean_amount"),
    ]
    joined_df = customers.join(
        _aggregate_by_buyer(purchases, ["amount"], measures), "customer_id", "left"
    )
    return joined_df.fillna(0, ["purchase_count", "total_amount"])


def _rfm_aggregates(as_of: datetime, prefix: str = "") -> list[Column]:
    """Build the RFM aggregates over purchases before `as_of`. All three are null for a buyer with no such purchases."""
    is_before_cutoff = F.col("purchased_at") < time_literal(as_of)
    last_purchase = F.max(F.when(is_before_cutoff, F.col("purchased_at")))
    measures = (
        days_until(last_purchase, as_of),
        F.count_if(is_before_cutoff),
        total_amount(F.when(is_before_cutoff, F.col("amount"))),
    )
    return [
        F.when(last_purchase.isNotNull(), measure).alias(prefix + name)
        for name, measure in zip(RFM_SCORE_COLUMNS, measures)
    ]


def compute_rfm_measures(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency_days, frequency and monetary per buyer from purchases before `as_of`."""
    filtered_df = purchases.where(F.col("purchased_at") < time_literal(as_of))
    return _aggregate_by_buyer(
        filtered_df, ["purchased_at", "amount"], _rfm_aggregates(as_of)
    )


def _rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champion")
        .when((r >= 3) & (f >= 3), "loyal")
        .when(r >= 3, "promising")
        .when(f >= 3, "at_risk")
        .when(r.isNotNull(), "dormant")
    )


def _with_scores(buyers: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """Score materialized measures by exact quintile. Unlike ntile, this gives ties the same score and avoids a sort."""
    columns = [prefix + measure for prefix in prefixes for measure in RFM_SCORE_COLUMNS]
    distribution = Distribution(buyers, columns)
    counts = {name: distribution.count(name) for name in columns}
    ranks = {
        name: [k * (n - 1) // MAX_SCORE for k in range(1, MAX_SCORE) if n]
        for name, n in counts.items()
    }
    thresholds = distribution.values_at(ranks)
    for prefix in prefixes:
        scores = {}
        for measure, score_column in RFM_SCORE_COLUMNS.items():
            name = prefix + measure
            value = F.col(name)
            num_exceeded = count_true(
                value > thresholds[name][rank] for rank in ranks[name]
            )
            score = (
                MAX_SCORE - num_exceeded
                if measure == "recency_days"
                else 1 + num_exceeded
            )
            scores[prefix + score_column] = F.when(value.isNotNull(), score)
        buyers = buyers.withColumns(scores).withColumn(
            prefix + "segment", _rfm_segment(*map(F.col, scores))
        )
    return buyers


def score_buyers(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Return each buyer's RFM measures, scores from 1 to 5, and resulting segment."""
    return _with_scores(materialize(compute_rfm_measures(purchases, as_of)))


def build_buyer_features(
    purchases: DataFrame, as_of: datetime, scratch: Scratch
) -> DataFrame:
    """Compute lifetime_value and the `score_buyers` columns per buyer in a single pass over the ledger."""
    measures = [F.sum("amount").alias("lifetime_value"), *_rfm_aggregates(as_of)]
    return _with_scores(
        scratch.stage(
            _aggregate_by_buyer(purchases, ["purchased_at", "amount"], measures)
        ).table
    )


def add_buyer_features(customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Left join the `build_buyer_features` output. Customers with no purchases get lifetime_value 0 and null scores.

    A customer column whose name collides with a feature is kept with a suffix, e.g. lifetime_value_2.
    """
    feature_columns = buyers.drop("customer_id").columns
    renamed_df = customers.toDF(
        *unique_names([*feature_columns, *customers.columns])[len(feature_columns) :]
    )
    return renamed_df.join(buyers, "customer_id", "left").fillna(0, ["lifetime_value"])


def count_segment_transitions(
    purchases: DataFrame, from_time: datetime, to_time: datetime
) -> DataFrame:
    """Count buyers per segment transition between two points in time. New buyers have a from_segment of "new"."""
    filtered_df = purchases.where(F.col("purchased_at") < time_literal(to_time))
    measures = [*_rfm_aggregates(from_time, "from_"), *_rfm_aggregates(to_time, "to_")]
    buyers = _with_scores(
        materialize(
            _aggregate_by_buyer(filtered_df, ["purchased_at", "amount"], measures)
        ),
        ["from_", "to_"],
    )
    buyer_count = F.count("*")
    return (
        buyers.fillna({"from_segment": "new"})
        .groupBy("from_segment", "to_segment")
        .agg(
            buyer_count.alias("customer_count"),
            (
                buyer_count
                / F.sum(buyer_count).over(Window.partitionBy("from_segment"))
            ).alias("from_share"),
        )
    )
