"""Test sketches and learned models against error bounds, since they have no exact expected output."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from burnish.analytics.periods import daily_buyer_sketches, estimate_buyers_between
from burnish.learning.churn import (
    churn_probability,
    evaluate_churn_model,
    fit_churn_model,
)
from burnish.learning.imputation import Imputer
from burnish.learning.linear import LinearModel
from burnish.learning.segments import fit_segments
from burnish.queries import (
    analytics,
    analytics_sql,
    duplicates,
    learning,
    quality,
    repair,
)
from burnish.sources.tables import load
from tests import datasets
from tests.brute_force import non_null_values, standardize_text
from tests.helpers import assert_matches_sql, parametrize_queries, read_rows, values


def _finite_values(rows, column):
    return np.array(
        list(filter(math.isfinite, non_null_values(rows, column))), dtype=float
    )


def _is_near_quantile(estimate, numbers, quantile, tolerance):
    min_rank = (quantile - tolerance) * len(numbers) - 1
    max_rank = (quantile + tolerance) * len(numbers) + 1
    return (numbers < estimate).sum() <= max_rank and (
        numbers <= estimate
    ).sum() >= min_rank


def _roc_auc(labels, scores):
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


@parametrize_queries(quality.approx_column_profile)
def test_approximate_profile_is_within_error_bounds(result, data_dir):
    profiles = read_rows(data_dir, "shop_profiles")
    report = result.collect()
    assert len(report) == 12
    for column, value_count, distinct_count, *quartiles in report:
        numbers = _finite_values(profiles, column)
        assert value_count == len(numbers)
        assert distinct_count == pytest.approx(
            len(set(numbers)), rel=0.05, abs=2 if value_count else 0
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert (
                _is_near_quantile(estimate, numbers, quantile, 0.01)
                if value_count
                else estimate is None
            )


@parametrize_queries(repair.approx_high_value)
def test_approximate_high_value_is_within_error_bounds(result, data_dir):
    records = read_rows(data_dir, "customer_records")
    rows = sorted(result.collect())
    observed = _finite_values(records, "revenue")
    assert len(rows) == len(records)
    assert [row.revenue for row in rows if not row.was_missing] == list(observed)
    assert all(row.is_high_value == (row.revenue >= row.threshold) for row in rows)
    if rows:
        (fill_value,), (threshold,) = {
            row.revenue for row in rows if row.was_missing
        }, {row.threshold for row in rows}
        assert _is_near_quantile(fill_value, observed, 0.5, 0.001)
        assert _is_near_quantile(
            threshold, np.array([row.revenue for row in rows]), 0.9, 0.001
        )


@parametrize_queries(analytics.approx_period_customers)
def test_approximate_distinct_buyers_are_within_error_bounds(spark, result, data_dir):
    buyers = defaultdict(set)
    for row in read_rows(data_dir, "purchases"):
        if row["purchased_at"] and row["customer_id"] is not None:
            day = row["purchased_at"].date()
            for period in (
                ("day", day),
                ("month", day.replace(day=1)),
                ("year", day.replace(month=1, day=1)),
            ):
                buyers[period].add(row["customer_id"])
    estimates = {(granularity, start): n for granularity, start, n in result.collect()}
    assert estimates == pytest.approx(
        {period: len(ids) for period, ids in buyers.items()}, rel=0.05
    )

    sketches = daily_buyer_sketches(load(spark, data_dir, "purchases"))
    buyers_in_range = (
        buyers["month", date(2023, 12, 1)] | buyers["month", date(2024, 1, 1)]
    )
    estimate = estimate_buyers_between(sketches, date(2023, 12, 1), date(2024, 1, 31))
    assert estimate == pytest.approx(len(buyers_in_range), rel=0.05)


@parametrize_queries(learning.churn_model)
def test_churn_model_scores_all_profiles_and_meets_held_out_auc_threshold(
    result, data_dir
):
    profiles = read_rows(data_dir, "shop_profiles")
    scored = sorted(result.collect())
    assert [row[:2] for row in scored] == [
        (row["profile_no"], row["profile_no"] % 5 == 0) for row in profiles
    ]
    assert all(0 <= row.churn_probability <= 1 for row in scored)
    held_out = [
        (p["churned"], s[2])
        for p, s in zip(profiles, scored)
        if s.held_out and p["churned"] in (0, 1)
    ]
    if len(held_out) >= 500:
        labels, scores = np.array(held_out).T
        assert _roc_auc(labels, scores) >= 0.8
        assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)


def test_churn_model_ignores_held_out_rows(spark, sample_dir, tmp_path):
    profiles = datasets.read(sample_dir)["shop_profiles"]
    modified = [
        row | {"churned": 1, "age": 1e6} if row["profile_no"] % 5 == 0 else row
        for row in profiles.to_pylist()
    ]
    modified_dir = datasets.write(
        {"shop_profiles": pa.Table.from_pylist(modified, profiles.schema)}, tmp_path
    )
    before, after = (
        values(learning.churn_model(spark, d).where("NOT held_out"))
        for d in (sample_dir, modified_dir)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_churn_model_round_trips_and_reports_exact_auc(spark, table, tmp_path):
    df = table(
        "calls bigint, left bigint",
        *[(i % 10, int(i % 10 + i % 7 > 8)) for i in range(70)],
        (None, 1),
    )
    model = fit_churn_model(df, "left", ["calls"])
    model.store(spark, str(tmp_path / "model.json"))
    assert LinearModel.load(spark, str(tmp_path / "model.json")) == model
    labels, scores = np.array(df.select("left", churn_probability(model)).collect()).T
    assert evaluate_churn_model(model, df, "left")["roc_auc"] == pytest.approx(
        _roc_auc(labels, scores)
    )


def test_churn_falls_back_to_base_rate_with_single_class(table):
    df = table("calls bigint, left bigint", (1, 0), (2, 0), (3, 7))
    assert values(
        df.select(churn_probability(fit_churn_model(df, "left", ["calls"])))
    ) == pytest.approx([0.25] * 3)


@parametrize_queries(learning.learned_imputation)
def test_learned_imputation_preserves_observed_values_and_beats_median_baseline(
    result, data_dir
):
    profiles = read_rows(data_dir, "shop_profiles")
    rows = sorted(result.collect())
    assert len(rows) == len(profiles) and all(
        math.isfinite(row.predicted_minutes) for row in rows
    )
    assert [row.filled_minutes for row in rows if not row.was_missing] == list(
        _finite_values(profiles, "session_minutes")
    )
    assert all(
        row.filled_minutes == row.predicted_minutes for row in rows if row.was_missing
    )
    held_out = [row[3:] for row in rows if row.held_out and not row.was_missing]
    if len(held_out) >= 500:
        predicted, actual = np.array(held_out).T
        median = np.median(
            [
                row.filled_minutes
                for row in rows
                if not row.held_out and not row.was_missing
            ]
        )
        assert abs(actual - predicted).mean() <= 0.6 * abs(actual - median).mean()


def test_imputer_handles_one_or_zero_training_rows(table):
    df = table("x double, y double", (1.0, None), (2.0, 5.0))
    assert values(df.select(Imputer.fit(df, "y", ["x"]).predict())) == [5.0, 5.0]
    assert values(df.select(Imputer.fit(df.where("x = 1"), "y", ["x"]).predict())) == [
        None,
        None,
    ]


@parametrize_queries(learning.learned_segments)
def test_learned_segments_converge_with_low_inertia(result, data_dir):
    segments = result
    rfm_sql = f"SELECT customer_id, recency_days, frequency, monetary FROM ({analytics_sql.RFM_SCORES})"
    assert_matches_sql(segments.drop("segment_no"), data_dir, rfm_sql)
    if rows := segments.drop("customer_id").collect():
        log_features = np.log1p(np.array(rows, dtype=float)[:, :3].clip(0))
        assignments = np.array(rows)[:, 3].astype(int)
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(assignments) == set(range(5))
        centroids = np.array(
            [points[assignments == segment_no].mean(axis=0) for segment_no in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
        assert ((points - centroids[assignments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_rare_feature_values_get_separate_segments(table, distinct):
    rows = [(1, 1, Decimal(1))] * 2000 + [
        (1, 1, Decimal(1) + Decimal(i) / 100) for i in range(distinct)
    ]
    buyers = table(
        "recency_days bigint, frequency bigint, monetary decimal(22,2)", *rows
    )
    assert set(values(fit_segments(buyers).assign(buyers))) == set(
        range(min(distinct, 5))
    )


@parametrize_queries(duplicates.learned_duplicate_matching)
def test_learned_matching_assigns_every_contact_once(result, data_dir):
    rows = result.collect()
    assert sorted(row.contact_no for row in rows) == non_null_values(
        read_rows(data_dir, "crm_contacts"), "contact_no"
    )
    identity_by_contact = {row.contact_no: row.identity_no for row in rows}
    sizes = Counter(row.identity_no for row in rows)
    assert all(
        identity_by_contact[row.merged_into] == row.identity_no <= row.contact_no
        for row in rows
    )
    assert all(sizes[row.identity_no] == row.identity_size for row in rows)


def test_learned_matching_has_high_precision_and_recall_on_withheld_customer_ids(
    spark, sample_dir
):
    true_ids = {
        row["contact_no"]: standardize_text(row["cust_id"])
        for row in read_rows(sample_dir, "crm_contacts")
    }
    matched = duplicates.learned_duplicate_matching(spark, sample_dir).collect()
    labelled = [
        (true_ids[row.contact_no].upper(), row.identity_no)
        for row in matched
        if true_ids[row.contact_no]
    ]

    def count_pairs(keys):
        return sum(math.comb(size, 2) for size in Counter(keys).values())

    actual, predicted = zip(*labelled)
    assert count_pairs(labelled) / count_pairs(predicted) >= 0.95
    assert count_pairs(labelled) / count_pairs(actual) >= 0.95
