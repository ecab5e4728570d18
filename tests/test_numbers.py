"""Tests for exact quantiles, outlier handling, range rules and missing value imputation."""

import math
from decimal import Decimal

import numpy as np
import pytest

from burnish.operators import distribution
from burnish.operators.distribution import Distribution
from burnish.operators.enrichment import compute_percentile_threshold
from burnish.operators.missing import add_missingness_flags, impute_missing
from burnish.operators.outliers import (
    clip_outliers,
    null_out_of_range,
    compute_converged_bounds,
)
from burnish.operators.repair import fit_repairs
from burnish.settings import Settings
from tests.helpers import values

_RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "long tail": _RNG.lognormal(0, 4, 3000),
    "both signs": _RNG.standard_cauchy(3001),
    "narrow and far from zero": 1e9 + _RNG.normal(size=3000),
    "one hot value": np.append(np.full(1000, 0.5), _RNG.random(2000)),
    "extreme magnitudes": np.array(
        [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.6999e308, 1.7e308, 1.7001e308]
    ),
    "neighbouring doubles": 1 + np.arange(50) * 2.0**-52,
    "single value": np.array([7.0]),
}


@pytest.fixture
def few_bins_per_pass(monkeypatch):
    """Limit the histogram bins per pass so that small tables need as many passes as very large ones."""
    monkeypatch.setattr(distribution, "_BINS_PER_PASS", 1)
    monkeypatch.setattr(distribution, "_FEWEST_PARTS", 16)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_are_exact_even_with_few_bins_per_pass(
    table, few_bins_per_pass, shape
):
    samples = DISTRIBUTIONS[shape]
    quantiles = [0, 0.01, 0.25, 0.5, 0.9, 1]
    df = table("v double", *samples.tolist(), None, math.nan, -math.inf)
    actual = Distribution(df, ["v"]).quantiles(quantiles)["v"]
    assert actual == pytest.approx(
        np.quantile(samples, quantiles), rel=1e-14, abs=1e-323
    )


def test_rank_lookup_preserves_values_beyond_double_precision(table):
    amounts = [Decimal(10**18) + Decimal(i) / 100 for i in range(40)]
    df = table(
        "amount decimal(22,2), n bigint",
        *[(amount, 2**62 + i) for i, amount in enumerate(amounts)],
    )
    actual = Distribution(df, ["amount", "n"]).values_at({"amount": [17], "n": [5]})
    assert actual == {"amount": {17: amounts[17]}, "n": {5: 2**62 + 5}}


@pytest.mark.parametrize(
    "present, absent, percentile",
    [(40, 0, 0.99), (41, 9, 0.9), (40, 45, 0.75), (2, 7, 0.1)],
)
def test_fit_repairs_matches_sequential_clipping_and_imputation(
    table, present, absent, percentile
):
    df = table(
        "revenue double",
        *DISTRIBUTIONS["long tail"][:present].tolist(),
        *[None] * absent,
    )
    fitted = fit_repairs(df, ["revenue"], Settings(high_value_percentile=percentile))[
        "revenue"
    ]
    repaired_df = impute_missing(clip_outliers(df))
    assert fitted.median == pytest.approx(
        compute_percentile_threshold(clip_outliers(df), "revenue", 0.5)
    )
    assert fitted.threshold == pytest.approx(
        compute_percentile_threshold(repaired_df, "revenue", percentile)
    )


@pytest.mark.parametrize(
    "shape", ["long tail", "both signs", "narrow and far from zero"]
)
def test_converged_bounds_match_naive_iteration(table, few_bins_per_pass, shape):
    inliers, iterations = DISTRIBUTIONS[shape], 0
    bounds = compute_converged_bounds(table("v double", *inliers.tolist()), ["v"])["v"]
    while not (
        in_bounds := abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
    ).all():
        inliers = inliers[in_bounds]
        iterations = iterations + 1
    assert (bounds.iterations, bounds.kept) == (iterations, len(inliers))
    assert bounds.upper == pytest.approx(
        inliers.mean() + 3 * inliers.std(ddof=1), rel=1e-12
    )


def test_outliers_are_clipped_to_unrounded_bounds(table):
    clipped = values(clip_outliers(table("v bigint", *[10] * 98, 1000, -1000, None)))
    assert clipped == pytest.approx([10] * 98 + [436.222326, -416.622326, None])


def test_outlier_free_constant_and_sparse_columns_are_not_clipped(table):
    df = table(
        "plain bigint, constant double, lone int",
        *[(i, 0.1, 9 if i == 1 else None) for i in range(1, 7)],
    )
    assert (
        clip_outliers(df).schema == df.schema
        and clip_outliers(df).collect() == df.collect()
    )


def test_clip_outliers_raises_on_missing_column(table):
    with pytest.raises(KeyError):
        clip_outliers(table("v int", 1), ["other"])


def test_range_rules_are_inclusive_and_ignore_non_numeric_strings(table):
    rules = {"age": {"min": 0, "max": 120}, "absent": {"min": 1}}
    assert values(
        null_out_of_range(table("age int", 0, 120, -1, 121, None), rules)
    ) == [0, 120, None, None, None]
    assert values(
        null_out_of_range(table("age string", "forty", "40", " 400"), rules)
    ) == ["forty", "40", None]
    assert values(
        null_out_of_range(table("age int", -5), {"age": {"min": math.nan, "max": None}})
    ) == [-5]


@pytest.mark.parametrize(
    "strategy, fill", [("median", 2.0), ("mean", 3.0), ("mode", 1.0), ("constant", 0.0)]
)
def test_numeric_imputation_strategies(table, strategy, fill):
    df = table("v double", 1.0, 1.0, 2.0, 2.0, 9.0, None, math.nan)
    assert values(impute_missing(df, strategy)) == [1, 1, 2, 2, 9, fill, fill]


def test_unknown_imputation_strategy_raises(table):
    with pytest.raises(ValueError, match="median, mean, mode, constant"):
        impute_missing(table("v double", 1.0), "average")


def test_integer_column_widens_only_for_fractional_fill_value(table):
    imputed_df = impute_missing(
        table("a bigint, b bigint, c bigint", (1, 1, 1), (2, 3, 2), (None, None, 4))
    )
    assert [dtype for _, dtype in imputed_df.dtypes] == ["double", "bigint", "bigint"]
    assert tuple(imputed_df.collect()[-1]) == (1.5, 2, 4)


def test_string_imputation_uses_mode_and_skips_identifiers(table):
    df = table(
        "tier string, fax string, email string",
        ("b", None, "x@example.com"),
        ("a", None, None),
        (None,) * 3,
    )
    assert tuple(impute_missing(df).collect()[-1]) == ("a", "unknown", None)
    assert tuple(impute_missing(df, fill_value="?").collect()[-1]) == ("?", "?", None)
    assert values(impute_missing(table("tier string", "b", "b", "a", None))) == [
        "b",
        "b",
        "a",
        "b",
    ]


def test_missingness_flags_are_added_once_and_only_where_needed(table):
    flagged_df = add_missingness_flags(
        table("a double, b int, _c int", (math.nan, 1, None), (1.0, 2, None))
    )
    reflagged_df = add_missingness_flags(
        impute_missing(flagged_df), ["a", "_c", "absent"]
    )
    assert reflagged_df.columns == ["a", "b", "_c", "a_was_missing"]
    assert values(reflagged_df) == [True, False]
