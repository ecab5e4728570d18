"""Tests for fuzzy name matching at edit distance one and probabilistic record linkage."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from burnish.matching import identities, probabilistic, similar_names
from burnish.matching.probabilistic import FIELDS, count_agreements, fit_match_model
from burnish.matching.similar_names import find_one_edit_pairs
from tests.brute_force import is_one_edit_apart
from tests.helpers import assert_rows


def _assert_all_pairs_found(table, names):
    expected = [
        (a, b, 1, 1)
        for a, b in combinations(sorted(names), 2)
        if is_one_edit_apart(a, b)
    ]
    assert_rows(find_one_edit_pairs(table("name string", *names), "name"), expected)


@pytest.mark.parametrize("piece_length", [2, 3, 64])
def test_finds_all_one_edit_pairs_among_short_strings(table, monkeypatch, piece_length):
    monkeypatch.setattr(similar_names, "_PIECE_LENGTH", piece_length)
    _assert_all_pairs_found(
        table,
        [
            "".join(chars)
            for size in range(1, 6)
            for chars in product("aé😀", repeat=size)
        ],
    )


def test_finds_single_edit_at_any_position_in_long_string(table):
    text = "".join(random.Random(0).choices("abcé", k=50_000))
    _assert_all_pairs_found(
        table,
        [
            text,
            text[1:],
            text + "x",
            text[:30_016] + "x" + text[30_017:],
            "x" + text[1:-1],
        ],
    )


def test_agreement_counts_match_brute_force_comparison(table):
    rng = random.Random(0)
    rows = [
        tuple(rng.choice([None, "x", "x", "y", "z"]) for _ in "abc") for _ in range(120)
    ]
    patterns = (
        frozenset(name for name, a, b in zip("abc", *pair) if a and a == b)
        for pair in combinations(rows, 2)
    )
    assert count_agreements(
        table("a string, b string, c string", *rows), len(rows), "abc"
    ) == Counter(patterns)


def test_agreement_counts_for_all_fields_are_exact_with_bounded_partitions(
    table, monkeypatch
):
    monkeypatch.setattr(probabilistic, "_CONTACTS_PER_TASK", 10)
    rng, rows = random.Random(1), []
    for _ in range(150):
        null_fields = {
            rng.choice([name, f"common_{name}"]) for name in ("email", "phone")
        }
        rows.append(
            tuple(
                None if name in null_fields else rng.choice([None, "x", "x", "y"])
                for name in FIELDS
            )
        )
    contacts_df = table(", ".join(f"{name} string" for name in FIELDS), *rows).coalesce(
        1
    )
    patterns = (
        frozenset(name for name, a, b in zip(FIELDS, *pair) if a and a == b)
        for pair in combinations(rows, 2)
    )
    assert Counter(count_agreements(contacts_df, len(rows))) == Counter(patterns)
    partition_sizes = (
        probabilistic._build_agreement_keys(contacts_df, len(rows), FIELDS)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) <= 10 * 63


def test_identity_resolution_shuffles_each_key_at_most_twice(table, monkeypatch):
    plans = []
    original_connected_components = identities.connected_components

    def capture_plan(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return original_connected_components(edges)

    monkeypatch.setattr(identities, "connected_components", capture_plan)
    df = table(
        "id bigint, a string, b string",
        (1, "x", None),
        (2, "x", "y"),
        (3, "z", "y"),
        (4, "y", "x"),
    )
    assert_rows(
        identities.resolve_identities(df, "id", [df.a, df.b]),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    )
    # An earlier shuffle found the shared keys. These two exchanges are the two sides of the join on those keys.
    assert plans[0].count("Exchange") == 2


def test_model_recovers_true_agreement_probabilities():
    m_probs = dict(zip("abcd", (0.9, 0.8, 0.6, 0.7)))
    u_probs = dict(zip("abcd", (1e-7, 1e-3, 1e-3, 0.2)))

    def compute_likelihood(probs, pattern):
        return math.prod(
            prob if name in pattern else 1 - prob for name, prob in probs.items()
        )

    patterns = [
        frozenset(names) for size in range(5) for names in combinations("abcd", size)
    ]
    counts = {
        p: round(
            1e6 * compute_likelihood(m_probs, p) + 1e11 * compute_likelihood(u_probs, p)
        )
        for p in patterns
    }
    model = fit_match_model(counts, [[name] for name in "abcd"])
    assert [
        comparison.if_match[1] for comparison in model.comparisons
    ] == pytest.approx(list(m_probs.values()), rel=0.01)
    # 21,600 matching pairs and 7,984 non-matching pairs agree only on field "a".
    assert model.probability(frozenset("a")) == pytest.approx(
        21_600 / (21_600 + 7_984), rel=0.01
    )
    assert model.rules(0.7) == [["a"]] and model.rules(0.9) == [
        ["a", "b"],
        ["a", "c"],
        ["a", "d"],
    ]


def test_fit_raises_when_model_does_not_converge(monkeypatch):
    monkeypatch.setattr("burnish.matching.probabilistic._MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_match_model(
            {frozenset(): 1000, frozenset("a"): 50, frozenset("ab"): 20}, [["a"], ["b"]]
        )
