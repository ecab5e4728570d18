"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

import pytest

from burnish.llm import decontamination, queries
from burnish.llm.decontamination import drop_contaminated, flag_contaminated
from tests.helpers import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    load_sample_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1}. Then {5} walks another {3} {6} alone. How far from home does {0} end up?"
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ida", 5, 2.5, "km", "Tom", "km")
PASSAGE = generate_text(1, 60).split()
BENCHMARK = [
    (1, QUESTION),
    (2, " ".join(PASSAGE)),
    (3, "Name the largest desert"),
    (4, "Add 1, 2, 3, 4, 5 and 6"),
]

# Maps each text to its expected (item_ids, reparameterised) result.
CASES = {
    QUESTION: ([1], False),
    QUESTION.upper().replace(" ", "!!\n"): ([1], False),
    QUESTION_TEMPLATE.format("Zoë", "Li", "1,200", "three", "miles", "Zoë", "mile"): (
        [1],
        True,
    ),
    QUESTION_TEMPLATE.format("Zoë", "Li", 7, 3, "miles", "Omar", "miles"): ([], False),
    QUESTION_TEMPLATE.format("Zoë", "Zoë", 7, 3, "miles", "Zoë", "miles"): ([], False),
    QUESTION_TEMPLATE.format("Zoë", "Li", 7, 3, "miles", "Zoë", "hours"): ([], False),
    " ".join(PASSAGE[20:33]): ([2], False),
    " ".join(PASSAGE[20:32]): ([], False),
    " ".join([*PASSAGE[:9], "inserted", *PASSAGE[9:18]]): ([2], False),
    f"name the largest desert. {QUESTION}": ([1, 3], False),
    "Add 1 2 3 4 5 and 6": ([4], False),
    "Add 9, 8, 7, 6, 5 and 4": ([], False),
}


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_BYTES])
def test_matches_require_consistent_parameters_and_min_length(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_limit)
    docs = table(
        DOCS_SCHEMA,
        *[
            (n, f"{generate_text(n + 5, 30)} {text} {generate_text(n + 50, n)}")
            for n, text in enumerate(CASES)
        ],
    )
    rows_by_id = collect_by_id(flag_contaminated(docs, table(ITEMS_SCHEMA, *BENCHMARK)))
    assert [
        (rows_by_id[n].item_ids, rows_by_id[n].reparameterised)
        for n in range(len(CASES))
    ] == list(CASES.values())
    assert all(row.contaminated == bool(row.item_ids) for row in rows_by_id.values())


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_BYTES])
def test_detects_parameter_heavy_items_with_different_values(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_limit)
    format_sum_question = "{} has {} dollars, {} has {} dollars and {} has {} dollars. How many dollars in total?".format
    format_mean_question = ("Find the mean of" + " {}," * 20).format
    items = (
        format_sum_question("Tom", 5, "Ana", 12, "Bo", 7),
        format_mean_question(*range(20)),
        "Tom buys 5 pears",
        "Add 1 2 3 4 5 6 7 8 9 10 11 12",
    )
    cases = {
        format_sum_question("Tom", 9, "Ana", 12, "Bo", 7): ([0], 1.0, True),
        format_sum_question("Li", 1, "Zoë", 2, "Omar", 3): ([0], 1.0, True),
        format_sum_question("Li", 1, "Li", 2, "Omar", 3): ([], 0.0, False),
        format_mean_question(*range(100, 120)): ([1], 1.0, True),
        " ".join(map(str, range(100, 140))): ([], 0.0, False),
        "Li buys 8 pears": ([2], 1.0, True),
        "Add 1 2 3 4 5 6 7 80 90 100 110 120": ([], 0.0, False),
    }
    docs = table(
        DOCS_SCHEMA,
        *[
            (n, f"{generate_text(n, 30)} {text} {generate_text(n + 50, 9)}")
            for n, text in enumerate(cases)
        ],
    )
    rows_by_id = collect_by_id(
        flag_contaminated(docs, table(ITEMS_SCHEMA, *enumerate(items)))
    )
    actual = [
        (
            rows_by_id[n].item_ids,
            rows_by_id[n].item_share,
            rows_by_id[n].reparameterised,
        )
        for n in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_parameter_conflict_does_not_suppress_adjacent_match(table):
    format_dice_question = (
        "{} rolls a die again and again and writes down what it shows:" + " {}" * 16
    ).format
    docs = table(
        DOCS_SCHEMA,
        (1, QUESTION.replace("does Tom", "does Omar")),
        (2, format_dice_question("Li", *range(20, 36))),
    )
    benchmark = table(
        ITEMS_SCHEMA,
        (1, QUESTION),
        (2, format_dice_question("Tom", *[1, 2, 3, 4, 5, 6] * 3)),
    )
    assert_rows(
        flag_contaminated(docs, benchmark).select("doc_id", "item_ids"),
        [(1, [1]), (2, [2])],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Five windows per cell matches the load of ten million windows on the full-size Bloom filter.
    monkeypatch.setattr(decontamination, "_CELL_BITS", 10)
    windows_df = spark.range(205_000).selectExpr("id", "xxhash64(id) AS template_hash")
    candidates_df = decontamination._apply_bloom_filter(
        windows_df, windows_df.where("id < 5000")
    )
    assert candidates_df.where("id < 5000").count() == 5000
    assert candidates_df.where("id >= 5000").count() < 0.015 * 200_000


def test_unrelated_number_sequences_are_not_joined(table):
    def format_number_range(start, stop):
        return " ".join(map(str, range(start, stop)))

    docs = table(
        DOCS_SCHEMA,
        (1, format_number_range(0, 100_000)),
        (2, format_number_range(10**6, 10**6 + 50)),
    )
    benchmark = table(
        ITEMS_SCHEMA,
        *[(n, format_number_range(n * 10**6, n * 10**6 + 50)) for n in range(1, 200)],
    )
    assert_rows(
        flag_contaminated(docs, benchmark).select("doc_id", "item_ids"),
        [(1, []), (2, [1])],
    )


def test_edge_case_rows_are_flagged_independently(table):
    clean_rows = [(None, text, "mine", 1) for text in EDGE_CASE_TEXTS] + [
        (1, "clean", None, None)
    ] * 2
    contaminated_rows = [
        (1, f"{generate_text(0, 100_000)} {QUESTION}", None, None),
        *[(None, QUESTION, "mine", 2)] * 2,
    ]
    docs = table(
        f"{DOCS_SCHEMA}, contaminated string, key int", *clean_rows, *contaminated_rows
    )
    benchmark = table(
        ITEMS_SCHEMA, (None, QUESTION), (None, QUESTION), (5, None), (6, ""), (7, "one")
    )
    assert_rows(drop_contaminated(docs, benchmark), clean_rows)
    assert flag_contaminated(docs, benchmark).where("contaminated").count() == len(
        contaminated_rows
    )


def test_empty_tables(table):
    assert (
        flag_contaminated(table(DOCS_SCHEMA), table(ITEMS_SCHEMA, *BENCHMARK)).collect()
        == []
    )
    assert_rows(
        drop_contaminated(table(DOCS_SCHEMA, (1, QUESTION)), table(ITEMS_SCHEMA)),
        [(1, QUESTION)],
    )


def test_query_matches_substring_search_on_sample(spark, sample_dir):
    def normalize_texts(texts):
        return {
            key: " " + " ".join(re.findall(r"\w+", text.lower())) + " "
            for key, text in texts.items()
        }

    items = normalize_texts(load_sample_texts(sample_dir, "benchmark"))
    docs = normalize_texts(load_sample_texts(sample_dir))
    expected = [
        (doc_id, sorted(n for n in items if items[n] in text))
        for doc_id, text in docs.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).select("doc_id", "item_ids"),
        expected,
    )
