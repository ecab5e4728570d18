"""Tests for repetition metrics against a brute-force reference implementation."""

import re
from collections import Counter

import pytest

from burnish.llm import queries
from burnish.llm.repetition import RepetitionRules, drop_repetitive, evaluate_repetition
from tests.helpers import assert_rows, get_physical_plan, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    load_sample_texts,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + j
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for j in range(ngram_size)
    }


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols, num_repeated_words = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        find_repeated_ngram_positions(words, 5)
    )
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_repetition_metrics_match_brute_force(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\na b\n \n \na b\r\na b",
        *(generate_text(n, n, 2 + n % 5) for n in range(90)),
    ]
    texts += texts[-3:]
    rows_by_id = collect_by_id(
        evaluate_repetition(
            table(DOCS_SCHEMA, *enumerate(texts)), RepetitionRules(min_repeat_words=4)
        )
    )
    for doc_id, text in enumerate(texts):
        row, words = rows_by_id[doc_id], split_words(text)
        repeated_positions = find_repeated_ngram_positions(words, 4)
        assert (*row[2:7], row.base_failed) == compute_base_metrics(text)
        assert row.longest_repeat == max(
            (
                n
                for n in range(1, len(words))
                if find_repeated_ngram_positions(words, n)
            ),
            default=0,
        )
        assert [
            i for start, end in row.repeat_spans for i in range(start, end)
        ] == sorted(repeated_positions)
        assert all(end not in repeated_positions for _, end in row.repeat_spans)
        assert row.covered_fraction == pytest.approx(
            sum(len(words[i]) for i in repeated_positions) / max(row.word_chars, 1)
        )


def test_thresholds_apply_independently_and_boundary_values_pass(table):
    short_words = "a b c d e"
    long_words = " ".join(letter * 40 for letter in "abcde")
    passage = generate_text(1, 201)
    cases = {
        f"{short_words} {generate_text(2, 40)} {short_words}": (False, True),
        f"{short_words} {generate_text(2, 39)} {short_words}": (True, False),
        f"{long_words} {generate_text(2, 60)} {long_words}": (False, False),
        f"{passage} {generate_text(3, 5000)} {passage}": (False, False),
        generate_text(4, 10): (False, True),
        generate_text(4, 9): (True, False),
    }
    rows = evaluate_repetition(table("text string", *cases)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_long_text_is_evaluated_without_truncation(table):
    repeated_phrase = "z y x w v u"
    metrics_df = evaluate_repetition(
        table(
            "text string",
            "ha " * 300_000,
            f"{repeated_phrase} {generate_text(5, 300_000)} {repeated_phrase}",
        )
    )
    assert sorted(values(metrics_df.select("longest_repeat"))) == [6, 299_999]


def test_colliding_columns_are_overwritten_by_evaluate_and_preserved_by_drop(table):
    valid_row = (None, generate_text(6, 20), "mine", "too")
    docs = table(
        f"{DOCS_SCHEMA}, kept string, `row.x` string",
        valid_row,
        valid_row,
        (1, None, None, None),
    )
    assert_rows(evaluate_repetition(docs).select("kept"), [(True,), (True,), (False,)])
    assert_rows(drop_repetitive(docs), [valid_row, valid_row])
    assert drop_repetitive(docs.limit(0)).collect() == []
    assert get_physical_plan(drop_repetitive(docs)).count("ArrowEvalPython") == 1


def test_query_computes_metrics_for_all_sample_documents(spark, sample_dir):
    actual = {
        doc_id: row[1:7]
        for doc_id, row in collect_by_id(
            queries.repetition_quality(spark, sample_dir)
        ).items()
    }
    assert actual == {
        doc_id: compute_base_metrics(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
