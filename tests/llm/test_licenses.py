"""Tests for license scanning, using exact shingle containment as the reference."""

import random
import re
from itertools import pairwise

import pytest

from burnish.llm import licenses, queries
from burnish.llm.license_notices import NOTICES
from burnish.llm.licenses import (
    required_band_count,
    min_jaccard_similarity,
    scan_licenses,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    load_sample_texts,
)


def pairs(text):
    return set(pairwise(re.findall(r"\w+(?:\.[0-9]+)*", text.lower())))


def test_band_count_is_minimal_for_target_recall_at_lowest_similarity():
    min_similarity = min(
        min_jaccard_similarity(num_shingles, 0.8) for num_shingles in range(2, 500)
    )
    num_bands = required_band_count(min_similarity, 0.999)
    assert (
        (1 - min_similarity**2) ** num_bands
        <= 0.001
        < (1 - min_similarity**2) ** (num_bands - 1)
    )


def test_distinguishes_similar_notices_at_any_offset(table):
    indexed_notices = enumerate(NOTICES * 2)
    cases = [
        (name, f"{generate_text(n, n % 4)} {text.upper()} {generate_text(n, n % 3)}")
        for n, (name, text) in indexed_notices
    ]
    scanned_df = scan_licenses(table("doc_id string, text string", *cases))
    assert_rows(
        scanned_df.select("doc_id", "licenses"), [(name, [name]) for name, _ in cases]
    )


def test_blockwise_scan_of_edited_notices_matches_exact_containment(table, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BANDS", 3000)
    rng = random.Random(0)
    notices = [(f"L{n}", generate_text(n, n)) for n in (3, 6, 7, 12, 25, 60)]
    texts = []
    for n in range(300):
        words = rng.choice(notices)[1].split()
        for _ in range(rng.randrange(4)):
            edit_pos = rng.randrange(len(words) + 1)
            words[edit_pos : edit_pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            f"{generate_text(100 + n, n % 9)} {' '.join(words)} {generate_text(500 + n, n % 7)}"
        )
    rows_by_id = collect_by_id(
        scan_licenses(table(DOCS_SCHEMA, *enumerate(texts)), notices)
    )
    for doc_id, text in enumerate(texts):
        containment = {
            name: len(pairs(notice) & pairs(text)) / len(pairs(notice))
            for name, notice in notices
        }
        actual = {
            match.license: match.containment
            for match in rows_by_id[doc_id].license_matches
        }
        assert actual == pytest.approx(
            {name: score for name, score in containment.items() if score >= 0.8}
        )


def test_edge_case_rows_are_scanned_independently(table):
    two_notice_text = f"{generate_text(0, 100_000)} Released under the\nMIT license. All rights reserved; all rights reserved."
    expected_matches = [
        (100_000, 100_005, "MIT", 1.0),
        (100_005, 100_008, "LicenseRef-All-Rights-Reserved", 1.0),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, licenses int, key string",
        *[
            (None, text, 1, "mine")
            for text in [*EDGE_CASE_TEXTS, two_notice_text, two_notice_text]
        ],
    )
    rows = scan_licenses(docs).select("key", "license_matches").collect()
    assert (
        sorted(rows)
        == [("mine", [])] * len(EDGE_CASE_TEXTS) + [("mine", expected_matches)] * 2
    )


def test_empty_table_and_notices_without_shingles_yield_no_matches(table):
    assert scan_licenses(table(DOCS_SCHEMA)).collect() == []
    assert (
        scan_licenses(
            table(DOCS_SCHEMA, (1, "MIT MIT")), [("MIT", "MIT"), ("none", None)]
        )
        .first()
        .licenses
        == []
    )


def test_query_finds_all_complete_notices_in_sample_without_false_positives(
    spark, sample_dir
):
    rows_by_id = collect_by_id(queries.declared_licenses(spark, sample_dir))
    texts = load_sample_texts(sample_dir)
    notice_shingles = [(name, pairs(notice)) for name, notice in NOTICES]
    assert rows_by_id.keys() == texts.keys() and any(
        row.licenses for row in rows_by_id.values()
    )
    for doc_id, doc_shingles in zip(texts, map(pairs, texts.values())):
        full_matches = {
            name for name, shingles in notice_shingles if shingles <= doc_shingles
        }
        threshold_matches = {
            name
            for name, shingles in notice_shingles
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        }
        assert full_matches <= set(
            rows_by_id[doc_id].licenses
        ) <= threshold_matches and bool(rows_by_id[doc_id].licenses) == bool(
            threshold_matches
        )
