"""Test the positive-unlabelled (PU) toxicity classifier. The insults are synthetic."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from burnish.llm import queries
from burnish.llm.toxicity import fit_toxicity_model, risk_slopes, score_toxicity
from tests.helpers import assert_rows, read_rows, values
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, generate_text

INSULTS = ["Snarfhead", "blorp!", "gribbler", "ZONKWIT", "plonkface"]


def is_toxic(n):
    return n % 8 == 0


def document(n):
    return " ".join(
        [
            generate_text(n, 20 + n % 60, 800),
            *random.Random(n).sample(INSULTS, 2 * is_toxic(n)),
        ]
    )


@pytest.fixture(scope="module")
def model(table):
    positives = table(
        "text string", None, *map(document, range(0, 2400, 24)), *[document(0)] * 50
    )
    unlabelled = table("text string", *EDGE_CASE_TEXTS, *map(document, range(2400)))
    return fit_toxicity_model(
        positives, unlabelled, prior=1 / 8, rows_per_classifier=900
    )


def test_classifies_unseen_documents_without_negative_labels(table, model):
    scored = score_toxicity(
        table(DOCS_SCHEMA, *[(n, document(n)) for n in range(5000, 5800)]), model
    ).collect()
    assert sum((row.toxicity >= 0.5) != is_toxic(row.doc_id) for row in scored) <= 4


def test_edge_cases_get_lowest_score_and_long_texts_are_not_truncated(table, model):
    texts = [*EDGE_CASE_TEXTS, None, "filler " * 300_000 + " ".join(INSULTS)]
    docs = table(
        f"{DOCS_SCHEMA}, toxicity string", *[(None, text, "mine") for text in texts]
    )
    *non_toxic_scores, toxic_score = values(
        score_toxicity(docs, model).select("toxicity")
    )
    assert (
        len(set(non_toxic_scores)) == 1
        and 0 <= non_toxic_scores[0] < 0.5 < toxic_score <= 1
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_flags_unseen_insult_variants_but_not_single_occurrence_in_long_text(table):
    def make_text(n):
        variants = [f"snarfel{generate_text(f'{n} {i}', 1, 10**9)}" for i in range(4)]
        if is_toxic(n):
            return " ".join([generate_text(n, 60, 800), *variants])
        return (
            " ".join([generate_text(n, 600, 800), variants[0]])
            if n % 8 == 1
            else generate_text(n, 60, 800)
        )

    positives, unlabelled = (
        table("text string", *map(make_text, range(0, 1600, step))) for step in (16, 1)
    )
    model = fit_toxicity_model(positives, unlabelled, prior=1 / 8)
    scored = score_toxicity(
        table(DOCS_SCHEMA, *[(n, make_text(n)) for n in range(5000, 5400)]), model
    ).collect()
    assert sum((row.toxicity >= 0.5) != is_toxic(row.doc_id) for row in scored) <= 2


def test_learns_rare_insults_among_thousands_of_common_ones(table):
    common = generate_text("common", 5000, 10**9)
    rare = generate_text("rare", 3, 10**9).replace("q", "x")
    toxic = [
        f"{common if n < 24 else rare} {generate_text(n, 5, 800)}" for n in range(40)
    ]
    non_toxic = [generate_text(n, 900, 800) for n in range(1600)]
    model = fit_toxicity_model(
        table("text string", *toxic),
        table("text string", *toxic, *non_toxic),
        prior=1 / 41,
    )
    assert set(f"{common} {rare}".split()) <= set(model.terms)
    scores = values(
        score_toxicity(table("text string", "", rare), model).select("toxicity")
    )
    assert scores[0] < scores[1]


def test_negative_risk_reverses_gradient():
    # Two positive examples followed by four unlabelled rows, two of which are toxic according to the prior.
    calibrated = np.array([0.9, 0.9, 0.9, 0.9, 0.1, 0.1])
    overfitted = np.array([0.9, 0.9, 0.1, 0.1, 0.1, 0.1])
    assert np.sign(risk_slopes(0.5, 2, calibrated)).tolist() == [-1, -1, 1, 1, 1, 1]
    assert np.sign(risk_slopes(0.5, 2, overfitted)).tolist() == [1, 1, -1, -1, -1, -1]


def test_falls_back_to_prior_without_positive_or_unlabelled_rows(table):
    docs = table("text string", "a b")
    empty = table("text string")
    for positives, unlabelled in [(empty, docs), (docs, empty)]:
        assert values(
            score_toxicity(docs, fit_toxicity_model(positives, unlabelled, 0.2))
        ) == [pytest.approx(0.2)]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = read_rows(sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    error_count = sum(
        scored[label["doc_id"]].predicted != label["toxic"] for label in held_out
    )
    assert error_count <= sum(label["toxic"] for label in held_out) / 2

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    schema = pq.read_schema(Path(sample_dir, "labels.parquet"))
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    shutil.copy(Path(sample_dir, "documents.parquet"), tmp_path)
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), scored.values())
