"""Tests for the pipeline stages on a corpus seeded with one case of each issue. The email address is synthetic."""

import pytest

import corpus_pipeline
from burnish.llm.pieces import decode_pieces
from burnish.llm.tables import SCHEMAS
from burnish.session import run_concurrently
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

BENCHMARK_ITEM = generate_text(100, 30)


@pytest.fixture(scope="module")
def corpus_dir(table, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(0, 6000),
        generate_text(0, 6000).upper(),
        generate_text(0, 6001),
        generate_text(1, 40),
        "buy now " * 50,
        f"{generate_text(2, 40)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 40)} ana@example.com",
        *EDGE_CASE_TEXTS[:5],
    ]
    rows = [
        (n, text, "en", None, text and len(text) or 0) for n, text in enumerate(texts)
    ]
    table(SCHEMAS["documents"], *rows).write.parquet(
        str(output_dir / "documents.parquet")
    )
    table(SCHEMAS["benchmark"], (1, BENCHMARK_ITEM)).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, corpus_dir):
    decoded_df = decode_pieces(corpus_pipeline.run(spark, corpus_dir))
    expected_texts = {
        0: generate_text(0, 6000),
        3: generate_text(1, 40),
        6: f"{generate_text(3, 40)} [EMAIL]",
    }
    assert_rows(
        decoded_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected_texts.items()],
    )


@pytest.mark.parametrize("position, rows_kept", list(enumerate([3, 3, 5, 5, 5])))
def test_stage_handles_edge_case_rows_column_collisions_and_empty_table(
    spark, table, corpus_dir, position, rows_kept
):
    _, stage = corpus_pipeline.STAGES[position]
    colliding_cols = ["kept", "fingerprint", "key", "contaminated", "pii_spans", "row"]
    texts = [
        None,
        "",
        generate_text(4, 20),
        generate_text(4, 20),
        generate_text(5, 100_000),
    ]
    ddl = ", ".join(
        [SCHEMAS["documents"], *[f"{name} string" for name in colliding_cols]]
    )
    docs = table(
        ddl, *[(None, text, None, None, None, *colliding_cols) for text in texts]
    )
    rows, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, docs, corpus_dir).collect(),
        lambda: stage(spark, table(ddl), corpus_dir).collect(),
    )
    assert len(rows) == rows_kept and not empty_result
    assert all(
        row.text in texts and list(row[2:11]) == [None, None, None, *colliding_cols]
        for row in rows
    )
    assert list(rows[0].asDict()) == docs.columns + ["piece_ids", "n_pieces"] * (
        stage is corpus_pipeline.tokenize
    )
