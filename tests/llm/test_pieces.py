"""Tests for SentencePiece tokenization: lossless round trips, optimal segmentation and parity with the library."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from burnish.llm import queries
from burnish.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces, piece_scores
from tests.helpers import values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_texts,
)


def build_unigram_model(scores):
    """Serialize a unigram model with <unk> and the given piece scores in SentencePiece's protobuf format."""

    def serialize_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return b"".join(
        [
            serialize_piece("<unk>", 0, 2),
            *(serialize_piece(*item, 1) for item in scores.items()),
            serialize_field(3, b""),
        ]
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def test_encode_decode_round_trip(table):
    texts = [*EDGE_CASE_TEXTS, " " * 100, generate_text(0, 200_000), "one"]
    docs = table(
        f"{DOCS_SCHEMA}, piece_ids string", *[(None, text, "mine") for text in texts]
    )
    rows = decode_pieces(encode_pieces(docs), text_col="decoded").collect()
    assert len(rows) == len(texts)
    assert all(
        row.decoded == (row.text or "") and bool(row.piece_ids) == bool(row.text)
        for row in rows
    )
    assert decode_pieces(encode_pieces(docs.limit(0))).collect() == []


def test_bpe_ids_match_sentencepiece_including_ties(table, library, sample_dir):
    rng = random.Random(0)
    char_runs = [
        character * length for character in " a.-=0é\n" for length in range(1, 70)
    ]
    random_texts = [
        "".join(rng.choices("aaeeinnsst  .-éß😀𒀀中文", k=60)) for _ in range(2000)
    ]
    edge_cases = [text.replace("▁", "") for text in EDGE_CASE_TEXTS if text]
    texts = [
        *char_runs,
        *random_texts,
        *edge_cases,
        *load_sample_texts(sample_dir).values(),
    ]
    for text, ids in encode_pieces(table("text string", *texts)).collect():
        assert ids == library.encode(text)


def test_segmentation_is_optimal_and_decodable_by_sentencepiece(table, library):
    scores = piece_scores(library)
    scores_by_piece = {
        library.id_to_piece(i).replace("▁", " "): score for i, score in scores.items()
    }

    @cache
    def compute_best_score(text):
        prefixes = [
            text[:n] for n in range(1, len(text) + 1) if text[:n] in scores_by_piece
        ]
        return (
            max(
                scores_by_piece[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            )
            if text
            else 0.0
        )

    texts = [
        "Unbelievably,   the   tokenizers agree.",
        "größer déjà señor 2024",
        "f(x);\r",
        generate_text(1, 12),
    ]
    for text, ids in encode_pieces(
        table("text string", *texts), keep_merge_order=False
    ).collect():
        assert sum(scores[i] for i in ids) == pytest.approx(
            compute_best_score(" " + text)
        )
        assert library.decode(ids) == text


def test_unigram_ids_match_sentencepiece_including_ties(table, tmp_path):
    scores_by_piece = {
        "▁": -2.5,
        "a": -2,
        "b": -2.25,
        "q": -3,
        "ab": -4.25,
        "ba": -3.5,
        "▁q": -4.0,
        "aba": -5.0,
        "b▁q": -4.5,
    }
    (model_path := tmp_path / "unigram.model").write_bytes(
        build_unigram_model(scores_by_piece)
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "ab",
        "  abab   ba ",
        "a?b",
        *(generate_text(seed, 30, 2).replace(" q", "", 20) for seed in range(20)),
    ]
    for text, ids in encode_pieces(
        table("text string", *texts), str(model_path)
    ).collect():
        assert ids == processor.encode(text)


def test_decode_handles_null_empty_and_invalid_id_lists(table):
    ids_df = table(
        "piece_ids array<int>", None, [], [1, 2], [None], [-1], [10**6], [258]
    )
    assert values(decode_pieces(ids_df)) == ["", "", "", "⁇ ", "⁇ ", "⁇ ", "\ufffd"]


def test_query_round_trips_all_sample_documents(spark, sample_dir):
    assert (
        values(queries.sentence_pieces(spark, sample_dir).select("restored"))
        == [True] * 1000
    )
