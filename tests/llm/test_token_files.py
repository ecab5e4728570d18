"""Test lossless round trips of token IDs and corruption detection in token files."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from burnish.llm import queries, rans
from burnish.llm.token_files import DEFAULT_TOKENIZER, read_tokens, write_tokens
from tests.helpers import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_texts,
)

SEGMENT_SIZE = rans.MAX_LANES * rans.SEGMENT_STEPS


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_rows(ordered_docs, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    rows = []
    offset = 0
    for doc_id, text in ordered_docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        rows.append(
            (
                doc_id,
                offset,
                len(ids),
                ids,
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    return rows


@pytest.fixture(scope="module")
def coded():
    ids = np.random.default_rng(0).zipf(1.3, 2 * SEGMENT_SIZE + 77) % 70_000
    freq_table = rans.FrequencyTable.from_counts(np.bincount(ids))
    return ids, freq_table, freq_table.encode(ids)


@pytest.mark.parametrize(
    "ids", [[], [5], [5] * 2000, [0] * 99_999 + [1], list(range(1025))], ids=len
)
def test_blocks_round_trip_with_edge_case_sizes_and_frequencies(ids):
    freq_table = rans.FrequencyTable.from_counts(
        np.bincount(np.array(ids, int), minlength=6)
    )
    assert freq_table.decode(freq_table.encode(np.array(ids, int))).tolist() == ids


def test_block_compresses_near_entropy_and_supports_range_decoding(coded):
    ids, freq_table, block = coded
    assert len(block) < 1.04 * -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    for start, stop in [
        (0, len(ids)),
        (SEGMENT_SIZE - 1, SEGMENT_SIZE + 1),
        (2 * SEGMENT_SIZE, len(ids)),
        (9, 9),
    ]:
        assert np.array_equal(freq_table.decode(block, start, stop), ids[start:stop])


def test_corruption_is_detected_and_other_segments_remain_readable(coded):
    ids, freq_table, block = coded
    # Deliberately corrupted: a flipped bit in the first segment, a truncated block, and an unrecognized format.
    flipped = block[:50_000] + bytes([block[50_000] ^ 1]) + block[50_001:]
    for corrupted in (flipped, block[:-40], b"not a token block"):
        with pytest.raises(rans.CorruptBlockError):
            freq_table.decode(corrupted)
    assert np.array_equal(freq_table.decode(flipped, SEGMENT_SIZE), ids[SEGMENT_SIZE:])


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_preserves_token_ids_and_sorts_edge_case_rows(
    spark, table, tmp_path, name, by_word
):
    ordered = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((n, generate_text(n, 90)) for n in range(10, 60)),
    ]
    ordered += [
        (60, "a"),
        (60, "a"),
        (60, "b"),
        (2**40, generate_text(0, 50_000)),
        (None, "last"),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, block string", *[(*row, "mine") for row in reversed(ordered)]
    )
    path = str(tmp_path / "ids")
    write_tokens(docs, path, 2, tokenizer_path(name), by_word, block_tokens=1000)
    expected = expected_rows(ordered, name)
    assert_rows(read_tokens(spark, path), expected)
    assert_rows(
        read_tokens(spark, path, (17, 60)),
        [row for row in expected if row[0] in range(17, 61)],
    )


def test_empty_input_round_trips_and_incomplete_output_raises(spark, table, tmp_path):
    write_tokens(table(DOCS_SCHEMA), str(tmp_path / "ids"), 2)
    assert read_tokens(spark, str(tmp_path / "ids")).collect() == []
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))


def test_by_word_rejects_whitespace_preserving_tokenizer(table, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            table(DOCS_SCHEMA),
            str(tmp_path / "ids"),
            2,
            tokenizer_path("byte_bpe_50k.json"),
            by_word=True,
        )


def test_query_stores_every_sample_document(spark, sample_dir):
    expected = [
        (*row[:3], row[4])
        for row in expected_rows(sorted(load_sample_texts(sample_dir).items()))
    ]
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)
