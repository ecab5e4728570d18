"""SentencePiece encoding and decoding by Viterbi search over an Aho-Corasick automaton.

The automaton scans a text once. At each character its output links yield every piece that ends there, and
each is used to update that position's best score. For a unigram model this reproduces the model's own
segmentation. A BPE model stores merge ranks instead of probabilities, so these are converted to Zipf
frequencies. Transitions that violate the merge order are disallowed, so the best path matches BPE's output.
"""

import math
import os
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from burnish.llm.batches import (
    RaggedArray,
    WordTokenCache,
    EncodedWords,
    offsets_of,
    to_string_list,
)
from burnish.llm.frames import make_arrow_udf, safe_text_column
from burnish.llm.merge_order import MergeOrder
from burnish.schema import column

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_CACHE_SIZE = 200_000
_SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0
# A Viterbi step is a (piece, length, score, id) tuple.
_UNKNOWN_STEP = ("", 1, None, None)
_NO_MATCH = (-1, None)
# Every standard normaliser changes part of this string: spaces, case, a ligature, a full-width letter or a tab.
_NORMALISER_PROBE = "  A  ﬁ Ａ\t "


def _stored_scores(processor: SentencePieceProcessor) -> dict[int, float]:
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        i: processor.get_score(i)
        for i in range(len(processor))
        if not any(is_special(i) for is_special in special_checks)
    }


def _are_merge_ranks(scores: dict[int, float]) -> bool:
    """Return whether all scores are integers, indicating BPE merge ranks. BPE models list pieces in rank order."""
    return all(score.is_integer() for score in scores.values())


def piece_scores(processor: SentencePieceProcessor) -> dict[int, float]:
    """Return the log-probability of each regular text piece, keyed by id."""
    scores = _stored_scores(processor)
    if not _are_merge_ranks(scores):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {i: -math.log(rank * harmonic_sum) for rank, i in enumerate(scores, 1)}


def _to_ragged_bytes(strings: list[bytes]) -> RaggedArray:
    return RaggedArray(
        np.frombuffer(b"".join(strings), np.uint8),
        offsets_of(np.fromiter(map(len, strings), np.int64)),
    )


def _array_from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _Segmenter:
    """Per-worker encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes, keep_merge_order: bool):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._keeps_text = (
            self._normalise(_NORMALISER_PROBE) == self._prefix + _NORMALISER_PROBE
        )
        self._byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        scores = piece_scores(processor)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        bytes_by_id = {i: bytes([value]) for value, i in enumerate(self._byte_ids)}
        bytes_by_id[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._automaton = ahocorasick.Automaton()
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        pieces = {i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in scores}
        for i, piece in pieces.items():
            self._automaton.add_word(piece, (piece, len(piece), scores[i], i))
            bytes_by_id[i] = piece.encode()
            self._joined[list(bytes_by_id[i][:-1]), list(bytes_by_id[i][1:])] = True
        self._automaton.make_automaton()
        self._may_follow = lambda previous, piece: True
        if keep_merge_order and _are_merge_ranks(
            raw_scores := _stored_scores(processor)
        ):
            self._may_follow = MergeOrder(
                {piece: raw_scores[i] for i, piece in pieces.items()}
            ).may_follow
        self._surfaces = _to_ragged_bytes(
            [bytes_by_id.get(i, b"") for i in range(len(processor))]
        )
        self._memo = WordTokenCache(
            lambda texts: [array("i", self._viterbi(text)).tobytes() for text in texts],
            _WORD_CACHE_SIZE,
        )

    def _normalise(self, text: str) -> str:
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def _viterbi(self, text: str) -> list[int]:
        """Return the piece ids of the highest-scoring segmentation, breaking ties by the longer last piece."""
        best_scores = [0.0] + [-math.inf] * len(text)
        backpointers = [_UNKNOWN_STEP] * (len(text) + 1)
        matches = self._automaton.iter(text)
        may_follow = self._may_follow
        match_end, step = next(matches, _NO_MATCH)
        for end in range(1, len(text) + 1):
            char_in_vocab = False
            while match_end == end - 1:
                piece, length, score, _ = step
                char_in_vocab = char_in_vocab or length == 1
                if best_scores[end - length] + score > best_scores[end] and may_follow(
                    backpointers[end - length][0], piece
                ):
                    best_scores[end], backpointers[end] = (
                        best_scores[end - length] + score,
                        step,
                    )
                match_end, step = next(matches, _NO_MATCH)
            if (
                not char_in_vocab
                and best_scores[end - 1] + self._unknown_score > best_scores[end]
            ):
                best_scores[end], backpointers[end] = (
                    best_scores[end - 1] + self._unknown_score,
                    _UNKNOWN_STEP,
                )

        ids, end = [], len(text)
        while end:
            _, length, _, piece = backpointers[end]
            end -= length
            if piece is not None:
                ids.append(piece)
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[value] for value in reversed(text[end].encode())
                )
            else:
                ids.append(self._processor.unk_id())
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, splitting at boundaries no piece can span so each distinct segment is searched only once."""
        normalise = (
            (lambda text: text and self._prefix + text)
            if self._keeps_text
            else self._normalise
        )
        rows = _to_ragged_bytes(
            [normalise(text).encode() for text in to_string_list(texts)]
        )
        is_boundary = np.ones(len(rows.values) + 1, bool)
        is_boundary[1:-1] = ~self._joined[rows.values[:-1], rows.values[1:]]
        is_boundary[rows.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = EncodedWords.of(
            _array_from_buffers(pa.large_string(), rows.values, boundaries),
            np.searchsorted(boundaries, rows.offsets),
        )
        return self._memo.ids(segments).to_arrow()

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0)
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        rows = RaggedArray(valid_ids, offsets_of(lengths.to_numpy())).expand(
            self._surfaces
        )
        texts = to_string_list(
            _array_from_buffers(pa.large_binary(), rows.values, rows.offsets)
        )
        return pa.array(
            [text.removeprefix(self._prefix.encode()) for text in texts], pa.binary()
        )


@lru_cache(maxsize=2)
def _get_segmenter(model: bytes, keep_merge_order: bool) -> _Segmenter:
    return _Segmenter(model, keep_merge_order)


def _read_model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    keep_merge_order: bool = True,
) -> DataFrame:
    """Add or replace `ids_col` with the piece ids of each full text. Requires no shuffle.

    The model is read on the driver and sent to the workers; it defaults to `DEFAULT_MODEL` in $TOKENIZER_DIR. A
    null or empty text produces no ids. An out-of-vocabulary character falls back to byte pieces, or to one
    unknown id if the model has none. With byte fallback and no normaliser, `decode_pieces` restores every text
    exactly. Rows are encoded independently, so duplicates get identical ids. Empty input produces empty output.

    For a BPE model without user-defined symbols, the ids match the native encoder's, except that a literal ▁
    is encoded as bytes rather than as a space. If `keep_merge_order` is False, the most likely segmentation is
    returned instead.
    """
    spark = docs.sparkSession
    model = _read_model(model_path)
    encode_udf = make_arrow_udf(
        spark,
        lambda texts: _get_segmenter(model, keep_merge_order).encode(texts),
        "array<int>",
    )
    return docs.withColumn(ids_col, encode_udf(safe_text_column(text_col)))


def decode_pieces(
    encoded: DataFrame,
    model_path: str | None = None,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `text_col` with the text decoded from each array of piece ids.

    A null or empty array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _read_model(model_path)
    decode_udf = make_arrow_udf(
        encoded.sparkSession,
        lambda ids: _get_segmenter(model, True).decode(ids),
        "binary",
    )
    return encoded.withColumn(
        text_col, F.make_valid_utf8(decode_udf(column(ids_col)).cast("string"))
    )
