"""Read and write a tokenised corpus as independently compressed blocks.

A token directory contains Parquet files with one row per block of whole documents: their ids and lengths,
the block's offset in its partition, and the rANS bytes (see `rans`). Parquet is only the container. It provides
atomic task commits on any file system and lets Spark distribute the blocks for decoding. `_manifest.json`
is written last, and stores the shared frequency table and each partition's starting token offset.
"""

import math
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burnish.llm.batches import (
    RaggedArray,
    WordTokenCache,
    offsets_of,
    split_words,
    to_string_list,
)
from burnish.llm.frames import prepare_workers, safe_text_column
from burnish.llm.rans import FrequencyTable, ids_crc32
from burnish.schema import column
from burnish.session import get_shuffle_partitions
from burnish.storage import Scratch, join_path, read_metadata, write_metadata

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BLOCK_TOKENS = 2**20

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
# A plain word is Latin-1 letters plus optional trailing punctuation. Apostrophes are excluded because of contractions.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_TRAILING_PUNCTUATION = '.,;:!?)"%*#$&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_TRAILING_PUNCTUATION)}]*)")
_MANIFEST = "_manifest.json"
_BLOCK_SCHEMA = "offset bigint, min_id bigint, max_id bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids array<int>, ids_crc32 bigint"
)
# Blocks are large and already compressed. Small row groups keep the files splittable.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class _WordEncoder:
    """Encodes individual words as token ids.

    Normalisation and pre-tokenisation dominate a tokenizer's run time. A plain word needs no splitting and
    can be normalised per character, so it is passed directly to the tokenizer's model. This fast path is
    enabled only if it matches the full pipeline on a probe word containing every plain character.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {}
        probe = _LETTERS + _TRAILING_PUNCTUATION
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer
            and tokenizer.pre_tokenizer
            and not any(set(str(token)) <= set(probe) for token in added_tokens)
        ):
            pre_tokenized = map(
                tokenizer.pre_tokenizer.pre_tokenize_str,
                map(tokenizer.normalizer.normalize_str, probe),
            )
            self._spelling = {
                ord(char): "".join(text for text, _ in pieces)
                for char, pieces in zip(probe, pre_tokenized)
            }
        if self([probe]) != self._in_full([probe]):
            self._spelling = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        ids_by_word = {}
        for match in filter(
            None, map(_PLAIN_WORD.fullmatch, words if self._spelling else ())
        ):
            tokens = self._tokenize(match[1].translate(self._spelling))
            if match[2]:
                tokens += self._tokenize(match[2].translate(self._spelling))
            ids_by_word[match.string] = array(
                "i", [token.id for token in tokens]
            ).tobytes()
        for batch in batched(
            [word for word in words if word not in ids_by_word], _WORDS_PER_CALL
        ):
            ids_by_word.update(zip(batch, self._in_full(batch)))
        return [ids_by_word[word] for word in words]

    def _in_full(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = array("i", encoding.ids)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return [ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, WordTokenCache]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, WordTokenCache(_WordEncoder(tokenizer), _WORD_CACHE_SIZE)


@dataclass(frozen=True)
class _Encoder:
    """Tokenizer configuration that workers use to encode texts as token ids."""

    definition: str
    end_id: int
    by_word: bool

    def ids(self, texts: pa.Array) -> RaggedArray:
        tokenizer, word_cache = _load_tokenizer(self.definition)
        if self.by_word:
            sequences = word_cache.ids(split_words(texts))
        else:
            encodings = tokenizer.encode_batch_fast(
                to_string_list(texts), add_special_tokens=False
            )
            sequences = RaggedArray.from_arrow(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return RaggedArray(
            np.insert(sequences.values, sequences.offsets[1:], self.end_id),
            offsets_of(sequences.lengths() + 1),
        )

    def id_count(self) -> int:
        return (
            max(self.end_id, *_load_tokenizer(self.definition)[0].get_vocab().values())
            + 1
        )


def _build_staging_blocks(
    encoder: _Encoder,
    vocab_size: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield zstd-compressed blocks of token ids, to be staged until the frequency table is built."""
    tokens_written = 0
    for batch in batches:
        sequences = encoder.ids(batch["text"])
        ids = sequences.values.astype(np.min_scalar_type(vocab_size))
        split_points = np.linspace(0, len(ids), math.ceil(len(ids) / block_tokens) + 1)
        for first, stop in pairwise(
            np.unique(np.searchsorted(sequences.offsets, split_points))
        ):
            doc_ids = batch["doc_id"][first:stop]
            offsets = sequences.offsets[first : stop + 1]
            yield pa.record_batch(
                {
                    "offset": [tokens_written + offsets[0]],
                    "min_id": [pc.min(doc_ids)],
                    "max_id": [pc.max(doc_ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [np.diff(offsets)],
                    "block": [
                        zstandard.compress(ids[offsets[0] : offsets[-1]], level=1)
                    ],
                }
            )
        tokens_written += len(ids)


def _decompress_staged_ids(
    vocab_size: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for block in batch["block"]:
        yield np.frombuffer(
            zstandard.decompress(block.as_py()), np.min_scalar_type(vocab_size)
        )


def _count_ids(
    vocab_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocab_size, np.int64)
    for batch in batches:
        counts += sum(
            np.bincount(ids, minlength=vocab_size)
            for ids in _decompress_staged_ids(vocab_size, batch)
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _encode_staged_blocks(
    frequency_table: FrequencyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = pa.array(
            map(
                frequency_table.encode,
                _decompress_staged_ids(len(frequency_table.frequencies), batch),
            ),
            pa.binary(),
        )
        yield batch.set_column(batch.schema.get_field_index("block"), "block", blocks)


def _decode_blocks(
    frequency_table: FrequencyTable,
    part_starts: list[int],
    id_range: tuple[int, int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = row["doc_ids"].values
        offsets = offsets_of(row["lengths"].values.to_numpy())
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            first = np.searchsorted(non_null_ids, id_range[0])
            stop = np.searchsorted(non_null_ids, id_range[1], "right")
            doc_ids = doc_ids[first:stop]
            offsets = offsets[first : max(first, stop) + 1]
        sequences = RaggedArray(
            frequency_table.decode(row["block"].as_py(), offsets[0], offsets[-1]),
            offsets - offsets[0],
        )
        checksums = [
            ids_crc32(sequences.values[start:end])
            for start, end in pairwise(sequences.offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": part_starts[row["part"].as_py()]
                + row["offset"].as_py()
                + offsets[:-1],
                "n_tokens": sequences.lengths(),
                "ids": sequences.to_arrow(),
                "ids_crc32": pa.array(checksums, pa.int64()),
            }
        )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(path)


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise each text in full, append `end_id`, and write the tokens to a new directory by ascending document id.

    Texts are sorted and tokenised once. The token ids are then counted to build the frequency table, and encoded.
    The tokenizer is loaded from a `tokenizers` file, by default `DEFAULT_TOKENIZER` in $TOKENIZER_DIR.
    If it drops whitespace and never merges across it, `by_word` produces the same ids many times faster by
    encoding each distinct word once.

    A null or empty text is stored as `end_id` alone. A block may exceed `block_tokens` to keep a document
    whole. Duplicate rows are all stored: ties on document id are ordered by text, and null ids sort last.
    Other columns are ignored, and empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_file = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = _Encoder(tokenizer_file.read_text(encoding="utf-8"), end_id, by_word)
    if (
        by_word
        and _load_tokenizer(encoder.definition)[0]
        .encode(" \n", add_special_tokens=False)
        .ids
    ):
        raise ValueError(
            f"{tokenizer_file} gives ids for white space, so it cannot be used word by word"
        )
    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        safe_text_column(text_col).alias("text"),
    )

    num_partitions = get_shuffle_partitions(spark)
    id_order = F.asc_nulls_last("doc_id")
    sorted_texts = texts.repartitionByRange(
        num_partitions, id_order
    ).sortWithinPartitions(id_order, "text")
    counts = np.zeros(encoder.id_count(), np.int64)
    with Scratch(spark) as scratch:
        blocks = sorted_texts.mapInArrow(
            partial(_build_staging_blocks, encoder, len(counts), block_tokens),
            _BLOCK_SCHEMA,
        )
        staged_blocks = scratch.stage(
            blocks.withColumn("part", F.spark_partition_id())
        ).table
        partial_counts = staged_blocks.select("block").mapInArrow(
            partial(_count_ids, len(counts)), "id bigint, uses bigint"
        )
        total_counts = (
            partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts[total_counts["id"].to_numpy()] = total_counts["uses"].to_numpy()
        frequency_table = FrequencyTable.from_counts(counts)
        staged_blocks.mapInArrow(
            partial(_encode_staged_blocks, frequency_table), staged_blocks.schema
        ).write.options(**_PARQUET_OPTIONS).parquet(path)

    lengths = _read_blocks(spark, path).select(
        "part", F.explode("lengths").alias("length")
    )
    tokens_per_partition = dict(lengths.groupBy("part").sum("length").collect())
    part_starts = offsets_of(
        np.array(
            [
                tokens_per_partition.get(partition_id, 0)
                for partition_id in range(num_partitions)
            ]
        )
    )
    manifest = {
        "end_id": end_id,
        "part_starts": part_starts.tolist(),
        "frequencies": frequency_table.frequencies.tolist(),
    }
    write_metadata(spark, join_path(path, _MANIFEST), manifest)


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token directory in parallel, returning (doc_id, start, n_tokens, ids, ids_crc32) per document.

    `start` is the document's token offset in the corpus. With an inclusive `id_range`, only the segments containing
    those documents are decoded. A corrupt block fails the read, and a missing manifest raises `FileNotFoundError`.
    """
    manifest = read_metadata(spark, join_path(path, _MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"{path} is not a finished token folder")
    prepare_workers(spark)
    blocks = _read_blocks(spark, path)
    if id_range:
        blocks = blocks.where(
            (F.col("max_id") >= id_range[0]) & (F.col("min_id") <= id_range[1])
        )
    decode = partial(
        _decode_blocks,
        FrequencyTable(manifest["frequencies"]),
        manifest["part_starts"],
        id_range,
    )
    return blocks.mapInArrow(decode, _DOCUMENT_SCHEMA)
