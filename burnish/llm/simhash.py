"""Near-duplicate clustering with 64-bit SimHash fingerprints and pigeonhole blocking.

Split the bits into `max_distance + 2` blocks. Two fingerprints within Hamming distance `max_distance`
match on at least two whole blocks, so an equi-join on each pair of blocks finds all such pairs (Manku,
Jain and Das Sarma, 2007). Oversized buckets are split again by the same rule on their unused bits.
No matching pair is missed, and no joined bucket exceeds `max_bucket`.
"""

from collections.abc import Collection
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from burnish.llm.batches import to_string_list
from burnish.llm.frames import (
    make_arrow_udf,
    row_key,
    temp_column_name,
    safe_text_column,
)
from burnish.matching.components import connected_components
from burnish.storage import Scratch, stage, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_BITS = 64
_SEED = 42
_KEY_BLOCKS = 2
_BUCKET_COLUMNS = ["mask", "bits"]


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _fingerprint(text, shingle_words) for text in to_string_list(texts)
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _refine_mask(mask: int, max_distance: int) -> set[int]:
    """Extend `mask` with each pair of blocks of its unused bits. Masks are signed to match Spark's integers."""
    unused_bits = [
        bit for bit in (np.int64(1) << np.arange(_BITS)).tolist() if not bit & mask
    ]
    block_count = max_distance + _KEY_BLOCKS
    blocks = [sum(unused_bits[i::block_count]) for i in range(block_count)]
    return {mask | sum(key_blocks) for key_blocks in combinations(blocks, _KEY_BLOCKS)}


def _split_buckets(
    members: DataFrame, masks: Collection[int], max_distance: int
) -> DataFrame:
    """Assign each (mask, fingerprint) row to one bucket per refined mask."""
    # The number of masks depends only on `max_distance`: at most 36 for the defaults.
    map_entries = [
        F.lit(entry)
        for mask in masks
        for entry in (mask, sorted(_refine_mask(mask, max_distance)))
    ]
    refined = members.select(
        F.explode(F.create_map(*map_entries)[F.col("mask")]).alias("mask"),
        "fingerprint",
    )
    return refined.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, scratch: Scratch
) -> DataFrame:
    """Return (mask, bits, fingerprint) for buckets of size 2 to `max_bucket` that cover every near-duplicate pair."""
    entries = _split_buckets(
        fingerprints.withColumn("mask", F.lit(0)), [0], max_distance
    )
    joinable = []
    is_oversized = F.col("count") > max_bucket
    while True:
        bucket_counts = entries.groupBy(_BUCKET_COLUMNS).count().where("count > 1")
        sizes = scratch.stage(
            bucket_counts,
            {"crowded_masks": F.collect_set(F.when(is_oversized, F.col("mask")))},
        )
        joinable.append(
            entries.join(sizes.table.where(~is_oversized), _BUCKET_COLUMNS, "left_semi")
        )
        if not sizes.metrics["crowded_masks"]:
            return reduce(DataFrame.unionByName, joinable)
        oversized = entries.join(
            sizes.table.where(is_oversized), _BUCKET_COLUMNS, "left_semi"
        )
        entries = scratch.stage(
            _split_buckets(
                oversized, sizes.metrics["crowded_masks"], max_distance
            ).distinct()
        ).table


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs (a, b), a < b, of distinct `fingerprint` values within Hamming distance `max_distance`."""
    if max_distance < 0 or max_bucket < 2 ** (max_distance + 1):
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** (max_distance + 1)"
        )
    with Scratch(fingerprints.sparkSession) as scratch:
        buckets = _build_candidate_buckets(
            fingerprints.select("fingerprint"), max_distance, max_bucket, scratch
        )
        left, right = (buckets.withColumnRenamed("fingerprint", side) for side in "ab")
        verified = left.join(right, _BUCKET_COLUMNS).where(
            f"a < b AND bit_count(a ^ b) <= {max_distance}"
        )
        return materialize(verified.select("a", "b").distinct())


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint) per row, and (fingerprint, leader), where `leader` is the cluster's first row key."""
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, partial(_fingerprint_batch, shingle_words), "bigint"
    )
    text = safe_text_column(text_col).cast("binary")
    fingerprints = materialize(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            fingerprint_udf(text).alias("fingerprint"),
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        # Partial aggregation combines equal fingerprints before the shuffle, so duplicates cost no more than one text.
        first_key = F.min(F.struct(F.isnull("key.id"), "key")).alias("first")
        distinct = scratch.stage(
            fingerprints.groupBy("fingerprint").agg(first_key)
        ).table
        components = connected_components(
            find_near_duplicate_pairs(distinct, max_distance)
        ).toDF("fingerprint", "component")
        labelled = distinct.join(components, "fingerprint", "left")
        members = scratch.stage(
            labelled.withColumn("component", F.coalesce("component", "fingerprint"))
        ).table
        representatives = scratch.stage(
            members.groupBy("component").agg(F.min("first")["key"].alias("leader"))
        ).table
        return fingerprints, materialize(
            members.join(representatives, "component").select("fingerprint", "leader")
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, where `component_id` is the smallest id in its cluster.

    A-Z are lower-cased, and words are split on ASCII whitespace. A fingerprint bit is set if it is
    set in over half of the shingles' XXH64 hashes, so a tie gives 0. A text with too few words forms
    a single shingle. A null, empty or blank text has fingerprint 0 and is matched like any other.
    Duplicate rows are all returned. `component_id` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, representatives = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one arbitrary row per key.

    Partitioning by the key's JSON forces a new shuffle, to which each task writes one row per key.
    """
    row_number_col = temp_column_name()
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(F.to_json(key_col)).orderBy(key_col)),
    )
    return numbered.where(F.col(row_number_col) == 1).drop(row_number_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `near_duplicate_groups` cluster: the one with the smallest id.

    Null ids sort last. Ties on id are broken by the text hash, and any remaining ties arbitrarily.
    """
    fingerprints, representatives = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_col = temp_column_name()
    is_duplicate = F.col("count") > 1
    representative_keys = representatives.select(
        F.col("leader").alias(key_col)
    ).distinct()
    key_counts = (
        fingerprints.groupBy(F.col("key").alias(key_col))
        .count()
        .join(representative_keys.hint("merge"), key_col, "left_semi")
    )
    staged_keys = stage(key_counts, {"repeated": F.count_if(is_duplicate)})

    # The keys are materialized and nothing relies on these joins' partitioning, so Spark can split a hot key.
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    deduplicated = keyed.join(
        staged_keys.table.where(~is_duplicate).hint("merge"), key_col, "left_semi"
    )
    if staged_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            _deduplicate_by_key(
                keyed.join(
                    materialize(staged_keys.table.where(is_duplicate)),
                    key_col,
                    "left_semi",
                ),
                key_col,
            )
        )
    return deduplicated.drop(key_col)
