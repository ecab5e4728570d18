"""Split a corpus into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Each document's sort key is a hash of its text followed by a hash of its id. This gives a deterministic
pseudorandom order with identical texts adjacent. Candidate boundaries (probes) are evaluated by counting the
exact bytes below them, and refined until each splitter is within tolerance of its target. Probing reads only
keys and sizes. The documents themselves are shuffled once.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnish.llm.batches import offsets_of, make_struct_array
from burnish.llm.frames import make_arrow_udf, temp_column_name
from burnish.schema import column
from burnish.session import get_shuffle_partitions
from burnish.storage import Scratch

_TEXT_BITS = 40
_ID_BITS = 22
_KEYS_PER_TEXT = 2**_ID_BITS
_PROBES_PER_PASS = 2**16
# Each shard is sorted in partitions, one per task. Their sizes only affect load balancing, so they can be approximate.
_PART_BYTES = 128 * 2**20
_PART_TOLERANCE = 0.25


@dataclass(frozen=True)
class _Histogram:
    """Cumulative histogram of ascending probe keys, with the exact byte and row counts below each."""

    probes: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray

    def bracket(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the last probe at or below each target byte offset."""
        return np.searchsorted(self.bytes_below[:-1], targets, "right") - 1

    def nearest(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the probe closest to each target byte offset."""
        low = self.bracket(targets)
        return low + (
            self.bytes_below[low + 1] - targets < targets - self.bytes_below[low]
        )


def _bin_indices(boundaries: np.ndarray, keys: pa.Array) -> np.ndarray:
    return np.searchsorted(boundaries, keys.to_numpy(), "right") - 1


def _build_cumulative_histogram(sizes: DataFrame, probes: np.ndarray) -> _Histogram:
    """Build the histogram in one pass over (key, size), collecting at most one row per probe to the driver."""
    bin_udf = make_arrow_udf(
        sizes.sparkSession, lambda keys: pa.array(_bin_indices(probes, keys)), "bigint"
    )
    binned = sizes.select(bin_udf("key").alias("bin"), "size")
    bin_stats = (
        binned.groupBy("bin")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .toArrow()
    )
    totals = np.zeros((2, len(probes) - 1), np.int64)
    totals[:, bin_stats["bin"].to_numpy()] = (
        bin_stats["bytes"].to_numpy(),
        bin_stats["rows"].to_numpy(),
    )
    return _Histogram(probes, *map(offsets_of, totals))


def _probes_between(low: int, high: int, max_probes: int) -> np.ndarray:
    """Return evenly spaced probes, aligned to text hash boundaries unless the range covers a single text."""
    min_step = _KEYS_PER_TEXT if high - low > _KEYS_PER_TEXT else 1
    return np.arange(
        low, high, max((high - low) >> int(math.log2(max_probes)), min_step)
    )


def _refine_histogram(
    sizes: DataFrame,
    histogram: _Histogram,
    targets: np.ndarray,
    tolerances: np.ndarray,
    max_doc_bytes: int,
) -> _Histogram:
    """Add probes until every target has one within tolerance or falls in a bin that should not be split."""
    while True:
        error = np.abs(histogram.bytes_below[histogram.nearest(targets)] - targets)
        bins = histogram.bracket(targets)
        low = histogram.probes[bins]
        high = histogram.probes[bins + 1]
        splittable = (high - low > 1) & (np.diff(histogram.rows_below)[bins] > 1)
        # One document can force an error of half its size, so don't split duplicate texts to fix a smaller error.
        max_error = np.where(
            high - low > _KEYS_PER_TEXT,
            tolerances,
            np.maximum(tolerances, max_doc_bytes / 2),
        )
        ranges_to_split = np.unique(
            np.stack([low, high], axis=1)[splittable & (error > max_error)], axis=0
        ).tolist()
        if not ranges_to_split:
            return histogram
        new_probes = [
            _probes_between(*bounds, max(_PROBES_PER_PASS // len(ranges_to_split), 8))
            for bounds in ranges_to_split
        ]
        histogram = _build_cumulative_histogram(
            sizes,
            np.unique(
                np.concatenate([histogram.probes[[0, -1]], low, high, *new_probes])
            ),
        )


def _place(
    splitters: np.ndarray,
    rows_below: np.ndarray,
    partitions_per_shard: int,
    keys: pa.Array,
) -> pa.StructArray:
    partition = _bin_indices(splitters, keys).astype(np.int32)
    shard = partition // partitions_per_shard
    return make_struct_array(
        part=partition,
        shard=shard,
        first_slot=rows_below[partition] - rows_below[shard * partitions_per_shard],
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign documents to shards, adding `size`, `shard` (zero-based) and `slot` (consecutive from 0 per shard).

    `size` is the text's UTF-8 byte length plus 1, so a null or empty text has size 1. Each boundary is within
    `tolerance` times the mean shard size of its target, or half the largest document if that is greater.
    Identical texts share a shard unless that would violate this bound. Rows with the same id and text,
    including nulls, always share a shard and get their slots in arbitrary order. Small inputs may leave some
    shards empty, and empty input produces no rows. Existing columns with an output name are overwritten.
    The result does not depend on how the input is partitioned.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    spark = docs.sparkSession
    text = column(text_col)
    doc_id = column(id_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    text_hash = F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS)
    sort_key = text_hash * _KEYS_PER_TEXT + F.shiftrightunsigned(
        F.xxhash64(doc_id), 64 - _ID_BITS
    )

    with Scratch(spark) as scratch:
        metrics = {"bytes": F.sum("size"), "largest": F.max("size")}
        sizes = scratch.stage(
            docs.select(sort_key.alias("key"), size.alias("size")), metrics
        )
        total_bytes = sizes.metrics["bytes"] or 0
        max_doc_bytes = sizes.metrics["largest"] or 0
        partitions_per_shard = math.ceil(
            max(get_shuffle_partitions(spark), total_bytes / _PART_BYTES) / shards
        )
        partitions = np.arange(shards * partitions_per_shard)
        targets = partitions / len(partitions) * total_bytes
        is_shard_start = partitions % partitions_per_shard == 0
        tolerances = np.where(
            is_shard_start,
            tolerance * total_bytes / shards,
            max(_PART_TOLERANCE * total_bytes / len(partitions), max_doc_bytes),
        )
        initial_histogram = _Histogram(
            *np.array(
                [[0, 2 ** (_TEXT_BITS + _ID_BITS)], [0, total_bytes], [0, sizes.rows]]
            )
        )
        histogram = _refine_histogram(
            sizes.table, initial_histogram, targets, tolerances, max_doc_bytes
        )

    splitter_indices = histogram.nearest(targets)
    assign_keys = partial(
        _place,
        histogram.probes[splitter_indices],
        histogram.rows_below[splitter_indices],
        partitions_per_shard,
    )
    assign_udf = make_arrow_udf(
        spark, assign_keys, "part int, shard int, first_slot bigint"
    )
    key_col = temp_column_name()
    assignment_col = temp_column_name()
    partition_col = temp_column_name()
    assigned = (
        docs.withColumn(key_col, sort_key)
        .withColumn(assignment_col, assign_udf(key_col))
        .withColumn(partition_col, F.col(assignment_col)["part"])
    )
    position = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col, doc_id))
        - 1
    )
    output_cols = {
        "size": size,
        "shard": F.col(assignment_col)["shard"],
        "slot": F.col(assignment_col)["first_slot"] + position,
    }
    return (
        assigned.repartitionById(len(partitions), F.col(partition_col))
        .withColumns(output_cols)
        .drop(key_col, assignment_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new path as Parquet partitioned by shard, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
