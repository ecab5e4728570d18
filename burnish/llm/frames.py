"""DataFrame utilities shared by the corpus operators."""

import io
import uuid
import zipfile
from collections.abc import Callable
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.schema import column
from burnish.storage import new_temp_path, write_bytes

# Processing a batch takes about 20x its size in memory, so batches are limited by bytes as well as by rows.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Number of bits each key sets within its Bloom filter block.
_MARKS = 4


def safe_text_column(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("digest")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    struct_col = temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results`, which has at most one row per `key`. Unmatched rows get nulls."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    nested_results = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(struct_col),
    )
    return _flatten_struct(
        docs.withColumn(key_col, key)
        .join(nested_results, key_col, "left")
        .drop(key_col),
        struct_col,
    )


def bloom_filter(
    df: DataFrame, hash_col: str, block_index_bits: int = 20
) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter on the 64-bit `hash_col`, returning a broadcast table and its join condition.

    Every hash in `df` matches, with few false positives. The table has at most 2 ** `block_index_bits` rows
    regardless of input size, and each hash matches at most one row.
    """
    block_index = F.shiftrightunsigned(hash_col, 64 - block_index_bits)
    block_col = temp_column_name()
    bitset_col = temp_column_name()
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {6 * i}) & 63))"
            for i in range(_MARKS)
        )
    )
    blocks = df.groupBy(block_index.alias(block_col)).agg(
        F.bit_or(bitmask).alias(bitset_col)
    )
    return F.broadcast(blocks), (F.col(block_col) == block_index) & (
        bitmask.bitwiseAND(F.bitwise_not(bitset_col)) == 0
    )


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers, and set the Arrow batch byte limit if it is unset."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("burnish"), "burnish")
    path = new_temp_path(spark, "library") + ".zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `func` with Arrow arrays, once per batch."""
    prepare_workers(spark)

    def process_batch(*arrays):
        return func(*arrays)

    # Mark as nondeterministic so Spark does not evaluate the UDF a second time for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()
