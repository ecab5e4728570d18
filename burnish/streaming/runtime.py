"""The file source and the exactly-once append and upsert sinks used by the streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from burnish.session import is_local
from burnish.sources.keyed_table import KeyedTable
from burnish.storage import join_path, is_file

# Exact results need state for every key ever seen, so it is kept on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_BYTES_PER_BATCH = 64 * 2**30

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, processing any backlog in bounded micro-batches."""
    path = str(path)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamOutput:
    """A streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """The root directory for a job's tables and checkpoints. Reusing a root resumes the job from its checkpoint.

    With a trigger `interval` such as "1 minute", the job runs indefinitely. Otherwise it processes
    all available data and stops.
    """

    root: str
    interval: str | None = None

    def append(self, df: DataFrame, name: str) -> StreamOutput:
        """Append to <root>/<name>. Spark's file sink exposes only committed batches to readers."""
        spark = df.sparkSession
        path = join_path(self.root, name)
        query = self._start(
            spark, df.writeStream.format("parquet").option("path", path), name
        )
        return StreamOutput(query, lambda: spark.read.schema(df.schema).parquet(path))

    def upsert(self, df: DataFrame, name: str, keys: list[str]) -> StreamOutput:
        """Upsert a streaming aggregate into <root>/<name>. Replaying a batch is idempotent."""
        table = KeyedTable(df.sparkSession, join_path(self.root, name), keys)
        return StreamOutput(self.for_each_batch(df, name, table.upsert), table.read)

    def for_each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        return self._start(df.sparkSession, writer, name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK, _use_state_store_defaults(spark):
            return (
                writer.option(
                    "checkpointLocation", join_path(self.root, "checkpoints", name)
                )
                .trigger(**trigger)
                .start()
            )
