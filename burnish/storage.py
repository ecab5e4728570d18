"""Shared storage: intermediate tables, JSON metadata and path helpers.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike cached data,
they survive executor loss, and later reads benefit from column pruning.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from burnish.session import is_local

logger = logging.getLogger(__name__)

# File names that Spark and this library write to a table directory.
COMPLETION_MARKER = "_COMPLETE"
_TABLE_FILES_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary," + COMPLETION_MARKER + "}"


def join_path(directory: str, *parts: str) -> str:
    """Join path components. Works for both local paths and URIs."""
    return "/".join([str(directory).rstrip("/"), *parts])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="burnish-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class WriteResult:
    """The output path, a DataFrame that reads it, and the row count and metrics observed during the write."""

    path: str
    table: DataFrame
    rows: int
    metrics: dict[str, Any]


def save(
    df: DataFrame,
    path: str,
    metrics: dict[str, Column] | None = None,
    mode: str = "overwrite",
) -> WriteResult:
    """Write Parquet, counting the rows and computing any aggregate `metrics` in the same pass."""
    metrics = metrics or {}
    observation = Observation()
    metric_exprs = [
        expr.alias(f"m{i}") for i, expr in enumerate([F.count("*"), *metrics.values()])
    ]
    with (
        replacing(df.sparkSession, path) if mode == "overwrite" else nullcontext(path)
    ) as write_path:
        df.observe(observation, *metric_exprs).write.mode(
            "error" if mode == "overwrite" else mode
        ).parquet(write_path)
    observed = observation.get
    row_count, *values = (observed[f"m{i}"] for i in range(len(metric_exprs)))
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return WriteResult(path, saved_df, row_count, dict(zip(metrics, values)))


def stage(df: DataFrame, metrics: dict[str, Column] | None = None) -> WriteResult:
    """Write an intermediate result to shared storage so that it can be reused after the caller returns."""
    return save(df, new_temp_path(df.sparkSession, "stage"), metrics)


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` and read it back, so that downstream statistics do not recompute upstream steps."""
    return stage(df).table


class Scratch:
    """A temporary directory for a job's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def stage(
        self, df: DataFrame, metrics: dict[str, Column] | None = None
    ) -> WriteResult:
        """Write `df` to the scratch directory to truncate its lineage."""
        return save(df, join_path(self._folder, uuid.uuid4().hex), metrics)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern or literal path."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a glob pattern or literal path."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the `path` of each input file of `df`. The file list never leaves the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    path = F.regexp_replace(
        F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))),
        "^([^/]+:)///",
        "$1/",
    )
    return DataFrame(uri_dataset.toDF(), spark).select(path.alias("path"))


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield the paths that Spark's readers skip: names starting with `_` or `.`, and their contents."""
    level_glob, hidden_globs = str(directory), []
    while exists(spark, join_path(level_glob, "*")):
        hidden_globs = [
            *(join_path(pattern, "*") for pattern in hidden_globs),
            join_path(directory, *["[^_.]*"] * len(hidden_globs), "[_.]*"),
        ]
        for pattern in hidden_globs:
            yield from matching(spark, pattern)
        level_glob = join_path(level_glob, "*")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory or glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_input_not_overwritten(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if overwriting `output_path` would delete the input."""
    if join_path(qualify_path(spark, input_path), "").startswith(
        join_path(qualify_path(spark, output_path), "")
    ):
        raise ValueError(f"writing {output_path} would replace the input {input_path}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but table files, so that a mistyped path cannot overwrite unrelated data."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    _, table_files_glob = _get_fs_and_path(spark, join_path(path, _TABLE_FILES_GLOB))
    if len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(table_files_glob) or []
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is not replaced"
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the table at `path` on success, or `path` itself if it does not exist.

    A failed write or swap leaves the existing table intact. On success, the previous table is kept in a hidden
    sibling directory, .<name>.replaced-<id>, and cleanup is left to the owner's retention policy.
    """
    file_system, target = _get_fs_and_path(spark, path)
    if not file_system.exists(target):
        yield path
        return
    require_safe_overwrite(spark, path)
    parent, name = qualify_path(spark, path).rsplit("/", 1)
    staging_path, backup_path = (
        join_path(parent, f".{name}.{state}-{uuid.uuid4().hex}")
        for state in ("draft", "replaced")
    )
    (_, staging), (_, backup) = _get_fs_and_path(spark, staging_path), _get_fs_and_path(
        spark, backup_path
    )
    try:
        yield staging_path
    except BaseException:
        file_system.delete(staging, True)
        raise
    try:
        if not (
            file_system.rename(target, backup) and file_system.rename(staging, target)
        ):
            raise OSError(
                f"the new table at {staging_path} could not be moved to {path}"
            )
    finally:
        if not file_system.exists(target):
            file_system.rename(backup, target)


def get_file_fingerprint(spark: SparkSession, pattern: str) -> list[list]:
    """Return the path, size and modification time of each match, to detect overwritten or appended data."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    fingerprint = []
    for status in file_system.globStatus(hadoop_path) or []:
        size = file_system.getContentSummary(status.getPath()).getLength()
        fingerprint.append(
            [status.getPath().toString(), size, status.getModificationTime()]
        )
    return fingerprint


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any Hadoop-compatible file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write a small JSON value, such as a completion marker or fitted statistics."""
    write_bytes(spark, path, json.dumps(metadata, indent=2).encode())


def report(spark: SparkSession, name: str, metrics: Any) -> None:
    """Log a job's metrics and write them to <name>.json in a new directory in shared storage."""
    path = join_path(new_temp_path(spark, "report"), f"{name}.json")
    write_metadata(spark, path, metrics)
    logger.info("%s: %s", path, metrics)


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first `max_bytes` bytes of any file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by `write_metadata`, or None if the file is missing or truncated."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None
