"""Upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from burnish.operators.groups import last_per_group
from burnish.storage import (
    COMPLETION_MARKER,
    join_path,
    matching,
    read_metadata,
    save,
    write_metadata,
)


class _Version(NamedTuple):
    number: int
    is_whole: bool
    path: str


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus batches of changed rows.

    An upsert writes only the changed rows, so its cost scales with batch size rather than table size.
    Every `compact_after` batches are compacted into a new snapshot. A version is committed once its
    completion marker is written and is immutable afterwards, so an interrupted write leaves the table
    unchanged. Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._compact_after = compact_after

    def _versions(self) -> list[_Version]:
        versions = []
        for marker in matching(
            self._spark,
            join_path(self._path, "{whole,changes}", "_version=*", COMPLETION_MARKER),
        ):
            path = marker.removesuffix(COMPLETION_MARKER)
            *_, commit_type, version_dir, _ = path.split("/")
            versions.append(
                _Version(int(version_dir.split("=")[1]), commit_type == "whole", path)
            )
        return sorted(versions)

    def _live_versions(self) -> list[_Version]:
        versions = self._versions()
        return versions[
            max(
                (i for i, version in enumerate(versions) if version.is_whole), default=0
            ) :
        ]

    def next_version(self) -> int:
        """Return the version number of the next upsert, or 0 if the table does not exist."""
        return max((version.number + 1 for version in self._versions()), default=0)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.next_version() > 0

    def superseded(self) -> list[str]:
        """Return the directories superseded by the latest snapshot. Cleanup is left to the owner's retention policy."""
        live_versions = self._live_versions()
        return [
            version.path for version in self._versions() if version not in live_versions
        ]

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent changes."""
        live_versions = self._live_versions()
        if not live_versions:
            raise FileNotFoundError(f"no table at {self._path}")
        schema = StructType.fromJson(
            read_metadata(self._spark, join_path(self._path, "schema.json"))
        )
        snapshot_df = self._spark.read.schema(schema).parquet(live_versions[0].path)
        if len(live_versions) == 1:
            return snapshot_df
        reader = self._spark.read.schema(schema).option(
            "basePath", join_path(self._path, "changes")
        )
        changes_df = reader.parquet(*[version.path for version in live_versions[1:]])
        latest_df = (
            changes_df
            if len(live_versions) == 2
            else last_per_group(changes_df, self._keys, ["_version"])
        )
        return latest_df.drop("_version").unionByName(
            snapshot_df.join(changes_df, self._keys, "left_anti")
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`. The table is not shuffled if Spark can broadcast the keys."""
        return self.read().join(keys_df.select(*self._keys), self._keys, "left_semi")

    def upsert(self, df: DataFrame) -> int:
        """Insert or replace the rows of `df`, which must have unique keys, and return the row count."""
        live_versions = self._live_versions()
        if not live_versions:
            write_metadata(
                self._spark, join_path(self._path, "schema.json"), df.schema.jsonValue()
            )
            return self._commit(df, "whole", 0)
        version_number = live_versions[-1].number + 1
        row_count = self._commit(df, "changes", version_number)
        if row_count and len(live_versions) >= self._compact_after:
            self._commit(self.read(), "whole", version_number)
        return row_count

    def _commit(self, df: DataFrame, commit_type: str, version_number: int) -> int:
        write_result = save(
            df, join_path(self._path, commit_type, f"_version={version_number}")
        )
        if write_result.rows or commit_type == "whole":
            write_metadata(
                self._spark,
                join_path(write_result.path, COMPLETION_MARKER),
                {"rows": write_result.rows},
            )
        return write_result.rows
