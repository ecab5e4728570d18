"""Add row-level lineage metadata."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.functions.dates import time_literal, to_utc_timestamp_ntz
from burnish.functions.hashing import to_ascii_json, to_sorted_json
from burnish.operators.groups import number_rows
from burnish.schema import ROW_NUMBER, SOURCE_FILE, data_columns
from burnish.storage import materialize

SOURCE_SYSTEM = "_source_system"
INGESTED_AT = "_ingested_at"
ROW_HASH = "_row_hash"

# Source file placeholder for a DataFrame that was not read from a file.
IN_MEMORY_SOURCE = "in_memory"


def stamp_source(
    df: DataFrame, source_system: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp (default: now) and any source columns the loader has not already added."""
    defaults = {SOURCE_FILE: IN_MEMORY_SOURCE, SOURCE_SYSTEM: source_system}
    metadata_exprs = {
        name: F.lit(value) for name, value in defaults.items() if name not in df.columns
    }
    metadata_exprs[INGESTED_AT] = (
        time_literal(ingested_at)
        if ingested_at
        else to_utc_timestamp_ntz(F.current_timestamp())
    )
    return df.withColumns(metadata_exprs)


def add_row_hash(df: DataFrame, row_ids: Sequence[str] = ()) -> DataFrame:
    """Add a SHA-256 hash of the JSON-serialized data columns, for auditing and change detection.

    For strings, integers and booleans, the JSON matches `json.dumps(row, sort_keys=True)`,
    so a digest can be verified without Spark.
    """
    json_df = df.withColumn(
        ROW_HASH, to_sorted_json(df.schema[name] for name in data_columns(df, row_ids))
    )
    return json_df.withColumn(ROW_HASH, F.sha2(to_ascii_json(F.col(ROW_HASH)), 256))


def add_row_numbers(df: DataFrame, row_ids: Sequence[str] = ()) -> DataFrame:
    """Add 1-based row numbers per source file, ordered by `row_ids`, unless the reader already added them.

    Without `row_ids`, the DataFrame is materialized in its current order so that the numbering
    is stable across task retries.
    """
    if ROW_NUMBER in df.columns:
        return df
    keys = [SOURCE_FILE] if SOURCE_FILE in df.columns else []
    if row_ids:
        return number_rows(df, ROW_NUMBER, row_ids, keys)
    materialized_df = materialize(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    return number_rows(materialized_df, ROW_NUMBER, ["_position"], keys).drop(
        "_position"
    )


def add_lineage(
    df: DataFrame,
    source_system: str,
    ingested_at: datetime | None = None,
    row_ids: Sequence[str] = (),
) -> DataFrame:
    """Add all five lineage columns: source file, source system, ingestion timestamp, row number and row hash."""
    return add_row_hash(
        stamp_source(add_row_numbers(df, row_ids), source_system, ingested_at), row_ids
    )
