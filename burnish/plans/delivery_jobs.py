"""Jobs that process multiple delivered files as a single dataset."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.csv_text import null_if_csv_null
from burnish.functions.headers import unique_header
from burnish.functions.text import null_if_token, repair
from burnish.operators.lineage import SOURCE_SYSTEM, add_row_hash, stamp_source
from burnish.operators.text import standardize_text
from burnish.plans.cleaning import CleaningJob, default_output_path
from burnish.plans.run import Run, RunReport
from burnish.schema import SOURCE_FILE, column
from burnish.session import run_concurrently
from burnish.settings import Settings
from burnish.sources import deliveries
from burnish.sources.files import resolve_output_path, write_csv, write_table
from burnish.storage import Scratch, WriteResult, require_input_not_overwritten, save

logger = logging.getLogger(__name__)

# Columns included in the bronze deliveries table in addition to the declared ones.
OPTIONAL_COLUMNS = ("tier", "phone")


def rejects_path(output_path: str) -> str:
    """Return the path of the rejected-files table, a sibling of `output_path`."""
    return f"{str(output_path).rstrip('/')}_rejected"


def write_rejects(rejects_df: DataFrame, path: str) -> WriteResult:
    """Write the rejected-files table and log a warning if it is not empty."""
    write_result = save(rejects_df, path)
    if write_result.rows:
        logger.warning(
            "%d files were rejected; they are listed in %s", write_result.rows, path
        )
    return write_result


def clean_deliveries(
    files_df: DataFrame,
    file_format: str,
    output_path: str,
    job: CleaningJob = CleaningJob(),
) -> RunReport:
    """Run a job on the declared columns of all "csv" or "json" deliveries that pass file validation.

    Statistics and deduplication span all files. CSV input is written as CSV. For JSON input, the
    output format is inferred from the output path's extension and defaults to Parquet.
    """
    spark, job = files_df.sparkSession, replace(
        job, settings=replace(job.settings, row_ids=deliveries.ROW_ID_COLUMNS)
    )
    settings = job.settings
    write_output = write_csv if file_format == "csv" else write_table
    with job.reporting(spark) as (report, scratch):
        staged_df = scratch.stage(
            deliveries.parse_validated_records(files_df, file_format, settings)
        ).table
        is_valid = F.col("status") == deliveries.STATUS_PASSED
        valid_df = staged_df.where(is_valid).select(
            *settings.row_ids, *map(column, settings.declared_columns)
        )
        run_concurrently(
            spark,
            lambda: write_rejects(
                staged_df.where(~is_valid).select(*deliveries.FILE_VALIDATION_COLUMNS),
                rejects_path(output_path),
            ),
            lambda: job.complete(
                Run(valid_df, settings, scratch, report),
                lambda df: write_output(df, output_path, settings.encoding),
            ),
        )
    return report


def clean_folder(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    output_path: str | None = None,
    job: CleaningJob = CleaningJob(),
) -> RunReport:
    """Run `clean_deliveries` on a folder of UTF-8 files. The output defaults to clean_<folder name>."""
    output_path = str(output_path or default_output_path(input_dir, job.settings))
    require_input_not_overwritten(
        spark,
        input_dir,
        output_path if file_format == "csv" else resolve_output_path(output_path),
    )
    return clean_deliveries(
        deliveries.from_folder(spark, input_dir), file_format, output_path, job
    )


@dataclass(frozen=True)
class IngestionResult:
    """Write results for the bronze deliveries table and the list of unreadable files."""

    bronze: WriteResult
    unreadable: WriteResult


def _extra_column_positions(known_columns: Sequence[str]) -> Column:
    """Build a per-file map from column name to position for columns not in `known_columns`."""
    names = unique_header(F.col("final_name"))
    entries = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("index"))
    )
    return F.map_from_entries(
        F.sort_array(
            F.filter(entries, lambda entry: ~entry["name"].isin(*known_columns))
        )
    )


def _build_bronze_rows(
    chunks_df: DataFrame, headers_df: DataFrame, settings: Settings
) -> DataFrame:
    known_columns = list(dict.fromkeys([*settings.declared_columns, *OPTIONAL_COLUMNS]))
    with_headers_df = chunks_df.join(headers_df, "file_id").withColumn(
        "_others", _extra_column_positions(known_columns)
    )
    extra_values = F.transform_values(
        "_others", lambda _, index: repair(null_if_csv_null(F.get("fields", index)))
    )
    other_columns = F.transform_values(
        extra_values,
        lambda _, text: null_if_token(text, settings.null_tokens, is_trimmed=True),
    )
    records_df = deliveries.extract_csv_columns(
        with_headers_df, F.col("final_name"), known_columns
    ).select(
        *deliveries.ROW_ID_COLUMNS,
        *map(column, known_columns),
        other_columns.alias("other_columns"),
        F.col("file_name").alias(SOURCE_FILE),
        F.col("source_system").alias(SOURCE_SYSTEM),
    )
    with_lineage_df = stamp_source(
        standardize_text(records_df, known_columns, settings.null_tokens),
        settings.source_system,
        settings.as_of,
    )
    return add_row_hash(with_lineage_df, deliveries.ROW_ID_COLUMNS)


def ingest_deliveries(
    files_df: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    aliases_df: DataFrame | None = None,
) -> IngestionResult:
    """Write all records from readable CSV files to one bronze table, with standardised text and lineage columns.

    Known columns get their canonical names. All others are stored in the other_columns map, so new
    source columns are preserved without a schema change. If provided, `aliases_df` overrides
    `settings.column_aliases`.
    """
    spark = files_df.sparkSession
    aliases_df = (
        deliveries.create_alias_table(spark, settings.column_aliases)
        if aliases_df is None
        else aliases_df
    )
    with Scratch(spark) as scratch:
        chunks_df = scratch.stage(
            deliveries.split_into_chunks(deliveries.parse_csv(files_df))
        ).table
        headers_df = scratch.stage(
            deliveries.resolve_canonical_headers(
                chunks_df.where("rows_before = 0"), aliases_df
            )
        ).table
        bronze_result, unreadable_result = run_concurrently(
            spark,
            lambda: save(
                _build_bronze_rows(chunks_df, headers_df, settings), output_path
            ),
            lambda: write_rejects(
                deliveries.unreadable(chunks_df), rejects_path(output_path)
            ),
        )
    return IngestionResult(bronze_result, unreadable_result)


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    settings: Settings = Settings(),
) -> IngestionResult:
    """Run `ingest_deliveries` on a folder of UTF-8 CSV files."""
    require_input_not_overwritten(spark, input_dir, output_path)
    return ingest_deliveries(
        deliveries.from_folder(spark, input_dir), str(output_path), settings
    )
