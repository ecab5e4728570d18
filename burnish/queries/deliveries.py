"""Queries that validate, parse, ingest and clean landing files, and export CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.plans.cleaning import CleaningJob
from burnish.plans.delivery_jobs import (
    OPTIONAL_COLUMNS,
    clean_deliveries,
    ingest_deliveries,
    write_rejects,
)
from burnish.plans.per_file import CleanedFiles
from burnish.queries.inputs import (
    CLEAN_CUSTOMER_SCHEMA,
    DELIVERY_SETTINGS,
    ENRICHMENT_SCHEMA,
)
from burnish.queries.jobs import read_run_output
from burnish.schema import conform_to_schema
from burnish.sources import deliveries
from burnish.sources.files import write_csv
from burnish.sources.tables import load
from burnish.storage import join_path, new_temp_path, materialize

_CLEAN_ROW_SCHEMA = (
    f"file_id bigint, row_no bigint, {CLEAN_CUSTOMER_SCHEMA}, {ENRICHMENT_SCHEMA}"
)


def _load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.from_landing_table(load(spark, data_dir, "landing_files"))


def _load_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "header_aliases")


def _rename_file_ids(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"file_id": "file_no", "previous_file_id": "previous_file_no"}
    )


def landing_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landing file is readable, contains records and has the required columns."""
    return _rename_file_ids(
        deliveries.validate_files(_load_landing_files(spark, data_dir))
    )


def _parse_and_report_unreadable(
    spark: SparkSession, parsed_df: DataFrame, extract_rows: Callable[..., DataFrame]
) -> DataFrame:
    """Extract records and report unreadable files. Each of those yields a placeholder row, so parsing runs only once."""
    chunks_df = deliveries.split_into_chunks(parsed_df).withColumn(
        "_readable", F.isnotnull("header")
    )
    rows_df = materialize(extract_rows(chunks_df, keep_empty=True))
    unreadable_df = rows_df.where("NOT _readable").select(
        "file_id", "file_name", "source_system"
    )
    write_rejects(unreadable_df, new_temp_path(spark, "unreadable"))
    return _rename_file_ids(
        rows_df.dropna(subset=["row_no"]).select(
            *deliveries.ROW_ID_COLUMNS, *DELIVERY_SETTINGS.declared_columns
        )
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns of all CSV landing files as strings. Unreadable files are reported."""
    return _parse_and_report_unreadable(
        spark,
        deliveries.parse_csv(_load_landing_files(spark, data_dir)),
        deliveries.csv_rows,
    )


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns of all JSON landing files. Unreadable files are reported."""
    return _parse_and_report_unreadable(
        spark,
        deliveries.parse_json(_load_landing_files(spark, data_dir)),
        deliveries.json_rows,
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV landing file from all of its values."""
    chunks_df = deliveries.split_into_chunks(
        deliveries.parse_csv(_load_landing_files(spark, data_dir))
    )
    return _rename_file_ids(deliveries.infer_column_types(chunks_df))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, cleaned, unique and canonical name of each CSV column."""
    parsed_df = deliveries.parse_csv(_load_landing_files(spark, data_dir))
    return _rename_file_ids(
        deliveries.build_header_catalog(
            parsed_df, _load_header_aliases(spark, data_dir)
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added or removed between consecutive CSV files from the same source system."""
    drift_df = deliveries.detect_schema_drift(
        deliveries.parse_csv(_load_landing_files(spark, data_dir)),
        _load_header_aliases(spark, data_dir),
    )
    return _rename_file_ids(
        drift_df.select(
            "file_id", "field_name", "source_system", "previous_file_id", "change_kind"
        )
    )


def bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files with differing headers into one bronze table with canonical column names."""
    output_path = join_path(new_temp_path(spark, "layers"), "bronze")
    ingestion = ingest_deliveries(
        _load_landing_files(spark, data_dir),
        output_path,
        DELIVERY_SETTINGS,
        _load_header_aliases(spark, data_dir),
    )
    return ingestion.bronze.table.selectExpr(
        "file_id AS file_no",
        "row_no",
        "_source_file AS source_file",
        "_source_system AS source_system",
        *DELIVERY_SETTINGS.declared_columns,
        *OPTIONAL_COLUMNS,
    )


def _clean_combined_deliveries(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    output_path = join_path(
        new_temp_path(spark, "processed"), f"clean_landing_files.{file_format}"
    )
    report = clean_deliveries(
        _load_landing_files(spark, data_dir),
        file_format,
        output_path,
        CleaningJob(DELIVERY_SETTINGS),
    )
    return _rename_file_ids(read_run_output(spark, report, _CLEAN_ROW_SCHEMA))


def csv_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job on all valid CSV landing files as one input and write the result as CSV."""
    return _clean_combined_deliveries(spark, data_dir, "csv")


def json_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job on all valid JSON landing files as one input and write the result as Parquet."""
    return _clean_combined_deliveries(spark, data_dir, "json")


def per_file_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job on each CSV landing file separately, using per-file statistics."""
    cleaned_files = CleanedFiles(spark, new_temp_path(spark, "processed"))
    cleaned_files.process(_load_landing_files(spark, data_dir), DELIVERY_SETTINGS)
    return _rename_file_ids(conform_to_schema(cleaned_files.rows(), _CLEAN_ROW_SCHEMA))


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customer records through standard CSV, preserving quotes, line breaks and padding."""
    records_df = load(spark, data_dir, "customer_records")
    export_df = records_df.select(
        "record_no", *DELIVERY_SETTINGS.declared_columns, "tier", "notes"
    )
    return write_csv(export_df, new_temp_path(spark, "export")).table
