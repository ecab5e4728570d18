"""Ingestion of raw deliveries: many moderately sized files with varying headers and data quality.

A deliveries table has one row per file: file_id, file_name, source_system, delivered_at and
file_text. Parsing replaces file_text with `header` and `records`, both null if the file is
unreadable. Each file is parsed in the task that scans it, and a malformed file affects only its own row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.csv_text import (
    has_record_longer_than,
    inferred_type,
    null_if_csv_null,
    read_header,
    split_fields,
    split_records,
)
from burnish.functions.dates import to_utc_timestamp_ntz
from burnish.functions.headers import clean_header, unique_header
from burnish.functions.json_text import with_records
from burnish.functions.numbers import parse_number
from burnish.functions.text import string_array
from burnish.operators.groups import OrderedGroups
from burnish.schema import transform_columns, create_small_dataframe
from burnish.settings import INTEGER_TYPES, REQUIRED_COLUMNS, Settings
from burnish.storage import list_hidden_files, list_input_files, materialize

STATUS_PASSED = "passed"
ROW_ID_COLUMNS = ("file_id", "row_no")
FILE_VALIDATION_COLUMNS = (
    "file_id",
    "file_name",
    "status",
    "absent_columns",
    "record_count",
)

RECORDS_PER_CHUNK = 5000


def from_landing_table(landing_files: DataFrame) -> DataFrame:
    """Build a deliveries table from a landing table keyed by file_no."""
    return landing_files.withColumnRenamed("file_no", "file_id")


def from_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a deliveries table by scanning a directory recursively.

    file_id is the file's path and source_system is its parent directory name. Every file gets a row, but
    file_text is null, making the file unreadable, if it is not UTF-8, is too large for a single value (clean
    it by path instead), or is a CSV or JSON file hidden from Spark by a leading dot or underscore.
    """
    scan_df = spark.read.load(str(input_dir), "binaryFile", recursiveFileLookup=True)
    readable_df = scan_df.where(
        F.col("length") <= int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    # The scan also skips zero-byte files, but they still appear in its input file listing.
    skipped_df = list_input_files(scan_df).join(readable_df, "path", "left_anti")
    hidden_rows = [
        [path]
        for path in list_hidden_files(spark, input_dir)
        if path.lower().endswith((".csv", ".json"))
    ]
    files = readable_df.unionByName(
        skipped_df.union(create_small_dataframe(spark, hidden_rows, "path string")),
        allowMissingColumns=True,
    )
    path_parts = F.split("path", "/")
    return files.select(
        F.col("path").alias("file_id"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.element_at(path_parts, -2).alias("source_system"),
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("delivered_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def has_format(file_format: str) -> Column:
    """Return whether file_name has the format's extension, ignoring case."""
    return F.lower("file_name").endswith(f".{file_format}")


def _strip_bom(files: DataFrame) -> DataFrame:
    """Remove a leading byte-order mark from file_text."""
    text = F.col("file_text")
    return files.withColumn(
        "file_text",
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text),
    )


def _expand_struct(files: DataFrame, struct_col: Column) -> DataFrame:
    # A generator blocks predicate pushdown, which would otherwise evaluate the parsing expression again.
    return files.select("*", F.inline_outer(F.array(struct_col)))


def _parse_as_csv(files: DataFrame) -> DataFrame:
    text = F.col("file_text")
    header = F.col("_header")
    with_header_df = _strip_bom(files).withColumn(
        "_header", F.when(has_format("csv"), read_header(text))
    )
    is_valid = header.isNotNull() & ~has_record_longer_than(text, F.size(header))
    validated_df = _expand_struct(
        with_header_df, F.struct(F.when(is_valid, header).alias("header"))
    ).drop("_header")
    return validated_df.withColumn(
        "records", F.when(F.col("header").isNotNull(), split_records(text))
    )


def parse_csv(files: DataFrame) -> DataFrame:
    """Parse CSV files. A missing header, malformed quoting or a record with extra fields makes a file unreadable."""
    return _parse_as_csv(files.where(has_format("csv"))).drop("file_text")


def split_into_chunks(parsed_df: DataFrame) -> DataFrame:
    """Chunk and repartition each file's records so that only the initial parse is limited to a single task.

    `rows_before` is the chunk's row offset within its file. Every file, even if unreadable, has at least one chunk.
    """

    def build_chunk(offset: Column) -> Column:
        return F.struct(
            offset.alias("rows_before"),
            F.slice("records", offset + 1, RECORDS_PER_CHUNK).alias("records"),
        )

    offsets = F.sequence(
        F.lit(0),
        F.greatest(F.array_size("records") - 1, F.lit(0)),
        F.lit(RECORDS_PER_CHUNK),
    )
    chunks_df = parsed_df.select(
        *parsed_df.drop("records").columns, F.inline(F.transform(offsets, build_chunk))
    )
    return chunks_df.repartition("file_id", "rows_before")


def _get_declared_numeric_columns(settings: Settings) -> list[str]:
    return settings.columns_declared_as(*INTEGER_TYPES, "float", "double")


def parse_json(files: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Parse each JSON file as an array of objects, keeping the values of the declared columns."""
    raw_df = _strip_bom(files.where(has_format("json")))
    parsed_df = with_records(
        raw_df,
        "_json",
        F.col("file_text"),
        settings.declared_columns,
        _get_declared_numeric_columns(settings),
    )
    return _expand_struct(parsed_df, F.col("_json")).drop("file_text", "_json")


def with_validation_status(
    parsed_df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add status, absent_columns and record_count. Required column names must match exactly."""
    missing_columns = F.array_except(string_array(sorted(required)), "header")
    status = (
        F.when(~(has_format("csv") | has_format("json")), "unsupported")
        .when(F.col("header").isNull(), "unreadable")
        .when(F.col("record_count") == 0, "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise(STATUS_PASSED)
    )
    return (
        parsed_df.withColumn("record_count", F.array_size("records").cast("bigint"))
        .withColumn("status", status)
        .withColumn(
            "absent_columns",
            F.when(
                F.col("status") == "missing_columns", F.array_join(missing_columns, ",")
            ),
        )
    )


def validate_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the validation status of every file, regardless of format, in a single scan."""
    parsed_df = with_records(
        _parse_as_csv(files),
        "_json",
        F.when(has_format("json"), F.col("file_text")),
        (),
    )
    coalesced = {
        name: F.coalesce(name, F.col("_json")[name].cast("array<string>"))
        for name in ("header", "records")
    }
    return with_validation_status(parsed_df.withColumns(coalesced), required).select(
        *FILE_VALIDATION_COLUMNS
    )


def unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed."""
    return parsed_df.where(F.col("header").isNull()).select(
        "file_id", "file_name", "source_system"
    )


def _explode_records(parsed_df: DataFrame, keep_empty: bool) -> DataFrame:
    """Explode into row_no and `record`. With `keep_empty`, a file without records keeps one row of nulls."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    # The concat stops Spark from inferring a filter on the records, which would evaluate the split twice.
    exploded_df = parsed_df.select(
        "*", explode(F.concat("records")).alias("_index", "record")
    )
    row_no = (
        F.col("_index").cast("bigint")
        + 1
        + (F.col("rows_before") if "rows_before" in parsed_df.columns else 0)
    )
    return exploded_df.withColumn("row_no", row_no).drop(
        "_index", "rows_before", "header", "records"
    )


def extract_csv_columns(
    parsed_df: DataFrame,
    names: Column,
    columns: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per record with its `fields` and each of `columns`, located by its first match in `names`."""
    indices = F.transform(
        string_array(columns),
        lambda name: F.array_position("_names", name).cast("int") - 1,
    )
    records_df = _explode_records(
        parsed_df.withColumn("_names", names).withColumn("_places", indices), keep_empty
    )
    value_exprs = {
        name: null_if_csv_null(F.expr(f"get(fields, _places[{i}])"))
        for i, name in enumerate(columns)
    }
    fields_df = records_df.withColumn("fields", split_fields(F.col("record")))
    return fields_df.withColumns(value_exprs).drop("_names", "_places", "record")


def csv_rows(
    parsed_df: DataFrame, settings: Settings = Settings(), keep_empty: bool = False
) -> DataFrame:
    """Extract the declared columns from parsed CSV files as strings, matching on cleaned header names."""
    return extract_csv_columns(
        parsed_df, clean_header(F.col("header")), settings.declared_columns, keep_empty
    ).drop("fields")


def json_rows(
    parsed_df: DataFrame, settings: Settings = Settings(), keep_empty: bool = False
) -> DataFrame:
    """Extract the declared columns from parsed JSON files: numeric columns as doubles, the rest as strings."""
    value_exprs = {
        name: F.get("record", i) for i, name in enumerate(settings.declared_columns)
    }
    records_df = (
        _explode_records(parsed_df, keep_empty).withColumns(value_exprs).drop("record")
    )
    return transform_columns(
        records_df, _get_declared_numeric_columns(settings), parse_number
    )


def parse_validated_records(
    files: DataFrame, file_format: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the records of files that pass validation, plus one row with a null row_no per rejected file."""
    parse, extract_rows = {
        "csv": (parse_csv, csv_rows),
        "json": (lambda df: parse_json(df, settings), json_rows),
    }[file_format]
    validated_df = with_validation_status(parse(files), settings.required_columns)
    screened_df = validated_df.withColumn(
        "records", F.when(F.col("status") == STATUS_PASSED, F.col("records"))
    )
    return extract_rows(split_into_chunks(screened_df), settings, keep_empty=True).drop(
        "source_system", "delivered_at"
    )


def infer_column_types(parsed_df: DataFrame) -> DataFrame:
    """Return the header, narrowest inferred type and non-null count for each column of each CSV file."""
    records_df = parsed_df.select(
        "file_id", "header", F.explode_outer("records").alias("record")
    )
    fields_df = records_df.withColumn("fields", split_fields(F.col("record")))
    cells_df = fields_df.select(
        "file_id", "fields", F.posexplode("header").alias("index", "header_text")
    )
    values_df = cells_df.withColumn("value", null_if_csv_null(F.get("fields", "index")))
    return values_df.groupBy(
        "file_id", (F.col("index") + 1).alias("column_no"), "header_text"
    ).agg(
        inferred_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("filled_count"),
    )


def create_alias_table(spark: SparkSession, aliases: Mapping[str, str]) -> DataFrame:
    """Create an alias lookup table from `{source name: canonical name}`."""
    return create_small_dataframe(
        spark, aliases.items(), "source_name string, canonical_name string"
    )


def build_header_catalog(
    parsed_df: DataFrame, aliases_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map raw headers to canonical names, with one row per CSV file and column. Aliases are not transitive."""
    cleaned_df = parsed_df.withColumn("clean_name", clean_header(F.col("header")))
    unique_names_df = cleaned_df.withColumn(
        "unique_name", unique_header(F.col("clean_name"))
    )
    zipped_names = F.arrays_zip(
        F.col("header").alias("header_text"), "clean_name", "unique_name"
    )
    columns_df = unique_names_df.select(
        "file_id", *extra_columns, F.posexplode(zipped_names)
    )
    aliased_df = columns_df.join(
        aliases_df, F.col("col.unique_name") == F.col("source_name"), "left"
    )
    final_name = F.coalesce("canonical_name", "col.unique_name").alias("final_name")
    return aliased_df.select(
        "file_id",
        *extra_columns,
        (F.col("pos") + 1).alias("column_no"),
        "col.*",
        final_name,
    )


def resolve_canonical_headers(
    parsed_df: DataFrame, aliases_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per readable CSV file, with its ordered canonical column names in `final_name`."""
    ordered_columns = F.sort_array(F.collect_list(F.struct("column_no", "final_name")))
    by_file = build_header_catalog(parsed_df, aliases_df, *extra_columns).groupBy(
        "file_id", *extra_columns
    )
    return by_file.agg(ordered_columns["final_name"].alias("final_name"))


def detect_schema_drift(parsed_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the canonical columns added or removed between consecutive readable files of each source system."""
    headers_df = materialize(
        resolve_canonical_headers(
            parsed_df, aliases_df, "source_system", "delivered_at"
        )
    )
    by_source = OrderedGroups(
        headers_df, ["source_system"], ["delivered_at", "file_id"]
    )
    with_previous_df = by_source.annotate(
        headers_df, previous={"previous": F.struct("file_id", "final_name")}
    )

    def diff_headers(left: str, right: str, change_kind: str) -> Column:
        return F.transform(
            F.array_except(left, right),
            lambda name: F.struct(
                name.alias("field_name"), F.lit(change_kind).alias("change_kind")
            ),
        )

    changes = F.concat(
        diff_headers("final_name", "previous.final_name", "added"),
        diff_headers("previous.final_name", "final_name", "removed"),
    )
    return with_previous_df.select(
        "file_id",
        "source_system",
        F.col("previous.file_id").alias("previous_file_id"),
        F.inline(changes),
    )
