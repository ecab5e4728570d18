"""Read and write a table as CSV, JSON or Parquet, based on the path's suffix.

A path may be a file, a directory of part files, or a glob pattern. Files in the same input may order
their CSV columns differently or mix JSON arrays and JSON Lines; columns are matched by name.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from burnish.functions.csv_text import (
    are_plain_numbers_sql,
    inferred_type,
    infer_type_from_sample,
)
from burnish.operators.missing import null_non_finite
from burnish.schema import (
    ROW_NUMBER,
    SOURCE_FILE,
    column,
    get_existing_columns,
    quoted,
    transform_columns,
)
from burnish.settings import Settings
from burnish.sources.text_layouts import HAS_EXTRA_FIELDS, scan_csv, scan_json
from burnish.storage import (
    Scratch,
    WriteResult,
    join_path,
    exists,
    replacing,
    save,
    materialize,
)

_SUPPORTED_SUFFIXES = (".csv", ".json", ".jsonl", ".parquet")
_INFERENCE_SAMPLE_ROWS = 500
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # With any other line separator Spark would also rewrite the line breaks inside quoted values.
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def get_suffix(path: str) -> str:
    """Return the path's lowercase suffix, including the leading dot."""
    return PurePosixPath(path).suffix.lower()


def _detect_format(spark: SparkSession, path: str) -> str:
    """Return the path's suffix if supported, otherwise the suffix shared by the data files in the directory."""
    if get_suffix(path) in _SUPPORTED_SUFFIXES:
        return get_suffix(path)
    suffixes = {
        suffix.removesuffix("l")
        for suffix in _SUPPORTED_SUFFIXES
        if exists(spark, join_path(path, f"[^_.]*{suffix}"))
    }
    if len(suffixes) != 1:
        raise ValueError(
            f"cannot read {get_suffix(path) or path}; use one of {', '.join(_SUPPORTED_SUFFIXES)}"
        )
    return suffixes.pop()


def read_table(
    spark: SparkSession,
    path: str,
    settings: Settings = Settings(),
    positions: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read a table. With `positions`, add the _source_file and per-file _row_number lineage columns.

    CSV and JSON types are inferred from all values, except for identifiers, phone numbers and dates, which
    remain strings. With `scratch`, CSV and JSON input is parsed once and materialized there, which speeds up
    jobs that make multiple passes.
    """
    path = str(path)
    if not exists(spark, path):
        raise FileNotFoundError(f"no input at {path}")

    def union_scans(scans: Sequence[DataFrame]) -> DataFrame:
        dfs = [
            _with_row_lineage(scan_df) if positions else scan_df for scan_df in scans
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    suffix = _detect_format(spark, path)
    if suffix == ".parquet":
        return union_scans([spark.read.parquet(path)])
    header, scans = (
        scan_csv(spark, path, settings)
        if suffix == ".csv"
        else scan_json(spark, path, settings)
    )
    if not header:
        return spark.range(0).drop("id")
    if suffix == ".csv":
        return _cast_csv_columns(union_scans(scans), header, settings, scratch)
    return (
        _materialize_parsed_rows(union_scans(scans), scratch).table
        if scratch
        else union_scans(scans)
    )


def _materialize_parsed_rows(
    df: DataFrame, scratch: Scratch, metrics: dict[str, Column] | None = None
) -> WriteResult:
    # Without rebalancing, a non-splittable file would limit every later pass to a single task.
    needs_rebalance = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return scratch.stage(df.hint("rebalance") if needs_rebalance else df, metrics)


def _with_row_lineage(scan_df: DataFrame) -> DataFrame:
    """Add the source file and row number: the position within a split plus the row count of earlier splits."""
    if ROW_NUMBER in scan_df.columns:
        return scan_df
    indexed_df = scan_df.withColumns(
        {
            SOURCE_FILE: F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
            "_place": F.monotonically_increasing_id(),
        }
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(SOURCE_FILE).orderBy("_split")
    )
    # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the rows.
    offsets_df = materialize(
        indexed_df.groupBy(SOURCE_FILE, "_split").agg(
            (running_count - F.max("_place")).alias("_shift")
        )
    )
    joined_df = indexed_df.join(offsets_df, [SOURCE_FILE, "_split"], "left")
    return joined_df.select(
        *map(column, scan_df.columns),
        SOURCE_FILE,
        F.expr("_place + _shift").alias(ROW_NUMBER),
    )


def _cast_and_check(
    raw_df: DataFrame,
    fields: Sequence[str],
    type_hints: Mapping[str, str],
    scratch: Scratch | None,
) -> tuple[DataFrame, list[str] | None]:
    """Cast fields in `type_hints` and infer the rest in one pass. Return the rows and types (None on a mismatch)."""
    numeric_types = {
        name: dtype for name, dtype in type_hints.items() if dtype != "string"
    }
    cast_df = raw_df.selectExpr(
        "*",
        *[
            f"try_cast(`{name}` AS {dtype}) AS `n{name}`"
            for name, dtype in numeric_types.items()
        ],
    )
    is_valid_sql = are_plain_numbers_sql(
        {f"`{name}`": f"`n{name}`" for name in numeric_types}
    )
    df = cast_df.selectExpr(
        *[
            f"`n{name}` AS `{name}`" if name in numeric_types else f"`{name}`"
            for name in raw_df.columns
        ],
        f"NOT ({is_valid_sql}) AS _defies",
    )
    # Reference every field, or column pruning would hide records with the wrong number of fields.
    dtypes = [
        (
            F.expr(f"if(count(`{name}`) >= 0, '{type_hints[name]}', NULL)")
            if name in type_hints
            else inferred_type(column(name))
        )
        for name in fields
    ]
    metrics = {
        "kinds": F.array(*dtypes),
        "defiant": F.count_if("_defies"),
        "overlong": F.count_if(HAS_EXTRA_FIELDS),
    }
    if scratch:
        write_result = _materialize_parsed_rows(df, scratch, metrics)
        df, (dtypes, mismatch_count, malformed_count) = (
            write_result.table,
            write_result.metrics.values(),
        )
    else:
        dtypes, mismatch_count, malformed_count = df.agg(*metrics.values()).first()
    if malformed_count:
        raise ValueError(f"{malformed_count} records have more fields than the header")
    return df, None if mismatch_count else dtypes


def _cast_csv_columns(
    raw_df: DataFrame,
    header: Sequence[str],
    settings: Settings,
    scratch: Scratch | None,
) -> DataFrame:
    """Name each field from the header and cast it to the narrowest type. Records with extra fields raise ValueError.

    With `scratch`, columns are cast during parsing to types inferred from the first rows. Every value is
    validated against those types, and on any mismatch the table is read again with full type inference.
    """
    fields = [str(index) for index in range(len(header))]
    verbatim_types = {
        name: "string"
        for name, header_name in zip(fields, header)
        if settings.is_verbatim(header_name)
    }
    samples = (
        zip(*raw_df.select(*fields).take(_INFERENCE_SAMPLE_ROWS)) if scratch else ()
    )
    sampled_types = {
        name: dtype
        for name, values in zip(fields, samples)
        if (dtype := infer_type_from_sample(values))
    }
    df, dtypes = _cast_and_check(
        raw_df, fields, sampled_types | verbatim_types, scratch
    )
    if dtypes is None:
        df, dtypes = _cast_and_check(raw_df, fields, verbatim_types, scratch)
    cast_exprs = [
        f"CAST(`{name}` AS {'string' if dtype == 'empty' else dtype}) AS {quoted(header_name)}"
        for name, header_name, dtype in zip(fields, header, dtypes)
    ]
    return df.selectExpr(
        *cast_exprs,
        *(
            []
            if ROW_NUMBER in header
            else get_existing_columns(df, [SOURCE_FILE, ROW_NUMBER])
        ),
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> WriteResult:
    """Overwrite `path` with RFC 4180 files, each with a header. Nulls and empty strings both become empty fields."""
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    flat_df = transform_columns(null_non_finite(df), nested_columns, F.to_json)
    observation = Observation()
    with replacing(df.sparkSession, path) as write_path:
        writer = flat_df.observe(observation, F.count("*").alias("rows")).write
        writer.options(**_LOSSLESS_CSV_OPTIONS, encoding=encoding, emptyValue="").csv(
            write_path
        )
    reader = df.sparkSession.read.options(
        **_LOSSLESS_CSV_OPTIONS, encoding=encoding, multiLine=True
    )
    return WriteResult(
        path, reader.csv(path, flat_df.schema), observation.get["rows"], {}
    )


def resolve_output_path(path: str) -> str:
    """Return the output path for `write_table`. Any suffix other than .csv or .parquet becomes .parquet."""
    path, suffix = str(path).rstrip("/"), get_suffix(path)
    return (
        path
        if suffix in (".csv", ".parquet")
        else path[: len(path) - len(suffix)] + ".parquet"
    )


def write_table(df: DataFrame, path: str, encoding: str = "UTF-8") -> WriteResult:
    """Overwrite the table at `path` with a directory of CSV or Parquet part files."""
    path = resolve_output_path(path)
    return (
        write_csv(df, path, encoding) if get_suffix(path) == ".csv" else save(df, path)
    )
