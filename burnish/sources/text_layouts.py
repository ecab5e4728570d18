"""Read CSV and JSON inputs whose files have different headers or layouts.

Spark's readers apply one header or JSON layout to every file and silently misparse files that differ.
This module detects each file's layout in a single pass over the lines, then scans each layout separately.
"""

import csv
import io
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from burnish.functions.csv_text import null_if_csv_null_sql, split_fields
from burnish.settings import Settings
from burnish.storage import read_bytes

HAS_EXTRA_FIELDS = "_overlong"

_IRREGULAR_RECORD = "_irregular_record"
_HEADER_BYTES = 2**14
_LINES, _ARRAY, _COLUMNS = range(3)
# Matches whitespace and a byte-order mark, in any encoding, before a JSON file's opening bracket.
_JSON_PREFIX_PATTERN = "^[^!-~]*+"


class _FileLayout(NamedTuple):
    """A group of files that share a CSV header or JSON layout."""

    key: int
    paths: Sequence[str]
    example: str
    has_open_quotes: bool


def _has_unbalanced_quotes() -> Column:
    return F.expr(
        """contains(value, '"') AND (octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )


def _profile_files(spark: SparkSession, path: str, layout_key: Column) -> DataFrame:
    """Return one row per non-blank file with `key` (`layout_key` of its first line), `lines` and `has_open_quotes`."""
    line_order = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    lines_df = (
        spark.read.text(path)
        .where(F.ltrim("value") != "")
        .withColumn("place", line_order)
    )
    return lines_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min_by(layout_key, "place").alias("key"),
        F.count("*").alias("lines"),
        F.bool_or(_has_unbalanced_quotes()).alias("has_open_quotes"),
    )


def _group_files_by_layout(path: str, profiles_df: DataFrame) -> list[_FileLayout]:
    """Group profiled files by layout. Collect paths only for mixed layouts, where each reader needs its own list."""
    groups = sorted(
        profiles_df.groupBy("key")
        .agg(F.min("file"), F.bool_or("has_open_quotes"))
        .collect(),
        key=lambda r: r[1],
    )
    uris = (
        dict(profiles_df.groupBy("key").agg(F.collect_list("file")).collect())
        if len(groups) > 1
        else {}
    )
    paths = {
        key: [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris[key]]
        for key in uris
    }
    return [
        _FileLayout(key, paths.get(key, [path]), unquote(example), has_open_quotes)
        for key, example, has_open_quotes in groups
    ]


def _read_header(
    spark: SparkSession, path: str, encoding: str, size: int = _HEADER_BYTES
) -> list[str]:
    prefix = read_bytes(spark, path, size)
    buffer = io.StringIO(
        prefix.decode(encoding, "replace").removeprefix("\ufeff"), newline=""
    )
    header = next(
        (record for record in csv.reader(buffer) if ",".join(record).strip()), []
    )
    return (
        header
        if buffer.read(1) or len(prefix) < size
        else _read_header(spark, path, encoding, 4 * size)
    )


def scan_csv(
    spark: SparkSession, path: str, settings: Settings
) -> tuple[list[str], list[DataFrame]]:
    """Return the merged header and one DataFrame per layout.

    Each DataFrame has string columns named by their index in the merged header, plus `HAS_EXTRA_FIELDS`.
    """
    # A multiline header cannot be identified by its first line, so its file gets its own layout key.
    header_hash = F.xxhash64(
        "value", F.when(_has_unbalanced_quotes(), F.col("_metadata.file_path"))
    )
    column_indexes, scans = {}, []
    for layout in _group_files_by_layout(
        path, _profile_files(spark, path, header_hash)
    ):
        name_counts, fields = Counter(), []
        for name in _read_header(spark, layout.example, settings.encoding):
            name_counts[name] += 1
            fields.append(
                str(
                    column_indexes.setdefault(
                        (name, name_counts[name]), len(column_indexes)
                    )
                )
            )
        # Spark can split a file across tasks only if no record spans multiple lines.
        may_span_lines = (
            layout.has_open_quotes or '"\n'.encode(settings.encoding) != b'"\n'
        )
        scan = spark.read.csv(
            layout.paths,
            StructType(
                [
                    StructField(name, StringType())
                    for name in [*fields, _IRREGULAR_RECORD]
                ]
            ),
            header=True,
            escape='"',
            encoding=settings.encoding,
            multiLine=(
                may_span_lines
                if settings.csv_line_breaks is None
                else settings.csv_line_breaks
            ),
            columnNameOfCorruptRecord=_IRREGULAR_RECORD,
        )
        has_extra_fields = F.array_size(split_fields(F.col(_IRREGULAR_RECORD))) > len(
            fields
        )
        select_exprs = [
            f"{null_if_csv_null_sql(f'`{name}`')} AS `{name}`" for name in fields
        ]
        scans.append(
            scan.withColumn(HAS_EXTRA_FIELDS, has_extra_fields).selectExpr(
                *select_exprs, HAS_EXTRA_FIELDS
            )
        )
    return [name for name, _ in column_indexes], scans


def _common_type(a: DataType, b: DataType) -> DataType:
    """Return a type wide enough for JSON values of both types, falling back to string."""
    if isinstance(a, StructType) and isinstance(b, StructType):
        types = {field.name: field.dataType for field in a}
        types |= {
            field.name: _common_type(
                types.get(field.name, field.dataType), field.dataType
            )
            for field in b
        }
        return StructType([StructField(name, types[name]) for name in sorted(types)])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(_common_type(a.elementType, b.elementType))
    if a == b:
        return a
    return (
        DoubleType()
        if isinstance(a, NumericType) and isinstance(b, NumericType)
        else StringType()
    )


def _validate_no_trailing_text(
    spark: SparkSession, paths: Sequence[str], encoding: str
) -> None:
    """Raise unless each file contains exactly one JSON array, since Spark ignores anything after the first.

    The content is wrapped in an outer array, where it parses as one element only if it has no trailing text.
    """
    text = F.btrim(F.decode("content", encoding), F.lit("\ufeff"))
    wrapped_length, padded_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    files_df = spark.read.format("binaryFile").load(paths)
    if (
        invalid_file := files_df.where(
            ~(wrapped_length.eqNullSafe(1) & padded_length.eqNullSafe(2))
        )
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.path} holds something other than one JSON array"
        )


def scan_json(
    spark: SparkSession, path: str, settings: Settings
) -> tuple[list[str], list[DataFrame]]:
    """Return all field names and one DataFrame per layout (JSON array or JSON Lines), using a merged schema."""
    line = F.col("value")
    layout_key = F.when(line.rlike(rf"{_JSON_PREFIX_PATTERN}\["), _ARRAY)
    layout_key = layout_key.when(
        line.rlike(_JSON_PREFIX_PATTERN + r'\{(?:"[^"]*+": ?\{"0":[^{}]*+\},? ?)++\}'),
        _COLUMNS,
    )
    # A single line that maps every key to values by row index is a column-oriented table, not a record.
    is_record = (F.col("key") == _COLUMNS) & (
        (F.col("lines") > 1) | F.lower("file").endswith(".jsonl")
    )
    profiles_df = _profile_files(spark, path, layout_key.otherwise(_LINES))
    layouts = _group_files_by_layout(
        path,
        profiles_df.withColumn(
            "key", F.when(is_record, _LINES).otherwise(F.col("key"))
        ),
    )
    for layout in layouts:
        if layout.key == _COLUMNS:
            raise ValueError(
                f"{layout.example} is an object of columns; export an array of records or JSON Lines"
            )
        if layout.key == _ARRAY:
            _validate_no_trailing_text(spark, layout.paths, settings.encoding)

    def build_reader(layout: _FileLayout) -> DataFrameReader:
        # With no explicit encoding, the parser detects UTF-8 and skips a byte-order mark.
        is_utf8 = settings.encoding.upper() in ("UTF-8", "UTF8")
        encoding_options = (
            {} if is_utf8 else {"encoding": settings.encoding, "lineSep": "\n"}
        )
        return spark.read.options(
            multiLine=layout.key == _ARRAY, mode="FAILFAST", **encoding_options
        )

    def infer_schemas(**options: bool) -> list[StructType]:
        return [
            build_reader(layout).options(**options).json(layout.paths).schema
            for layout in layouts
        ]

    schemas = infer_schemas()
    types = {
        field.name: field.dataType
        for field in reduce(_common_type, schemas, StructType())
    }
    if any(
        types[field.name] != field.dataType for schema in schemas for field in schema
    ):
        # A field that is all null in one layout is inferred as string, which must not override the other layout's type.
        types |= {
            field.name: field.dataType
            for field in reduce(_common_type, infer_schemas(dropFieldIfAllNull=True))
        }
    schema = StructType(
        [
            StructField(n, StringType() if settings.is_verbatim(n) else types[n])
            for n in types
        ]
    )
    return schema.names, [
        build_reader(layout).json(layout.paths, schema) for layout in layouts if types
    ]
