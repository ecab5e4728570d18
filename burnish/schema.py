"""Helpers for selecting columns by role and data type.

Columns whose names start with an underscore are metadata. Operators never select
metadata columns implicitly, so lineage is preserved through every step.
"""

from collections.abc import Callable, Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from burnish.functions.numbers import finite

METADATA_PREFIX = "_"
SOURCE_FILE = "_source_file"
ROW_NUMBER = "_row_number"
FLOATING_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal name `name`."""
    return F.expr(quoted(name))


def finite_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return (
        finite(column(name))
        if isinstance(df.schema[name].dataType, FLOATING_TYPES)
        else column(name)
    )


def data_columns(
    df: DataFrame,
    exclude: Collection[str] = (),
    of_type: type | tuple[type, ...] = DataType,
) -> list[str]:
    """Return the names of columns matching `of_type`, skipping metadata and excluded columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, of_type)
        and not field.name.startswith(METADATA_PREFIX)
        and field.name not in exclude
    ]


def get_string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string data columns."""
    return data_columns(df, exclude, StringType)


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric data columns."""
    return data_columns(df, exclude, NumericType)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist in `df`. Unlike Spark's column resolution, this is case-sensitive."""
    existing = set(df.columns)
    return [name for name in names if name in existing]


def resolve_row_id_columns(df: DataFrame, row_ids: Sequence[str] = ()) -> list[str]:
    """Return the columns that identify and order rows: `row_ids` if given, else the lineage columns, if any."""
    return list(row_ids) or (
        get_existing_columns(df, [SOURCE_FILE, ROW_NUMBER])
        if ROW_NUMBER in df.columns
        else []
    )


def transform_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform` to each named column that exists, in a single projection."""
    return df.withColumns(
        {name: transform(column(name)) for name in get_existing_columns(df, names)}
    )


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to match the DDL schema, filling missing columns with nulls."""
    existing = set(df.columns)
    cast_exprs = []
    for field in StructType.fromDDL(ddl):
        source_expr = quoted(field.name) if field.name in existing else "NULL"
        cast_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*cast_exprs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of settings or summary metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
