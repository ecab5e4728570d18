"""Casting to declared types. Invalid values become null and no rows are dropped."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType

from burnish.functions.dates import (
    DATE_FORMATS,
    to_utc_time,
    formats_overlap,
    to_local_time,
    parse_timestamp_with_format,
)
from burnish.functions.numbers import parse_integer, parse_number
from burnish.functions.text import null_if_token, parse_boolean, trim
from burnish.operators.groups import add_group_aggregates
from burnish.schema import column, get_existing_columns, finite_or_null
from burnish.settings import COLUMN_TYPES, INTEGER_TYPES, normalize_type_name

logger = logging.getLogger(__name__)

MIXED_FORMATS = "mixed"


def cast_column(
    df: DataFrame,
    name: str,
    target_type: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> Column:
    """Return an expression that casts a column row by row.

    `target_type` is a Spark type name; "timestamp" gives a UTC TIMESTAMP_NTZ.
    """
    source_type = df.schema[name].dataType
    target_type = normalize_type_name(target_type)
    value = finite_or_null(df, name)
    is_string = isinstance(source_type, StringType)
    if target_type == "timestamp":
        return to_utc_time(value, source_type, date_formats)
    if target_type == "boolean" and not isinstance(source_type, BooleanType):
        return parse_boolean(value.cast("string"))
    if target_type == "double" and is_string:
        return parse_number(trim(value))
    if target_type in INTEGER_TYPES and not isinstance(source_type, IntegralType):
        number = parse_number(trim(value)) if is_string else value
        integer_value = F.when(
            number.try_cast("double") % 1 == 0, number.try_cast("bigint")
        )
        value = (
            F.coalesce(parse_integer(trim(value)), integer_value)
            if is_string
            else integer_value
        )
    return value.try_cast(target_type)


def _may_hold_fractions(df: DataFrame, name: str, target_type: str) -> bool:
    return normalize_type_name(target_type) in INTEGER_TYPES and not isinstance(
        df.schema[name].dataType, IntegralType
    )


def _has_ambiguous_dates(
    df: DataFrame, name: str, target_type: str, date_formats: Sequence[str]
) -> bool:
    is_string = isinstance(df.schema[name].dataType, StringType)
    return (
        normalize_type_name(target_type) == "timestamp"
        and is_string
        and formats_overlap(date_formats)
    )


def cast_values(
    df: DataFrame, types: Mapping[str, str], date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Cast columns without column-level statistics, as required for streaming.

    Later rows may contain fractional values, so a non-integral column declared as integer is cast to double.
    """
    casts = {}
    for name in get_existing_columns(df, types):
        target_type = (
            "double" if _may_hold_fractions(df, name, types[name]) else types[name]
        )
        casts[name] = cast_column(df, name, target_type, date_formats)
    return df.withColumns(casts)


def _matches_date_format(text: Column, date_format: str) -> Column:
    """Check whether a value matches the date format; nulls match every format."""
    return text.isNull() | parse_timestamp_with_format(text, date_format).isNotNull()


def _first_matching_format(
    match_flags: Sequence[Column], formats: Sequence[str]
) -> Column:
    return F.coalesce(
        *[F.when(flag, name) for flag, name in zip(match_flags, formats)],
        F.lit(MIXED_FORMATS),
    )


def get_row_wise_types(
    df: DataFrame, types: Mapping[str, str], date_formats: Sequence[str]
) -> dict[str, str]:
    """Return the declared types that can be applied row by row, without scanning the column first."""

    def needs_column_scan(name: str) -> bool:
        return _may_hold_fractions(df, name, types[name]) or _has_ambiguous_dates(
            df, name, types[name], date_formats
        )

    return {
        name: types[name]
        for name in get_existing_columns(df, types)
        if not needs_column_scan(name)
    }


def _build_cast_check(
    df: DataFrame, name: str, target_type: str, date_formats: Sequence[str]
) -> Column:
    """Build an aggregate that counts fractional or overflowing values, or finds the format matching all dates."""
    if target_type in INTEGER_TYPES:
        number = cast_column(df, name, "double")
        return F.count_if((number % 1 != 0) | (F.abs(number) > 2.0**63))
    text = trim(null_if_token(column(name)))
    return _first_matching_format(
        [
            F.bool_and(_matches_date_format(text, date_format))
            for date_format in date_formats
        ],
        date_formats,
    )


def cast_types(
    df: DataFrame,
    types: Mapping[str, str] = COLUMN_TYPES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Cast columns to their declared types.

    An integer column with fractional values is widened to double, with a warning, rather than
    truncated. If date formats are ambiguous, the first that matches the whole column is preferred.
    Both checks share a single table scan, which is skipped when neither is needed.
    """
    types = {
        name: normalize_type_name(types[name])
        for name in get_existing_columns(df, types)
    }
    row_wise_types = get_row_wise_types(df, types, date_formats)
    checks = {
        name: _build_cast_check(df, name, types[name], date_formats)
        for name in types
        if name not in row_wise_types
    }
    results = dict(zip(checks, df.agg(*checks.values()).first())) if checks else {}
    casts = {}
    for name, target_type in types.items():
        result = results.get(name)
        if target_type in INTEGER_TYPES and result:
            logger.warning(
                "%s is declared as integer but %d values are not; it is cast to double",
                name,
                result,
            )
            target_type = "double"
        casts[name] = cast_column(
            df, name, target_type, sorted(date_formats, key=lambda fmt: fmt != result)
        )
    return df.withColumns(casts)


def add_group_date_format(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    row_id: str,
    output_col: str,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Add `output_col` with the first format that matches every date in the row's group, or "mixed" if none does."""
    text_df = df.withColumn("_date_text", trim(null_if_token(column(name))))
    checks = {
        f"_fits_{i}": (F.bool_and, _matches_date_format(F.col("_date_text"), fmt))
        for i, fmt in enumerate(formats)
    }
    checked_df = add_group_aggregates(text_df, keys, row_id, **checks)
    return checked_df.withColumn(
        output_col, _first_matching_format([F.col(check) for check in checks], formats)
    ).drop("_date_text", *checks)


def cast_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    types: Mapping[str, str],
    date_formats: Sequence[str],
) -> DataFrame:
    """Cast like `cast_values`, resolving ambiguous dates with the first format that matches the whole group."""
    for name in get_existing_columns(df, types):
        if _has_ambiguous_dates(df, name, types[name], date_formats):
            candidates = [
                F.when(
                    F.col("_format") == fmt, cast_column(df, name, "timestamp", [fmt])
                )
                for fmt in date_formats
            ]
            timestamp = F.coalesce(
                *candidates, cast_column(df, name, "timestamp", date_formats)
            )
            df = add_group_date_format(
                df, name, keys, row_id, "_format", date_formats
            ).withColumn(name, timestamp)
    return cast_values(df.drop("_format"), types, date_formats)


def normalize_time_zones(
    df: DataFrame,
    columns: Sequence[str],
    zone: str = "UTC",
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Cast columns to UTC timestamps. For a non-UTC `zone`, also add the local time as <name>_local."""
    columns = get_existing_columns(df, columns)
    utc_df = df.withColumns(
        {name: cast_column(df, name, "timestamp", date_formats) for name in columns}
    )
    if zone.upper() == "UTC":
        return utc_df
    return utc_df.withColumns(
        {f"{name}_local": to_local_time(column(name), zone) for name in columns}
    )
