"""Parsing and type inference for CSV text stored in a column.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. These
expressions treat each file as a value, so each has its own header and can be rejected individually.
Possessive regex quantifiers keep matching linear and avoid JVM stack overflows.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnish.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_integer,
    parse_number,
)
from burnish.functions.text import sql_string, string_array

# CSV field values that are treated as null (exact match).
CSV_NULLS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_DOCUMENT_PATTERN = rf"^(?:{_FIELD_PATTERN}(?:,|\r?\n))*+{_FIELD_PATTERN}\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'

# Bit flags for the types a value can be parsed as. A column gets the narrowest type common to all its values.
_BOOLEAN, _BIGINT, _DOUBLE = 1, 2, 4
_NUMBER = _BIGINT | _DOUBLE


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a well-formed CSV record into an array of fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def read_header(text: Column) -> Column:
    """Return the header fields of RFC 4180 text, or null if it has no records or any malformed quoting."""
    return F.when(
        text.rlike(_DOCUMENT_PATTERN),
        split_fields(F.regexp_substr(text, F.lit(_RECORD_PATTERN))),
    )


def has_record_longer_than(text: Column, max_fields: Column) -> Column:
    """Return whether any record in well-formed CSV text has more than `max_fields` fields."""
    too_many_commas = F.format_string(r"(?md)^(?:[^,\n]*+,){%d}+", max_fields)
    return F.regexp_like(
        F.regexp_replace(text, _QUOTED_FIELD_PATTERN, ""), too_many_commas
    )


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into unparsed records, skipping the header and empty lines."""
    return F.slice(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0), 2, F.octet_length(text)
    )


def null_if_csv_null(field: Column) -> Column:
    """Replace values in CSV_NULLS with null, leaving other values unchanged."""
    return F.when(~F.array_contains(string_array(CSV_NULLS), field), field)


def null_if_csv_null_sql(field: str) -> str:
    """Build the SQL equivalent of `null_if_csv_null`. One SQL string per field keeps planning fast for wide files."""
    is_short = f"octet_length({field}) <= {max(map(len, CSV_NULLS))}"
    return (
        f"if({is_short} AND array_contains(array{CSV_NULLS}, {field}), NULL, {field})"
    )


def inferred_type(field: Column) -> Column:
    """Return an aggregate for the narrowest type that fits every value: empty, boolean, bigint, double or string."""
    value = F.trim(field)
    type_mask = (
        # Fast paths: no number starts with a letter, and short, plain numbers don't need a cast attempt.
        F.when(
            value >= "A",
            F.when(F.lower(value).isin("true", "false"), _BOOLEAN).otherwise(0),
        )
        .when(
            value.rlike(r"^[0-9]{1,18}+(?:\.[0-9]*+)?\z"),
            F.when(value.contains("."), _DOUBLE).otherwise(_NUMBER),
        )
        .when(parse_integer(value).isNotNull(), _NUMBER)
        .when(parse_number(value).isNotNull(), _DOUBLE)
        .when(value.isNotNull(), 0)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask.isNull(), "empty")
        .when(common_mask == _BOOLEAN, "boolean")
        .when(common_mask == _NUMBER, "bigint")
        .when(common_mask == _DOUBLE, "double")
        .otherwise("string")
    )


def infer_type_from_sample(sample: Iterable[str | None]) -> str | None:
    """Infer a type no wider than the full column's `inferred_type`, or return None if the sample is inconclusive."""
    values = [value.strip(" ") for value in sample if value is not None]
    if all(value.lower() in ("true", "false") for value in values):
        return None
    for type_name, pattern in (
        ("bigint", INTEGER_PATTERN),
        ("double", DECIMAL_PATTERN),
    ):
        if all(map(re.compile(pattern.removesuffix(r"\z")).fullmatch, values)):
            return type_name
    return "string"


def are_plain_numbers_sql(casts: Mapping[str, str]) -> str:
    """Build a SQL check that each raw value in `{raw SQL: cast SQL}` is null or numeric per `inferred_type`.

    Spark's cast also accepts infinities, control characters as padding, type suffixes (25f) and hexadecimal (0x1p3).
    Except for overflow, these all contain a character that no plain number has, so one regex per row detects them.
    """
    finite_checks = [
        f"{raw} IS NULL OR (abs(double({cast})) < double('inf')) IS TRUE"
        for raw, cast in casts.items()
    ]
    has_invalid_char = (
        f"concat_ws({', '.join([sql_string(''), *casts])}) RLIKE '[^0-9.eE+ -]'"
    )
    return f"NOT ({has_invalid_char} OR array_contains(array({', '.join(['true', *finite_checks])}), false))"
