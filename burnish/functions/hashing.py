"""Row hashing and deterministic surrogate keys."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from burnish.functions.numbers import finite
from burnish.schema import FLOATING_TYPES, column, quoted

# Control characters that have a short JSON escape sequence.
_SHORT_ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r"}


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can group, sort and hash values of this type."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Compute a fast, null-safe 128-bit row hash over `fields`.

    Counting duplicates by fingerprint shuffles 16 bytes per row instead of the full row.
    """
    hash_inputs = []
    for field in fields:
        name = quoted(field.name)
        # xxhash64 skips nulls, so (a, null) and (null, a) would collide without the null indicator.
        hash_inputs += [
            name if is_comparable(field.dataType) else f"to_json({name})",
            f"{name} IS NULL",
        ]
    high, low = (f"xxhash64({', '.join([seed, *hash_inputs])})" for seed in ("1", "2"))
    return F.expr(f"struct({high} AS high, {low} AS low)")


def _json_value(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return finite(value).cast("string")
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return value.cast("string")
    if isinstance(field.dataType, StringType):
        return F.expr(
            rf"""'"' || replace(replace({quoted(field.name)}, r'\', r'\\'), '"', r'\"') || '"'"""
        )
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "timeZone": "UTC",
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
    }
    return F.regexp_extract(F.to_json(F.array(value), options), r"(?s)^\[(.*)\]\z", 1)


def to_sorted_json(fields: Iterable[StructField]) -> Column:
    """Serialize the row as JSON with sorted keys and explicit nulls. Only quotes and backslashes are escaped."""
    entries = [
        F.concat(
            F.lit(json.dumps(field.name) + ": "),
            F.ifnull(_json_value(field), F.lit("null")),
        )
        for field in sorted(fields, key=lambda field: field.name)
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *entries), F.lit("}"))


def to_ascii_json(text: Column) -> Column:
    """JSON-escape every character that is not printable ASCII. Pass a projected column."""

    def escape(token: Column) -> Column:
        short_escapes = [
            F.when(token == character, escaped)
            for character, escaped in _SHORT_ESCAPES.items()
        ]
        unicode_escapes = F.regexp_replace(
            F.lower(F.hex(F.encode(token, "UTF-16BE"))), "....", r"\\u$0"
        )
        return F.coalesce(
            F.when((token >= " ") & (token < "\x7f"), token),
            *short_escapes,
            unicode_escapes,
        )

    tokens = F.regexp_extract_all(text, F.lit("[ -~]++|[^ -~]"), 0)
    return F.when(text.rlike(r"^[ -~]*\z"), text).otherwise(
        F.array_join(F.transform(tokens, escape), "")
    )


def surrogate_key(natural_key: Column) -> Column:
    """Hash the natural key into a deterministic surrogate key, so loads need no lookup or sequence."""
    return F.sha2(natural_key, 256)
