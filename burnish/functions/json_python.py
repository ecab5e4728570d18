"""Python UDFs for JSON operations that Spark's built-ins lack: rewriting documents and parsing those beyond their limits.

Parsing is strict, duplicate keys resolve to the last value, numbers keep their original text, and
there is no limit on depth or size.
"""

import json
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from json.encoder import encode_basestring_ascii as quote
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_SCHEMA = "struct<header: array<string>, records: array<array<string>>>"


class _Integer(str):
    """The source text of a JSON number without a fraction or exponent."""


class _Float(str):
    """The source text of a JSON number with a fraction or exponent."""


_JSON_TYPES = {
    str: "string",
    _Integer: "integer",
    _Float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_LITERALS = {True: "true", False: "false", None: "null"}


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse_document(
    text: str, root: type, convert: Callable[[Any], Any], decoder: json.JSONDecoder
) -> Any:
    try:
        document = decoder.decode(text)
    except ValueError:
        return None
    return convert(document) if type(document) is root else None


def _new_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_Integer, parse_float=_Float, parse_constant=_reject_constant
    )


def _parse_deeply_nested(text: str, root: type, convert: Callable[[Any], Any]) -> Any:
    """Parse with the pure-Python scanner, which does not consume the C stack, so only memory limits the depth."""
    decoder = _new_decoder()
    original_limit = sys.getrecursionlimit()
    decoder.scan_once = py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("{") + text.count("[")))
    try:
        return _parse_document(text, root, convert, decoder)
    finally:
        sys.setrecursionlimit(original_limit)


def _map_documents(
    text: Column, root: type, convert: Callable[[Any], Any], result_ddl: str
) -> Column:
    """Apply `convert` to each valid document of type `root`; return null for any other text."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def read_json(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        decoder = _new_decoder()

        def parse(raw: str):
            try:
                return _parse_document(raw, root, convert, decoder)
            except RecursionError:
                return _parse_deeply_nested(raw, root, convert)

        return pa.array(
            [
                parse(raw) if raw else None
                for raw in texts.to_numpy(zero_copy_only=False)
            ],
            arrow_type,
        )

    return read_json(text)


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _serialize(value: Any) -> str:
    value_type = type(value)
    if value_type is dict:
        return (
            "{"
            + ",".join(
                [f"{quote(key)}:{_serialize(member)}" for key, member in value.items()]
            )
            + "}"
        )
    if value_type is list:
        return "[" + ",".join([_serialize(item) for item in value]) + "]"
    return quote(value) if value_type is str else _LITERALS.get(value, value)


def _normalize_key(key: str) -> str:
    return key.strip().lower().replace(" ", "_")


def leaf_name(path: Sequence[str]) -> str:
    """Convert a key path to a trimmed, lowercase column name, replacing dots and spaces with underscores."""
    return _sanitize_surrogates(_normalize_key("_".join(path)).replace(".", "_"))


def _remove_keys(value: Any, names: Collection[str]) -> tuple[int, int]:
    """Recursively remove the named keys in place; return the counts of removed keys and remaining scalars."""
    if type(value) not in (dict, list):
        return 0, 1
    keys_to_remove = (
        [key for key in value if _normalize_key(key) in names]
        if type(value) is dict
        else []
    )
    for key in keys_to_remove:
        del value[key]
    counts = [
        _remove_keys(child, names)
        for child in (value.values() if type(value) is dict else value)
    ]
    return len(keys_to_remove) + sum(removed for removed, _ in counts), sum(
        remaining for _, remaining in counts
    )


def _json_type(value: Any) -> str:
    type_name = _JSON_TYPES[type(value)]
    if type_name == "array" and all(type(item) is str for item in value):
        return "strings"
    return (
        "number"
        if type_name == "integer" and len(value) > 18 and abs(float(value)) >= 2**63
        else type_name
    )


def _collect_leaves(
    obj: dict, parents: list[str], result: list
) -> list[tuple[list[str], Any]]:
    """Append (key path, value) to `result` for every non-object value, sorted by path."""
    for key in sorted(obj):
        parents.append(key)
        if type(obj[key]) is dict:
            _collect_leaves(obj[key], parents, result)
        else:
            result.append((parents.copy(), obj[key]))
        parents.pop()
    return result


def is_object(text: Column) -> Column:
    """Return true if the entire text is a single valid JSON object, otherwise null."""
    return _map_documents(text, dict, lambda _: True, "boolean")


def leaves(text: Column, personal_keys: Collection[str] = ()) -> Column:
    """Return metadata for each leaf of a JSON object. See `json_text.group_leaves_by_schema` for the fields."""
    personal_keys = frozenset(personal_keys)

    def is_personal(path: Sequence[str], value: Any) -> bool:
        return (
            not personal_keys.isdisjoint(map(_normalize_key, path))
            or _remove_keys(value, personal_keys)[0] > 0
        )

    def describe_leaves(document: dict) -> list[tuple]:
        result, seen_names = [], set()
        for path, value in _collect_leaves(document, [], []):
            name = leaf_name(path)
            result.append(
                (
                    name,
                    list(map(_sanitize_surrogates, path)),
                    _json_type(value),
                    name in seen_names,
                    is_personal(path, value),
                )
            )
            seen_names.add(name)
        return result

    leaf_ddl = "struct<name: string, path: array<string>, kind: string, shadowed: boolean, personal: boolean>"
    return _map_documents(text, dict, describe_leaves, f"array<{leaf_ddl}>")


def leaf_texts(text: Column, accepted_types: Mapping[str, Collection[str]]) -> Column:
    """Extract one string per `{leaf name: accepted types}` entry into an array; null if missing or of another type."""
    index_by_name = {name: index for index, name in enumerate(accepted_types)}

    def extract_leaves(document: dict) -> list[str | None]:
        texts = [None] * len(index_by_name)
        for path, value in reversed(_collect_leaves(document, [], [])):
            if (name := leaf_name(path)) in index_by_name:
                to_string = _sanitize_surrogates if type(value) is str else _serialize
                texts[index_by_name[name]] = (
                    to_string(value)
                    if _json_type(value) in accepted_types[name]
                    else None
                )
        return texts

    return _map_documents(text, dict, extract_leaves, "array<string>")


def records(
    text: Column, keys: Sequence[str], numeric_keys: Collection[str] = ()
) -> Column:
    """Parse a JSON array of objects into (header, records). See `json_text.with_records` for details."""

    def format_value(key: str, value: Any) -> str | None:
        if type(value) is str:
            return _sanitize_surrogates(value)
        is_supported = type(value) in (bool, _Integer) or (
            type(value) is _Float and key in numeric_keys
        )
        return _serialize(value) if is_supported else None

    def build_table(objects: list) -> tuple[list, list] | None:
        if any(type(item) is not dict for item in objects):
            return None
        header = sorted(map(_sanitize_surrogates, set().union(*objects)))
        return header, [
            [format_value(key, item.get(key)) for key in keys] for item in objects
        ]

    return _map_documents(text, list, build_table, TABLE_SCHEMA)


def without_keys(text: Column, names: Collection[str]) -> Column:
    """Remove the named keys from a JSON object at any depth, returning (text, removed_count, value_count).

    Keys are trimmed and lowercased, with spaces replaced by underscores, before comparison.
    """
    names = frozenset(names)

    def redact(document: dict) -> tuple[str, int, int]:
        counts = _remove_keys(document, names)
        return _serialize(document), *counts

    return _map_documents(
        text, dict, redact, "struct<text: string, removed_count: int, value_count: int>"
    )
