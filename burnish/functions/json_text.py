"""Strict parsing of JSON with an unknown schema, using Spark's variant functions.

Each document is parsed once, in the JVM. `json_python` inspects one sample document per schema and
is the fallback for the few that Spark rejects or would alter: documents that are invalid, extremely
deep or large, or contain duplicate keys, a lone surrogate, a null array element or an integer that
Spark would reformat. It also rewrites the documents that have keys to remove.
"""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions import json_python
from burnish.functions.text import sql_string, string_array

_OBJECT_SCHEMA = "map<string,variant>"
_HIGH_SURROGATE = r"\\u[dD][89abAB].."
_LOW_SURROGATE = r"\\u[dD][c-fC-F].."
_LONE_SURROGATE = (
    f"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE}"
)
_LOSSY_INTEGER = r":\s*+(?:-?[0-9]{19}|-0(?![.eE]))"
_NULL_IN_ARRAY = r"[\[,]\s*+null"

# Maps each leaf type to a regex matching the start of its variant schema.
_VARIANT_TYPE_PATTERNS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "integer": "BIGINT",
    "number": "DOUBLE|DECIMAL",
    "strings": "ARRAY<STRING>|ARRAY<VOID>",
    "array": "ARRAY",
}


class LeafSpec(NamedTuple):
    """A leaf to extract: its name, every key path that maps to that name, and the accepted value types."""

    name: str
    paths: Collection[Sequence[str]]
    kinds: Collection[str]


def _with_parsed_json(
    df: DataFrame, json_columns: Mapping[str, Column], ddl: str
) -> DataFrame:
    """Add each of `json_columns` parsed as the type `ddl`, or null if it cannot be parsed losslessly.

    Spark ignores trailing content after a document. To detect it, the text is wrapped in an array with a
    sentinel and accepted only if the sentinel is parsed as the second element.
    """
    sentinel = uuid.uuid4().hex

    def parse_with_sentinel(text: Column) -> Column:
        is_lossy = text.contains("\\u") & text.rlike(_LONE_SURROGATE) | text.rlike(
            _LOSSY_INTEGER
        )
        has_null_element = text.contains("null") & text.rlike(_NULL_IN_ARRAY)
        return F.try_parse_json(
            F.when(
                ~(is_lossy | has_null_element),
                F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')),
            )
        )

    def extract_document(col_name: str) -> Column:
        return F.when(
            F.try_variant_get(col_name, "$[1]", "string") == sentinel,
            F.try_variant_get(col_name, "$[0]", ddl),
        )

    wrapped_df = df.withColumns(dict(json_columns)).withColumns(
        {name: parse_with_sentinel(F.col(name)) for name in json_columns}
    )
    return wrapped_df.withColumns(
        {name: extract_document(name) for name in json_columns}
    )


def with_object_flags(df: DataFrame, json_columns: Mapping[str, Column]) -> DataFrame:
    """Add a flag for each of `json_columns`: true if the entire text is a single valid JSON object, otherwise null."""
    fallbacks = {
        name: json_python.is_object(F.when(F.isnull(name), text))
        for name, text in json_columns.items()
    }
    return _with_parsed_json(df, json_columns, _OBJECT_SCHEMA).withColumns(
        {name: F.isnotnull(name) | fallbacks[name] for name in json_columns}
    )


def group_leaves_by_schema(
    df: DataFrame,
    text: Column,
    personal_keys: Collection[str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Group documents by schema, returning each group's `leaves`, row count (`rows`) and any `aggregations`.

    A leaf has a `name`, a key `path` and a `kind`: string, integer (within 64 bits), number, boolean,
    strings (a string array), array or null. It is `shadowed` if a leaf whose path sorts earlier has the same
    name, and `personal` if its path or value contains a key in `personal_keys`. Non-object text has no leaves.
    """
    parsed_df = _with_parsed_json(df, {"_document": text}, "variant").withColumn(
        "_schema", F.schema_of_variant("_document")
    )
    # The schema of a mixed-type array omits its element types, so such documents are grouped by their text.
    is_schema_unknown = F.isnull("_schema") | F.col("_schema").contains("VARIANT")
    group_keys = [F.col("_schema"), F.when(is_schema_unknown, text)]
    agg_exprs = [
        expr.alias(name)
        for name, expr in {"rows": F.count("*"), **aggregations}.items()
    ]
    # This is a sort-based aggregation. Schemas share long prefixes, so a leading hash speeds up the sort.
    schemas_df = parsed_df.groupBy(F.xxhash64(*group_keys), *group_keys).agg(
        F.min(text).alias("example"), *agg_exprs
    )
    return schemas_df.select(
        json_python.leaves(F.col("example"), personal_keys).alias("leaves"),
        "rows",
        *aggregations,
    )


def _leaf_text_sql(leaf: LeafSpec) -> str:
    paths = [
        "$" + "".join(f'["{key}"]' for key in path)
        for path in sorted(leaf.paths)
        if '"' not in "".join(path)
    ]
    values = [f"try_variant_get(_document, {sql_string(path)})" for path in paths]
    if len(values) > 1:
        values = [
            f"if(startswith(schema_of_variant({value}), 'OBJECT'), NULL, {value})"
            for value in values
        ]
    value = f"coalesce({', '.join([*values, 'NULL::variant'])})"
    return f"if(schema_of_variant({value}) RLIKE '^({'|'.join(map(_VARIANT_TYPE_PATTERNS.get, leaf.kinds))})', string({value}), NULL)"


def with_leaf_texts(
    df: DataFrame, text: Column, leaf_specs: Mapping[str, LeafSpec]
) -> DataFrame:
    """Extract each leaf into a string column named by its key in `leaf_specs`; null if missing or of another type."""
    # Spark's JSON paths cannot express a key that contains a double quote.
    has_quoted_key = any(
        '"' in key
        for leaf in leaf_specs.values()
        for path in leaf.paths
        for key in path
    )
    supported_text = (
        F.when(~text.rlike(r'\\("|u0022)'), text) if has_quoted_key else text
    )
    accepted_types = {leaf.name: leaf.kinds for leaf in leaf_specs.values()}
    parsed_df = _with_parsed_json(df, {"_document": supported_text}, "variant")
    with_fallback_df = parsed_df.withColumn(
        "_texts",
        json_python.leaf_texts(F.when(F.isnull("_document"), text), accepted_types),
    )
    leaf_exprs = [
        f"coalesce({_leaf_text_sql(leaf)}, get(_texts, {i})) AS {alias}"
        for i, (alias, leaf) in enumerate(leaf_specs.items())
    ]
    return with_fallback_df.selectExpr("*", *leaf_exprs).drop("_document", "_texts")


def with_keys_removed(
    df: DataFrame, output_col: str, text: Column, names: Collection[str]
) -> DataFrame:
    """Add `output_col` with the named keys removed from the JSON object. See `json_python.without_keys`.

    An object that contains none of the names, and no escape sequence that could hide one, is passed through unchanged.
    """
    normalized_text = F.replace(F.lower(text), F.lit(" "), F.lit("_"))
    may_contain_keys = normalized_text.rlike("|".join(map(re.escape, ["\\", *names])))
    can_skip_rewrite = F.isnotnull(output_col) & ~may_contain_keys
    # With strings masked, every token between brackets and commas is a value unless a colon follows it.
    value_count = F.regexp_count(
        F.regexp_replace(text, '"[^"]*+"', "0"), F.lit(r"[^\s\[\]{},:]++(?=\s*+[\]},])")
    )
    unchanged = F.struct(
        text.alias("text"),
        F.lit(0).alias("removed_count"),
        value_count.alias("value_count"),
    )
    rewritten = json_python.without_keys(F.when(F.isnull(output_col), text), names)
    fast_path_df = _with_parsed_json(df, {output_col: text}, _OBJECT_SCHEMA).withColumn(
        output_col, F.when(can_skip_rewrite, unchanged)
    )
    return fast_path_df.withColumn(output_col, F.coalesce(output_col, rewritten))


def with_records(
    df: DataFrame,
    output_col: str,
    text: Column,
    keys: Sequence[str],
    numeric_keys: Collection[str] = (),
) -> DataFrame:
    """Parse a JSON array of objects into a (header, records) struct in `output_col`.

    The header lists every key found, and each record holds one object's values for `keys`. Strings,
    booleans and integers are returned as strings; other numbers are returned only for `numeric_keys`.
    """

    def extract_value(obj: Column, key: Column) -> Column:
        value_type = F.schema_of_variant(obj[key])
        is_fractional = (value_type == "DOUBLE") | value_type.startswith("DECIMAL")
        is_supported = (
            value_type.isin("STRING", "BOOLEAN", "BIGINT")
            | key.isin(*numeric_keys) & is_fractional
        )
        return F.when(is_supported, obj[key].cast("string"))

    objects = F.col(output_col)
    # Elements that fail the cast become null.
    is_fully_parsed = F.forall(objects, lambda obj: obj.isNotNull()).eqNullSafe(True)
    header = F.sort_array(
        F.array_distinct(F.flatten(F.transform(objects, lambda obj: F.map_keys(obj))))
    )
    rows = F.transform(
        objects,
        lambda obj: F.transform(
            string_array(keys), lambda key: extract_value(obj, key)
        ),
    )
    fallback = json_python.records(F.when(~is_fully_parsed, text), keys, numeric_keys)
    table = F.when(
        is_fully_parsed, F.struct(header, rows).cast(json_python.TABLE_SCHEMA)
    ).otherwise(fallback)
    return _with_parsed_json(
        df, {output_col: text}, f"array<{_OBJECT_SCHEMA}>"
    ).withColumn(output_col, table)
