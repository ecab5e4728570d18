"""Detect, catalog and flatten nested columns, and remove PII from them."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from burnish.functions.headers import unique_names
from burnish.functions.json_python import leaf_name
from burnish.functions.json_text import (
    LeafSpec,
    group_leaves_by_schema,
    with_keys_removed,
    with_leaf_texts,
    with_object_flags,
)
from burnish.functions.text import SPACE_CLASS, trim
from burnish.schema import (
    column,
    data_columns,
    get_existing_columns,
    quoted,
    get_string_columns,
)
from burnish.settings import PII_NAMES

# Maps each column type to the leaf kinds it accepts and a SQL template that casts the leaf's text.
# An undeclared leaf is inferred as the first type that accepts all of its values; "text" is the fallback.
_LEAF_TYPES = {
    "string": (("string",), "{}"),
    "boolean": (("boolean",), "boolean({})"),
    "bigint": (("integer",), "try_cast({} AS bigint)"),
    "double": (
        ("integer", "number"),
        "nullif(nullif(double({}), double('inf')), double('-inf'))",
    ),
    "array<string>": (("strings",), "from_json({}, 'array<string>')"),
    "text": (("string", "boolean", "integer", "number", "strings", "array"), "{}"),
}


@dataclass(frozen=True)
class Leaf:
    """A JSON leaf field: its name, its type, whether it contains PII, and the key paths that map to it."""

    name: str
    type: str
    personal: bool = False
    paths: Collection[Sequence[str]] = ()


def _looks_like_json_object(name: str) -> Column:
    return column(name).rlike(f"^[{SPACE_CLASS}]*+[{{]")


def detect_json_columns(df: DataFrame) -> list[str]:
    """Return the string columns in which any value starts with an opening brace, ignoring leading whitespace."""
    names = get_string_columns(df)
    json_flags = (
        df.agg(*[F.bool_or(_looks_like_json_object(name)) for name in names]).first()
        if names
        else ()
    )
    return [name for name, is_json in zip(names, json_flags) if is_json]


def profile_json_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values, candidate JSON objects and valid JSON objects in each string column."""
    candidates = {
        f"_object_{i}": F.when(_looks_like_json_object(name), trim(column(name)))
        for i, name in enumerate(columns)
    }
    stats_exprs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(column(name)).alias("filled_count"),
            F.count_if(_looks_like_json_object(name)).alias("brace_count"),
            F.count_if(flag).alias("object_count"),
        )
        for name, flag in zip(columns, candidates)
    ]
    report_df = (
        with_object_flags(df, candidates)
        .agg(F.array(*stats_exprs).alias("figures"))
        .select(F.inline("figures"))
    )
    return report_df.withColumn("is_json", F.col("brace_count") > 0)


def _json_text(df: DataFrame, name: str) -> Column:
    value = column(name)
    if not isinstance(df.schema[name].dataType, StringType):
        return F.to_json(value)
    # Trimming scans the whole string, so skip it for objects with no surrounding whitespace.
    return F.when(value.startswith("{") & value.endswith("}"), value).otherwise(
        trim(value)
    )


def build_leaf_catalog(df: DataFrame, name: str, row_id: str) -> DataFrame:
    """List the columns that flattening would add, with their frequency and first row ID per JSON type."""

    def with_json_type(leaf: Column) -> Column:
        kind = leaf["kind"]
        json_type = (
            F.when(kind == "integer", "number")
            .when(kind == "strings", "array")
            .otherwise(kind)
        )
        return F.struct(leaf["name"].alias("name"), json_type.alias("json_type"))

    leaves = F.array_distinct(F.transform("leaves", with_json_type))
    leaf_name_column = F.concat(F.lit(f"{name}_"), "name").alias("leaf_name")
    return (
        group_leaves_by_schema(df, _json_text(df, name), row_id=F.min(column(row_id)))
        .select("rows", "row_id", F.inline(leaves))
        .groupBy(leaf_name_column, "json_type")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") / df.count()).alias("row_share"),
            F.min("row_id").alias(f"first_{row_id}"),
        )
    )


def discover_leaves(
    df: DataFrame,
    name: str,
    min_non_null: int = 0,
    personal_keys: Collection[str] = (),
    names: Collection[str] | None = None,
) -> list[Leaf]:
    """Return a JSON column's leaves that are non-null in at least `min_non_null` rows, limited to `names` if given."""
    kind = F.nullif("kind", F.lit("null"))
    leaf_rows = (
        group_leaves_by_schema(df, _json_text(df, name), personal_keys)
        .select("rows", F.inline(F.filter("leaves", lambda leaf: ~leaf["shadowed"])))
        .where(F.lit(True) if names is None else F.col("name").isin(*names))
        .groupBy("name")
        .agg(
            F.collect_set(kind),
            F.bool_or("personal"),
            F.collect_set("path"),
            F.sum(F.nvl2(kind, F.col("rows"), F.lit(0))).alias("filled"),
        )
        .where(F.col("filled") >= min_non_null)
        .collect()
    )
    return [
        Leaf(
            leaf,
            next(
                t
                for t, (accepted_kinds, _) in _LEAF_TYPES.items()
                if set(kinds) <= set(accepted_kinds)
            ),
            is_pii,
            paths,
        )
        for leaf, kinds, is_pii, paths, _ in sorted(leaf_rows)
    ]


def resolve_leaf_column_names(
    df: DataFrame, name: str, leaves: Sequence[str]
) -> list[str]:
    """Return output column names for the leaves of column `name`, suffixed as needed to avoid collisions."""
    return unique_names([*df.columns, *(f"{name}_{leaf}" for leaf in leaves)])[
        len(df.columns) :
    ]


def add_leaves(df: DataFrame, name: str, leaves: Sequence[Leaf]) -> DataFrame:
    """Add a column for each discovered leaf. Values are null where the leaf is absent or has a different type."""
    if not leaves:
        return df
    leaf_specs = {
        f"_leaf{i}": LeafSpec(leaf.name, leaf.paths, _LEAF_TYPES[leaf.type][0])
        for i, leaf in enumerate(leaves)
    }
    cast_exprs = [
        _LEAF_TYPES[leaf.type][1].format(text_column)
        for leaf, text_column in zip(leaves, leaf_specs)
    ]
    output_names = resolve_leaf_column_names(df, name, [leaf.name for leaf in leaves])
    select_exprs = [
        f"{cast_expr} AS {quoted(output_name)}"
        for cast_expr, output_name in zip(cast_exprs, output_names)
    ]
    return (
        with_leaf_texts(df, _json_text(df, name), leaf_specs)
        .selectExpr("*", *select_exprs)
        .drop(*leaf_specs)
    )


def flatten_json(
    df: DataFrame,
    name: str,
    declared_types: Mapping[str, str] | None = None,
    only_declared: bool = False,
) -> DataFrame:
    """Add a <name>_<key path> column for every leaf found in any row, keeping the source column and all rows.

    `declared_types` maps key paths to string, boolean, bigint, double or array<string>. Declared
    leaves get a column even if no row contains them. The types of other leaves are inferred.
    """
    declared_types = declared_types or {}
    leaves = {
        leaf.name: leaf
        for leaf in discover_leaves(
            df, name, names=declared_types if only_declared else None
        )
    }
    for path, declared_type in declared_types.items():
        leaves[path] = (
            replace(leaves[path], type=declared_type)
            if path in leaves
            else Leaf(path, declared_type)
        )
    return add_leaves(df, name, list(leaves.values()))


def _iter_struct_leaves(
    struct: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _iter_struct_leaves(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Add a <name>_<field path> column for every leaf of a struct column. Arrays are not exploded."""
    paths = [path for path, _ in _iter_struct_leaves(df.schema[name].dataType)]
    leaf_exprs = [F.expr(".".join(map(quoted, (name, *path)))) for path in paths]
    return df.withColumns(
        dict(
            zip(
                resolve_leaf_column_names(
                    df, name, [leaf_name(path) for path in paths]
                ),
                leaf_exprs,
            )
        )
    )


def find_pii_struct_columns(
    df: DataFrame, name: str, personal_keys: Collection[str] = PII_NAMES
) -> list[str]:
    """Return the `flatten_struct` output columns that have a PII field in their path or nested within them."""

    def may_contain_pii(path: tuple[str, ...], data_type: DataType) -> bool:
        if isinstance(data_type, ArrayType):
            return may_contain_pii(path, data_type.elementType)
        if isinstance(data_type, StructType):
            return any(
                may_contain_pii(*leaf) for leaf in _iter_struct_leaves(data_type, path)
            )
        # Map and variant keys are not part of the schema, so PII cannot be ruled out.
        has_dynamic_keys = isinstance(data_type, (MapType, VariantType))
        return has_dynamic_keys or any(
            leaf_name([key]) in personal_keys for key in path
        )

    leaves = list(_iter_struct_leaves(df.schema[name].dataType))
    output_names = resolve_leaf_column_names(
        df, name, [leaf_name(path) for path, _ in leaves]
    )
    return [
        output_name
        for output_name, leaf in zip(output_names, leaves)
        if may_contain_pii(*leaf)
    ]


def detect_nested_columns(df: DataFrame) -> list[str]:
    """Return all columns that can be flattened: structs, maps, variants and strings that look like JSON."""
    return data_columns(
        df, of_type=(StructType, MapType, VariantType)
    ) + detect_json_columns(df)


def flatten_nested(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flatten the given columns, or all nested columns by default."""
    for name in (
        detect_nested_columns(df)
        if columns is None
        else get_existing_columns(df, columns)
    ):
        is_struct = isinstance(df.schema[name].dataType, StructType)
        df = flatten_struct(df, name) if is_struct else flatten_json(df, name)
    return df


def remove_nested_pii(
    df: DataFrame, name: str, extra_pii_keys: Collection[str] = ()
) -> DataFrame:
    """Recursively remove PII fields from a JSON string column, adding removed_count and value_count.

    Values that are not JSON objects cannot be inspected, so they are set to null rather than passed through.
    """
    scrubbed_df = with_keys_removed(
        df, "_scrubbed", trim(column(name)), [*PII_NAMES, *extra_pii_keys]
    )
    fields = {
        name: "text",
        "removed_count": "removed_count",
        "value_count": "value_count",
    }
    return scrubbed_df.withColumns(
        {output_name: F.col("_scrubbed")[f] for output_name, f in fields.items()}
    ).drop("_scrubbed")
