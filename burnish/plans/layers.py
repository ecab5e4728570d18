"""Build the bronze, silver and gold layers, each from the persisted output of the previous layer."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burnish.functions.hashing import fingerprint
from burnish.operators.columns import standardize_column_names
from burnish.operators.missing import null_non_finite
from burnish.operators.statistics import count_missing
from burnish.operators.text import normalize_email, trim_text
from burnish.plans import recipes
from burnish.plans.run import Run
from burnish.schema import conform_to_schema, get_string_columns
from burnish.session import compilable_plans, run_concurrently
from burnish.settings import MEDALLION_LAYERS, Settings, level_name
from burnish.sources.files import read_table
from burnish.storage import (
    COMPLETION_MARKER,
    Scratch,
    WriteResult,
    join_path,
    get_file_fingerprint,
    read_metadata,
    require_input_not_overwritten,
    save,
    write_metadata,
)

logger = logging.getLogger(__name__)

# A recipe transforms the run's table into a layer and may return side tables keyed by name.
Recipe = Callable[[Run], Mapping[str, DataFrame] | None]


@dataclass(frozen=True)
class Preset:
    """A set of recipes, one per medallion layer.

    With `lineage`, input that has no row ids is read with its file positions.
    `side_inputs` maps a layer name to the additional table its recipe reads, if any.
    """

    name: str
    bronze: Recipe
    silver: Recipe
    gold: Recipe
    lineage: bool = False
    side_inputs: Mapping[str, DataFrame | None] = field(default_factory=dict)


def _build_core_bronze(run: Run) -> None:
    run.apply(standardize_column_names)
    run.apply(trim_text, get_string_columns(run.table, run.settings.row_ids))
    run.apply(null_non_finite)


def _build_core_silver(run: Run) -> None:
    missing_counts = count_missing(run.table, run.data_columns())
    recipes.drop_unusable_columns(run, missing_counts)
    recipes.deduplicate(run)
    run.apply(normalize_email)
    recipes.remove_pii_and_cast(run)
    recipes.clip_and_impute(run, missing_counts)


# The default job split into three layers. Text is trimmed first, so rows differing only in padding are deduplicated.
CORE_PRESET = Preset("core", _build_core_bronze, _build_core_silver, recipes.enrich)


@dataclass(frozen=True)
class Layer:
    """A fully written layer, and whether it was reused from an earlier run."""

    path: str
    table: DataFrame
    rows: int
    reused: bool


def levels_up_to(level: str) -> tuple[str, ...]:
    """Return the layer names up to and including `level`, in build order."""
    return MEDALLION_LAYERS[: MEDALLION_LAYERS.index(level_name(level)) + 1]


def _fingerprint_table(df: DataFrame | None) -> str | None:
    """Return a content hash of the rows that is independent of their source and order."""
    if df is None:
        return None
    return str(
        df.agg(F.sum(fingerprint(df.schema)["high"].cast("decimal(20)"))).first()[0]
    )


def build_layers(
    spark: SparkSession,
    input_path: str,
    level: str | None = None,
    root: str | None = None,
    settings: Settings = Settings(),
    preset: Preset = CORE_PRESET,
    resume: bool = False,
) -> dict[str, Layer]:
    """Build <root>/<layer> for every layer up to `level`, with side tables in <root>/<layer>_<name>.

    `level` defaults to `settings.default_level`. A layer's completion marker is written only after all of
    its tables. With `resume`, a layer is reused if it has a marker and was built from the same input, side
    inputs, preset and settings, and from the current build of its upstream layer. Otherwise it is
    overwritten.
    """
    layer_names = levels_up_to(settings.default_level if level is None else level)
    paths = {name: join_path(root or settings.layers_dir, name) for name in layer_names}
    for path in paths.values():
        require_input_not_overwritten(spark, input_path, path)
    provenance = {
        "input": get_file_fingerprint(spark, input_path),
        "preset": preset.name,
        "settings": repr(settings),
    }
    settings, layers, upstream_df = settings.with_run_time(), {}, None
    needs_row_order = (
        preset.lineage or settings.duplicate_keys is not None
    ) and not settings.row_ids

    for name, path in paths.items():
        provenance = [provenance, _fingerprint_table(preset.side_inputs.get(name))]
        marker_path = join_path(path, COMPLETION_MARKER)
        marker = read_metadata(spark, marker_path)
        reused = resume and marker is not None and marker["built_from"] == provenance
        if reused:
            layer_df = spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
                path
            )
        else:
            if marker is not None:
                write_metadata(spark, marker_path, None)
            source_df = (
                read_table(spark, input_path, settings, needs_row_order)
                if upstream_df is None
                else upstream_df
            )
            write_result = _build_layer(
                source_df, getattr(preset, name), path, settings
            )
            layer_df = write_result.table
            marker = {
                "id": uuid.uuid4().hex,
                "built_from": provenance,
                "rows": write_result.rows,
            }
            write_metadata(
                spark, marker_path, {**marker, "schema": layer_df.schema.jsonValue()}
            )
        logger.info(
            "%s %s with %d rows at %s",
            "reused" if reused else "built",
            name,
            marker["rows"],
            path,
        )
        layers[name] = Layer(path, layer_df, marker["rows"], reused)
        provenance, upstream_df = marker["id"], layer_df
    return layers


def describe_layers(layers: Mapping[str, Layer]) -> DataFrame:
    """Return each layer's reuse flag and control totals: row count, distinct customers and total revenue."""
    totals = [
        conform_to_schema(layer.table, "customer_id string, revenue double").agg(
            F.lit(name).alias("level_name"),
            F.lit(layer.reused).alias("reused"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("revenue").alias("revenue_total"),
        )
        for name, layer in layers.items()
    ]
    return reduce(DataFrame.union, totals)


def _build_layer(
    source_df: DataFrame, recipe: Recipe, path: str, settings: Settings
) -> WriteResult:
    with compilable_plans(source_df.sparkSession), Scratch(
        source_df.sparkSession
    ) as scratch:
        run = Run(source_df, settings, scratch)
        side_tables = recipe(run) or {}
        side_writes = [
            partial(save, df, f"{path}_{name}") for name, df in side_tables.items()
        ]
        return run_concurrently(
            source_df.sparkSession, partial(save, run.table, path), *side_writes
        )[0]
