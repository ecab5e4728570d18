"""Map source-specific category labels to canonical labels.

A label table has the columns entry_no, field_name, source_label and canonical_label. Joins against
it use no hint: Spark broadcasts it when its measured size allows and shuffles it otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.text import NULL_TOKENS, fold
from burnish.schema import (
    column,
    get_existing_columns,
    create_small_dataframe,
    get_string_columns,
)


def build_label_table(
    spark: SparkSession, label_maps: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    """Build a label table from `{column: {source label: canonical label}}`."""
    entries = [
        (name, str(source), label)
        for name, labels in label_maps.items()
        for source, label in labels.items()
    ]
    return create_small_dataframe(
        spark,
        [(entry_no, *entry) for entry_no, entry in enumerate(entries)],
        "entry_no bigint, field_name string, source_label string, canonical_label string",
    )


def _get_latest_mappings(labels: DataFrame) -> DataFrame:
    """Deduplicate mappings by field and normalized label, keeping the latest entry."""
    grouped = labels.withColumn("label_text", fold(F.col("source_label"))).groupBy(
        "field_name", "label_text"
    )
    latest_df = grouped.agg(F.max_by("canonical_label", "entry_no").alias("_canonical"))
    return latest_df.select(
        F.struct("field_name", "label_text").alias("_entry"), "_canonical"
    )


def _label_join_key(name: str) -> Column:
    return F.struct(
        F.lit(name).alias("field_name"),
        fold(column(name).cast("string")).alias("label_text"),
    )


def standardize_labels(
    df: DataFrame, labels: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace labels with their canonical values, ignoring case and surrounding whitespace.

    Unmapped labels are unchanged. `columns` defaults to every string column listed in the label table.
    """
    if columns is None:
        field_names_df = labels.where(
            F.col("field_name").isin(get_string_columns(df))
        ).agg(F.collect_set("field_name"))
        columns = sorted(field_names_df.first()[0])
    mappings_df = _get_latest_mappings(labels)
    for name in get_existing_columns(df, columns):
        joined_df = df.withColumn("_entry", _label_join_key(name)).join(
            mappings_df, "_entry", "left"
        )
        df = joined_df.withColumn(
            name, F.coalesce("_canonical", column(name).cast("string"))
        ).drop(*mappings_df.columns)
    return df


def find_unmapped_labels(
    df: DataFrame, labels: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return normalized labels with no mapping, as field_name, label_text, row_count and any `aggregates`."""
    # Aggregate before joining so that a frequent label contributes only one row to the join.
    label_counts_df = (
        df.withColumn("_entry", F.explode(F.array(*map(_label_join_key, columns))))
        .where(~F.col("_entry.label_text").isin(*NULL_TOKENS))
        .groupBy("_entry")
        .agg(
            F.count("*").alias("row_count"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        )
    )
    mappings_df = _get_latest_mappings(labels).where(F.col("_canonical").isNotNull())
    return label_counts_df.join(mappings_df, "_entry", "left_anti").select(
        "_entry.*", "row_count", *aggregates
    )
