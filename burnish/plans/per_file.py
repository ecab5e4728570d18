"""Apply the default job to each CSV file independently, in one Spark job rather than one per file.

Statistics are computed per file with partial aggregation, staged and joined back to the rows. The same plan
handles millions of small files or heavy skew towards one file, and no task holds all of a file's rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.numbers import finite
from burnish.operators.casting import cast_within_groups
from burnish.operators.columns import remove_pii_columns
from burnish.operators.duplicates import drop_duplicate_rows
from burnish.operators.enrichment import add_age_bucket, add_tenure, meets_threshold
from burnish.operators.groups import number_rows
from burnish.operators.outliers import clamp
from burnish.operators.text import normalize_country, normalize_email, trim_text
from burnish.schema import column, get_numeric_columns, get_string_columns
from burnish.session import run_concurrently
from burnish.settings import Settings
from burnish.sources import deliveries
from burnish.sources.keyed_table import KeyedTable
from burnish.storage import Scratch, join_path, save

_FILE_COLUMN_KEYS = ["file_id", "name"]


def _null_sparse_columns(
    df: DataFrame, columns: Sequence[str], threshold: float, scratch: Scratch
) -> DataFrame:
    """Null out each file's sparse columns and list them in _dropped, since all files must share one schema."""
    null_ratios = {
        name: F.avg(column(name).isNull().cast("double")) for name in columns
    }
    sparse_names = [
        F.when((ratio > threshold) | (ratio == 1), name)
        for name, ratio in null_ratios.items()
    ]
    dropped_df = scratch.stage(
        df.groupBy("file_id").agg(
            F.array_compact(F.array(*sparse_names)).alias("_dropped")
        )
    ).table
    masked_columns = {
        name: F.when(~F.array_contains("_dropped", name), column(name))
        for name in columns
    }
    return df.join(dropped_df, "file_id").withColumns(masked_columns)


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot `columns` into (file_id, row_no, name, value) rows."""
    values = F.create_map(
        *[
            expr
            for name in columns
            for expr in (F.lit(name), column(name).cast(value_type))
        ]
    )
    return df.select(
        *deliveries.ROW_ID_COLUMNS,
        F.explode(values.cast(f"map<string,{value_type}>")).alias("name", "value"),
    )


def _collect_stats_map(stats_df: DataFrame, output_column: str) -> DataFrame:
    """Return one row per file with a map from column name to that column's statistics."""
    return stats_df.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "figure"))).alias(
            output_column
        )
    )


def _compute_text_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = (
        _unpivot_columns(df, columns, "string")
        .dropna()
        .groupBy(*_FILE_COLUMN_KEYS, "value")
        .count()
    )
    return _collect_stats_map(
        counts_df.groupBy(_FILE_COLUMN_KEYS).agg(
            F.expr("min_by(value, (-count, value)) AS figure")
        ),
        "_texts",
    )


def _compute_numeric_stats(
    df: DataFrame, columns: Sequence[str], settings: Settings, scratch: Scratch
) -> DataFrame:
    """Compute clipping bounds, the median after clipping and the percentile after imputation, ranking the values once."""
    unpivoted_df = _unpivot_columns(df, columns, "double")
    value = F.col("value")
    max_deviation = (
        F.nullif(F.stddev_samp(value), F.lit(0.0)) * settings.outlier_deviations
    )
    bounds = [
        finite(F.avg(value) + sign * max_deviation).alias(name)
        for name, sign in (("lower", -1), ("upper", 1))
    ]
    moments_df = unpivoted_df.groupBy(_FILE_COLUMN_KEYS).agg(
        F.count("*").alias("rows"), F.count(value).alias("known"), *bounds
    )
    staged_df, ranked_df = run_concurrently(
        df.sparkSession,
        lambda: scratch.stage(moments_df).table,
        lambda: number_rows(
            unpivoted_df.dropna(), "rank", ["value", "row_no"], _FILE_COLUMN_KEYS
        ),
    )

    def get_clipped_value(condition: Column) -> Column:
        return F.max(F.when(condition, clamp(value, F.col("lower"), F.col("upper"))))

    # Imputed medians sort into the middle, which shifts the indexes of the upper half by the null count.
    index = F.col("rank") - 1
    non_null_count = F.col("known")
    imputed_index = F.when(index < F.floor(non_null_count / 2), index).otherwise(
        index + F.col("rows") - non_null_count
    )
    median = (
        get_clipped_value(index == F.floor((non_null_count - 1) / 2)) / 2
        + get_clipped_value(index == F.floor(non_null_count / 2)) / 2
    )
    position = (F.col("rows") - 1) * Decimal(str(settings.high_value_percentile))
    lower_value, upper_value = (
        F.coalesce(get_clipped_value(imputed_index == round_fn(position)), median)
        for round_fn in (F.floor, F.ceil)
    )
    threshold = lower_value + (upper_value - lower_value) * (position % 1).cast(
        "double"
    )
    stats = F.struct(
        "lower", "upper", median.alias("median"), threshold.alias("threshold")
    ).alias("figure")
    return _collect_stats_map(
        ranked_df.join(staged_df, _FILE_COLUMN_KEYS)
        .groupBy(staged_df.columns)
        .agg(stats),
        "_numbers",
    )


def _clip_and_impute(df: DataFrame, settings: Settings, scratch: Scratch) -> DataFrame:
    """Clip outliers and impute nulls per file, keeping the numeric column statistics in _numbers."""
    id_columns = [*deliveries.ROW_ID_COLUMNS, *settings.identifiers]
    numeric_columns = get_numeric_columns(df, id_columns)
    string_columns = get_string_columns(df, id_columns)
    numeric_stats_df, text_modes_df = run_concurrently(
        df.sparkSession,
        lambda: scratch.stage(
            _compute_numeric_stats(df, numeric_columns, settings, scratch)
        ).table,
        lambda: scratch.stage(_compute_text_modes(df, string_columns)).table,
    )
    repair_exprs = {
        name: F.coalesce(column(name), F.col("_texts")[name]) for name in string_columns
    }
    for name in numeric_columns:
        stats = F.col("_numbers")[name]
        repair_exprs[name] = F.coalesce(
            clamp(column(name), stats["lower"], stats["upper"]), stats["median"]
        )
    joined_df = df.join(numeric_stats_df, "file_id", "left").join(
        text_modes_df, "file_id", "left"
    )
    return joined_df.withColumns(repair_exprs).drop("_texts")


def clean_each_file(df: DataFrame, settings: Settings, scratch: Scratch) -> DataFrame:
    """Apply the default steps per file to materialized rows of (file_id, row_no, declared string columns)."""
    columns = settings.declared_columns
    settings = settings.with_run_time()
    projected_df = df.select(*deliveries.ROW_ID_COLUMNS, *map(column, columns))
    masked_df = _null_sparse_columns(
        projected_df, columns, settings.missing_threshold, scratch
    )
    deduplicated_df = drop_duplicate_rows(
        masked_df,
        ["file_id", "_dropped", *(settings.duplicate_keys or columns)],
        ["row_no"],
    )
    normalized_df = remove_pii_columns(
        normalize_email(trim_text(deduplicated_df, columns)), settings.extra_pii_columns
    )
    typed_df = cast_within_groups(
        normalized_df,
        ["file_id"],
        "row_no",
        settings.column_types,
        settings.date_formats,
    )
    repaired_df = _clip_and_impute(scratch.stage(typed_df).table, settings, scratch)
    enriched_df = add_age_bucket(
        add_tenure(normalize_country(repaired_df), settings.as_of)
    )
    if (name := settings.value_column) in enriched_df.columns:
        is_high_value = meets_threshold(
            column(name), F.col("_numbers")[name]["threshold"]
        )
        enriched_df = enriched_df.withColumn(
            "is_high_value", F.when(~F.array_contains("_dropped", name), is_high_value)
        )
    return enriched_df.drop("_numbers")


class CleanedFiles:
    """The cleaned rows of many files, with one run record for each file.

    A directory per file would create millions of small files. Instead, each run writes one batch,
    clustered by file, and then commits run records that reference the batch. Only referenced rows
    are visible, so a file can be read or replaced individually and an interrupted run adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows_path = join_path(root, "rows")
        self._records = KeyedTable(spark, join_path(root, "runs"), ["file_id"])

    def process(
        self, files_df: DataFrame, settings: Settings = Settings(), redo: bool = False
    ) -> int:
        """Clean the CSV files that have no run record yet, or all of them with `redo`. Return the number processed."""
        batch_id = self._records.next_version()
        if batch_id and not redo:
            files_df = files_df.join(self.run_records(), "file_id", "left_anti")
        with Scratch(self._spark) as scratch:
            staged = scratch.stage(
                deliveries.parse_validated_records(files_df, "csv", settings)
            )
            cleaned_df = clean_each_file(
                staged.table.where(F.col("status") == deliveries.STATUS_PASSED),
                settings,
                scratch,
            )
            batch_df = save(
                cleaned_df, join_path(self._rows_path, f"batch={batch_id}")
            ).table
            output_stats_df = batch_df.groupBy(
                "file_id", F.col("_dropped").alias("dropped_columns")
            ).agg(F.count("*").alias("output_rows"))
            validation_df = staged.table.where("row_no IS NULL OR row_no = 1").select(
                *deliveries.FILE_VALIDATION_COLUMNS
            )
            run_records_df = validation_df.join(
                output_stats_df, "file_id", "left"
            ).fillna({"output_rows": 0})
            return self._records.upsert(
                run_records_df.withColumn("batch", F.lit(batch_id))
            )

    def run_records(self) -> DataFrame:
        """Return each file's status, missing columns, input and output row counts, dropped columns and batch."""
        return self._records.read()

    def rows(self, file_id: int | str | None = None) -> DataFrame:
        """Return the current cleaned rows, optionally filtered to one file."""
        all_rows_df = self._spark.read.parquet(self._rows_path)
        current_df = all_rows_df.join(
            self.run_records(), ["file_id", "batch"], "left_semi"
        ).drop("batch", "_dropped")
        return (
            current_df
            if file_id is None
            else current_df.where(F.col("file_id") == file_id)
        )
