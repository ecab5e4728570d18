"""Streaming jobs that clean rows and append them to a table."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.operators.casting import cast_values
from burnish.operators.columns import remove_pii_columns, standardize_column_names
from burnish.operators.enrichment import meets_threshold
from burnish.operators.lineage import add_row_hash, stamp_source
from burnish.operators.outliers import clamp
from burnish.operators.quarantine import split_incomplete
from burnish.operators.repair import fit_repairs
from burnish.operators.text import (
    normalize_country,
    normalize_email,
    standardize_text,
    clean_text,
)
from burnish.schema import column, get_string_columns, finite_or_null
from burnish.settings import Settings
from burnish.storage import join_path, read_metadata, write_metadata
from burnish.streaming.runtime import StreamOutput, StreamTarget


def ingest_bronze(
    stream_df: DataFrame, target: StreamTarget, settings: Settings = Settings()
) -> StreamOutput:
    """Standardize column names and text, add lineage columns and append to <root>/bronze."""
    renamed_df = standardize_column_names(stream_df, settings.column_aliases)
    standardized_df = standardize_text(
        renamed_df,
        get_string_columns(renamed_df, settings.row_ids),
        settings.null_tokens,
    )
    return target.append(
        add_row_hash(
            stamp_source(standardized_df, settings.source_system), settings.row_ids
        ),
        "bronze",
    )


def route_records(
    stream_df: DataFrame, target: StreamTarget, settings: Settings = Settings()
) -> tuple[StreamOutput, StreamOutput]:
    """Drop PII columns, clean and cast values, and append each row to <root>/valid or <root>/quarantine."""
    redacted_df = remove_pii_columns(stream_df, settings.extra_pii_columns)
    required_string_columns = [
        name
        for name in get_string_columns(redacted_df)
        if name in settings.required_columns
    ]
    cleaned_df = normalize_country(
        normalize_email(
            clean_text(redacted_df, required_string_columns, settings.null_tokens)
        )
    )
    typed_df = cast_values(cleaned_df, settings.column_types, settings.date_formats)
    valid_df, quarantine_df = split_incomplete(typed_df, settings.required_columns)
    return target.append(valid_df, "valid"), target.append(quarantine_df, "quarantine")


def deduplicate(stream_df: DataFrame, target: StreamTarget, key: str) -> StreamOutput:
    """Deduplicate by `key` and append to <root>/unique. With no watermark, arbitrarily late duplicates are detected."""
    return target.append(stream_df.dropDuplicates([key]), "unique")


@dataclass(frozen=True)
class FrozenRepair:
    """A column's fitted clipping bounds, median and high-value threshold; None where historical data is insufficient."""

    name: str
    lower: float | None
    upper: float | None
    median: float | None
    threshold: float | None

    @classmethod
    def fit(
        cls, history_df: DataFrame, settings: Settings = Settings()
    ) -> "FrozenRepair":
        """Fit the statistics on the finite, non-null values of `settings.value_column`."""
        name = settings.value_column
        stats = fit_repairs(
            history_df.where(finite_or_null(history_df, name).isNotNull()),
            [name],
            settings,
        )[name]
        bounds = stats.moments.bounds(settings.outlier_deviations) or (None, None)
        return cls(name, *bounds, stats.median, stats.threshold)

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip outliers, impute missing values and add `was_clipped`, `was_missing` and `is_high_value`."""
        value = finite_or_null(df, self.name)
        clipped = clamp(column(self.name), self.lower, self.upper)
        repaired = F.coalesce(clipped, F.lit(self.median))
        return df.withColumns(
            {
                self.name: repaired,
                "was_clipped": ~clipped.eqNullSafe(value),
                "was_missing": value.isNull(),
                "is_high_value": meets_threshold(repaired, self.threshold),
            }
        )


def repair_stream(
    stream_df: DataFrame,
    history_df: DataFrame,
    target: StreamTarget,
    key: str,
    settings: Settings = Settings(),
) -> StreamOutput:
    """Deduplicate by `key`, clip and impute the value column, and append to <root>/repaired.

    Statistics are fitted on `history_df` on the first run and reused on restart.
    """
    spark = history_df.sparkSession
    stats_path = join_path(target.root, "statistics.json")
    if saved_stats := read_metadata(spark, stats_path):
        repair = FrozenRepair(**saved_stats)
    else:
        repair = FrozenRepair.fit(history_df, settings)
        write_metadata(spark, stats_path, asdict(repair))
    return target.append(repair.apply(stream_df.dropDuplicates([key])), "repaired")
