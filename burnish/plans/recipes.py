"""Step sequences shared by the default job and the medallion layers."""

from burnish.operators.casting import cast_types, get_row_wise_types
from burnish.operators.columns import (
    drop_empty_columns,
    drop_sparse_columns,
    remove_pii_columns,
)
from burnish.operators.duplicates import drop_duplicate_rows
from burnish.operators.enrichment import add_age_bucket, add_tenure, flag_high_value
from burnish.operators.missing import fill_missing, compute_text_fill_values
from burnish.operators.outliers import clip_outliers
from burnish.operators.repair import fit_repairs
from burnish.operators.statistics import MissingCounts
from burnish.operators.text import normalize_country
from burnish.plans.run import Run
from burnish.schema import get_numeric_columns, get_string_columns
from burnish.session import run_concurrently


def drop_unusable_columns(run: Run, missing_counts: MissingCounts) -> None:
    """Drop empty and sparse columns, using the same missing-value counts for both checks."""
    run.apply(drop_empty_columns, missing_counts)
    run.apply(drop_sparse_columns, run.settings.missing_threshold, missing_counts)


def deduplicate(run: Run) -> None:
    """Drop duplicate rows, keeping the first occurrence."""
    run.apply(
        drop_duplicate_rows,
        run.settings.duplicate_keys,
        run.settings.row_ids,
        keeps_rows=False,
    )


def remove_pii_and_cast(run: Run) -> None:
    """Remove PII columns, stage the table for later statistics passes and cast column types."""
    column_types = run.settings.column_types
    date_formats = run.settings.date_formats
    run.apply(remove_pii_columns, run.settings.extra_pii_columns)
    # Apply casts that need no statistics before staging, so that later passes don't parse the values again.
    run.table = cast_types(
        run.table,
        get_row_wise_types(run.table, column_types, date_formats),
        date_formats,
    )
    run.stage()
    run.apply(cast_types, column_types, date_formats)


def clip_and_impute(run: Run, missing_counts: MissingCounts) -> float | None:
    """Clip outliers and impute missing values. Return the high-value threshold computed in the same passes.

    The mode is not computed for string columns that have no nulls according to `missing_counts`.
    """
    df, settings = run.table, run.settings
    text_columns_to_impute = [
        name
        for name in get_string_columns(df, settings.identifiers)
        if missing_counts.nulls.get(name) != 0
    ]
    repairs, text_fill_values = run_concurrently(
        df.sparkSession,
        lambda: fit_repairs(
            df, get_numeric_columns(df, settings.identifiers), settings
        ),
        lambda: compute_text_fill_values(df, text_columns_to_impute),
    )
    moments = {name: stats.moments for name, stats in repairs.items()}
    run.apply(clip_outliers, deviations=settings.outlier_deviations, moments=moments)
    run.apply(
        fill_missing,
        text_fill_values
        | {name: stats.median for name, stats in repairs.items() if stats.missing},
    )
    return (
        repairs[settings.value_column].threshold
        if settings.value_column in repairs
        else None
    )


def enrich(run: Run, threshold: float | None = None) -> None:
    """Upper-case the country and add tenure, age bucket and the high-value flag."""
    run.apply(normalize_country)
    run.apply(add_tenure, run.settings.as_of)
    run.apply(add_age_bucket)
    run.apply(
        flag_high_value,
        run.settings.value_column,
        run.settings.high_value_percentile,
        threshold,
    )
