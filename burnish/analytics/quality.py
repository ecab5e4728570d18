"""Data quality metrics: row-level scores and monthly scorecards per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnish.functions.contacts import is_malformed_email
from burnish.functions.dates import parse_time, period_start
from burnish.functions.hashing import fingerprint
from burnish.functions.numbers import count_true
from burnish.operators.missing import missing_flag_name
from burnish.operators.quarantine import quarantine_reason
from burnish.operators.text import clean_text
from burnish.schema import column, finite_or_null


def add_quality_score(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add quality_score (the fraction of `columns` that are populated) and a comma-separated missing_fields list.

    A column's missing-value flag is used when available, so imputed values count as missing.
    """

    def was_missing(name: str) -> Column:
        return (
            column(missing_flag_name(name))
            if missing_flag_name(name) in df.columns
            else finite_or_null(df, name).isNull()
        )

    missing_flags = {name: was_missing(name) for name in columns}
    return df.withColumns(
        {
            "quality_score": F.try_divide(
                len(missing_flags) - count_true(missing_flags.values()),
                F.lit(len(missing_flags)),
            ),
            "missing_fields": F.concat_ws(
                ",", *[F.when(flag, name) for name, flag in missing_flags.items()]
            ),
        }
    )


def build_source_scorecard(
    contacts: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Report duplicates, incomplete rows, invalid emails and dates, and clean_share per source and month received."""
    cleaned_df = clean_text(contacts, columns)
    error_flags = {
        "incomplete": quarantine_reason(cleaned_df, required_columns).isNotNull(),
        "bad_email": is_malformed_email(F.col("email")),
        "bad_date": F.col("signup_date").isNotNull()
        & parse_time(F.col("signup_date")).isNull(),
    }
    flagged_df = cleaned_df.withColumns(
        {
            "received_month": period_start(F.col("received_at"), "month"),
            "content": fingerprint(cleaned_df.schema[name] for name in columns),
            **error_flags,
        }
    )
    # Aggregate duplicates first so the window processes one row per fingerprint, source and month.
    counts_df = flagged_df.groupBy(
        "content", "source_system", "received_month", *error_flags
    ).agg(
        F.count("*").alias("rows"),
        (
            F.min("contact_no")
            == F.min(F.min("contact_no")).over(Window.partitionBy("content"))
        ).alias("has_original"),
    )
    row_count = F.sum("rows")
    return counts_df.groupBy("source_system", "received_month").agg(
        row_count.alias("row_count"),
        (row_count - F.count_if("has_original")).alias("duplicate_count"),
        *[
            F.sum(F.col("rows") * F.col(flag).cast("int")).alias(f"{flag}_count")
            for flag in error_flags
        ],
        (
            F.count_if(F.col("has_original") & ~F.greatest(*error_flags)) / row_count
        ).alias("clean_share"),
    )
