"""Cell-level audit log of every value that the default job nulled, clipped or imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.operators.columns import remove_pii_columns, standardize_column_names
from burnish.plans.cleaning import CleaningJob
from burnish.plans.run import Run, RunReport
from burnish.schema import (
    column,
    data_columns,
    get_numeric_columns,
    get_existing_columns,
    finite_or_null,
)
from burnish.session import run_concurrently
from burnish.storage import WriteResult, join_path, save, write_metadata

CHANGE_SCHEMA = "field_name string, change_kind string, old_text string, new_text string, old_number double, new_number double"

# Steps do not modify metadata columns, so this column preserves each row's original values through the job.
_INPUT = "_input"


def _build_change_struct(cleaned_df: DataFrame, raw_df: DataFrame, name: str) -> Column:
    old_value = F.col(_INPUT)[name]
    new_value = column(name)
    change_kind = F.when(old_value.isNull() & new_value.isNotNull(), "imputed").when(
        old_value.isNotNull() & new_value.isNull(), "unreadable"
    )
    if name not in get_numeric_columns(cleaned_df):
        return F.struct(
            F.lit(name),
            change_kind,
            old_value.cast("string"),
            new_value.cast("string"),
            F.lit(None),
            F.lit(None),
        )
    old_number = old_value.try_cast("double")
    change_kind = change_kind.when(
        old_number.isNull() & new_value.isNotNull(), "imputed"
    ).when(old_number != new_value, "clipped")
    return F.struct(
        F.lit(name),
        change_kind,
        F.lit(None) if name in get_numeric_columns(raw_df) else old_value,
        F.lit(None),
        old_number,
        new_value,
    )


def _build_change_log(
    cleaned_df: DataFrame, raw_df: DataFrame, row_ids: list[str]
) -> DataFrame:
    struct_type = f"struct<{CHANGE_SCHEMA}>"
    audited_columns = get_existing_columns(
        cleaned_df, cleaned_df.schema[_INPUT].dataType.names
    )
    change_structs = [
        _build_change_struct(cleaned_df, raw_df, name).cast(struct_type)
        for name in audited_columns
    ]
    changes_df = cleaned_df.select(
        *map(column, row_ids),
        F.inline(F.array(*change_structs).cast(f"array<{struct_type}>")),
    )
    return changes_df.where(F.col("change_kind").isNotNull())


def clean_with_change_log(df: DataFrame, root: str, job: CleaningJob) -> RunReport:
    """Write <root>/cleaned and <root>/changes in one run, with counts by column and kind in change_counts.json.

    Each change records the row IDs and the old and new values. Trimming, case changes, successful parsing,
    dropped columns and removed duplicates are not logged. PII columns are never copied.
    """
    spark = df.sparkSession
    settings = job.settings
    raw_df = standardize_column_names(df)
    if not settings.row_ids:
        raise ValueError("a change log needs row_ids to name the rows")
    audited_columns = data_columns(
        remove_pii_columns(raw_df, settings.extra_pii_columns), settings.row_ids
    )
    with_originals_df = raw_df.withColumn(
        _INPUT,
        F.struct(
            *[finite_or_null(raw_df, name).alias(name) for name in audited_columns]
        ),
    )

    def write_outputs(cleaned_df: DataFrame) -> WriteResult:
        write_result, change_log_df = run_concurrently(
            spark,
            lambda: save(cleaned_df.drop(_INPUT), join_path(root, "cleaned")),
            lambda: save(
                _build_change_log(cleaned_df, raw_df, settings.row_ids),
                join_path(root, "changes"),
            ).table,
        )
        counts = sorted(
            change_log_df.groupBy("field_name", "change_kind").count().collect()
        )
        write_metadata(
            spark,
            join_path(root, "change_counts.json"),
            [row.asDict() for row in counts],
        )
        return write_result

    with job.reporting(spark) as (report, scratch):
        job.complete(Run(with_originals_df, settings, scratch, report), write_outputs)
    return report
