"""Queries that run the cleaning job on full tables and return its output and audit records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.text import UNKNOWN
from burnish.operators.duplicates import drop_duplicate_rows
from burnish.operators.enrichment import flag_high_value
from burnish.operators.missing import impute_missing
from burnish.operators.text import normalize_country, normalize_email, trim_text
from burnish.plans.change_log import CHANGE_SCHEMA, clean_with_change_log
from burnish.plans.cleaning import CleaningJob
from burnish.plans.run import Run, RunReport
from burnish.queries.inputs import (
    CLEAN_RECORD_SCHEMA,
    ENRICHMENT_SCHEMA,
    PROFILE_MEASURES,
    PROFILE_SETTINGS,
    RECORD_SETTINGS,
)
from burnish.schema import conform_to_schema, create_small_dataframe
from burnish.session import run_concurrently
from burnish.sources.tables import load, get_table_path
from burnish.storage import join_path, new_temp_path, save


def _run_job(
    spark: SparkSession, data_dir: str, table: str, job: CleaningJob
) -> RunReport:
    output_path = join_path(new_temp_path(spark, "processed"), f"clean_{table}.parquet")
    return job.clean_path(spark, get_table_path(data_dir, table), output_path)


def read_run_output(spark: SparkSession, report: RunReport, schema: str) -> DataFrame:
    """Return a run's output conformed to `schema`. Failed validation yields no rows; any other failure raises."""
    if report.errors and report.verdict.passed:
        raise RuntimeError("; ".join(report.errors))
    return (
        conform_to_schema(report.output.table, schema)
        if report.output
        else create_small_dataframe(spark, [], schema)
    )


def default_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and enrich customer records, reading and writing Parquet."""
    report = _run_job(spark, data_dir, "customer_records", CleaningJob(RECORD_SETTINGS))
    return read_run_output(spark, report, f"{CLEAN_RECORD_SCHEMA}, {ENRICHMENT_SCHEMA}")


def unvalidated_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job on shop profiles, skipping validation because they lack the required columns."""
    report = _run_job(
        spark,
        data_dir,
        "shop_profiles",
        CleaningJob(PROFILE_SETTINGS, skip_validation=True),
    )
    numeric_schema = ", ".join(
        f"{name} double" for name in (*PROFILE_MEASURES, "terms_version", "churned")
    )
    return read_run_output(
        spark,
        report,
        f"profile_no bigint, country string, city string, {numeric_schema}, age_bucket string",
    )


def add_email_domain(df: DataFrame) -> DataFrame:
    """Add `email_domain`, the text after the email's last @. An example of a user-defined step."""
    return df.withColumn(
        "email_domain",
        F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1)),
    )


def custom_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer records with a custom pipeline of library operators and a user-defined step."""
    output_dir = new_temp_path(spark, "processed")
    deduplicate = partial(
        drop_duplicate_rows,
        keys=["customer_id", "email"],
        row_ids=RECORD_SETTINGS.row_ids,
    )
    job = CleaningJob(
        RECORD_SETTINGS,
        cleaning_steps=[
            trim_text,
            normalize_email,
            add_email_domain,
            deduplicate,
            partial(impute_missing, strategy="mean", columns=["revenue"]),
        ],
        enrichment_steps=[normalize_country, partial(flag_high_value, percentile=0.75)],
        audit_path=join_path(output_dir, "audit"),
        costly_steps=[deduplicate],
    )
    schema = """record_no bigint, customer_id string, email string, email_domain string, country string,
                 revenue double, is_high_value boolean"""
    with job.reporting(spark) as (report, scratch):
        run = Run(
            load(spark, data_dir, "customer_records"), RECORD_SETTINGS, scratch, report
        )
        job.complete(
            run,
            lambda cleaned_df: save(
                conform_to_schema(cleaned_df, schema), join_path(output_dir, "cleaned")
            ),
        )
    return read_run_output(spark, report, schema)


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every customer record field the default job nulled, clipped or imputed."""
    output_dir = new_temp_path(spark, "processed")
    schema = f"record_no bigint, {CHANGE_SCHEMA}"
    report = clean_with_change_log(
        load(spark, data_dir, "customer_records"),
        output_dir,
        CleaningJob(RECORD_SETTINGS),
    )
    if report.errors:
        return read_run_output(spark, report, schema)
    return spark.read.schema(schema).parquet(join_path(output_dir, "changes"))


def country_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, high-value count and mean revenue by country and age bucket after cleaning."""
    cleaned_df, _ = CleaningJob(RECORD_SETTINGS, skip_validation=True).clean_table(
        load(spark, data_dir, "customer_records")
    )
    customers_df = conform_to_schema(
        cleaned_df,
        "country string, age_bucket string, revenue double, is_high_value boolean",
    )
    return (
        customers_df.fillna(UNKNOWN)
        .groupBy("country", "age_bucket")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("is_high_value").alias("high_value_count"),
            F.avg("revenue").alias("mean_revenue"),
        )
    )


def gated_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit codes and metrics of three runs that pass, fail and skip validation."""
    runs = {
        "records": ("customer_records", CleaningJob(RECORD_SETTINGS)),
        "profiles": ("shop_profiles", CleaningJob(PROFILE_SETTINGS)),
        "profiles_unchecked": (
            "shop_profiles",
            CleaningJob(PROFILE_SETTINGS, skip_validation=True),
        ),
    }
    reports = run_concurrently(
        spark,
        *[partial(_run_job, spark, data_dir, *run_args) for run_args in runs.values()],
    )
    return create_small_dataframe(
        spark,
        [
            (
                name,
                r.verdict.passed,
                r.exit_code,
                r.input_rows,
                r.input_columns,
                r.output_rows,
                r.output_columns,
            )
            + (len(r.steps),)
            for name, r in zip(runs, reports)
        ],
        """run_name string, validation_passed boolean, exit_code int, input_rows bigint, input_columns int,
           output_rows bigint, output_columns int, steps_run int""",
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job and return its audit table: row and column counts for the input and after each step."""
    audit_path = new_temp_path(spark, "audit")
    _run_job(
        spark,
        data_dir,
        "customer_records",
        CleaningJob(RECORD_SETTINGS, audit_path=audit_path),
    )
    return spark.read.schema(
        "step_no int, step_name string, row_count bigint, column_count int"
    ).parquet(audit_path)
