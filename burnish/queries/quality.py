"""Data quality reports: validation, profiling, quarantine, scoring and source comparison."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.analytics.customers import compare_customers
from burnish.analytics.quality import add_quality_score, build_source_scorecard
from burnish.operators import labels, profiling
from burnish.operators.quarantine import REASON_COLUMN
from burnish.operators.text import null_tokens
from burnish.operators.validation import build_malformed_email_report, validate
from burnish.plans.publishing import write_with_quarantine
from burnish.plans.quarantine_replay import replay_updates, source_name
from burnish.queries.inputs import (
    CONTACT_COLUMNS,
    CONTACT_SETTINGS,
    PROFILE_NUMERIC_COLUMNS,
    PROFILE_SETTINGS,
    RECORD_SETTINGS,
    REQUIRED_CONTACT_COLUMNS,
)
from burnish.schema import data_columns
from burnish.session import run_concurrently
from burnish.settings import REQUIRED_COLUMNS
from burnish.sources.tables import load
from burnish.storage import new_temp_path, report


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three raw inputs, report whether each passed, and return all errors and warnings."""
    inputs = {
        "customer_records": RECORD_SETTINGS,
        "crm_contacts": CONTACT_SETTINGS,
        "shop_profiles": PROFILE_SETTINGS,
    }
    tables = {
        name: load(spark, data_dir, name).drop(
            "source_system", "source_file", "received_at"
        )
        for name in inputs
    }
    results = dict(
        zip(
            inputs,
            run_concurrently(
                spark,
                *[partial(validate, tables[name], inputs[name]) for name in inputs],
            ),
        )
    )
    report(
        spark,
        "validation",
        {name: result.summary() for name, result in results.items()},
    )
    findings = [
        result.to_table(spark).select(F.lit(name).alias("input_name"), "*")
        for name, result in results.items()
    ]
    return reduce(DataFrame.union, findings).drop("message")


def invalid_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed email count and first three examples for each source system."""
    return build_malformed_email_report(
        load(spark, data_dir, "crm_contacts"), "source_system", "contact_no"
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shop profile columns with values more than three standard deviations from the mean."""
    return profiling.profile_outliers(
        load(spark, data_dir, "shop_profiles"), PROFILE_NUMERIC_COLUMNS
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each data column of the raw customer records."""
    records = load(spark, data_dir, "customer_records")
    return profiling.profile(records, data_columns(records, RECORD_SETTINGS.row_ids))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric shop profile columns in one pass, with approximate distinct counts and quartiles."""
    return profiling.approximate_profile(
        load(spark, data_dir, "shop_profiles"), PROFILE_NUMERIC_COLUMNS
    )


def union_with_destination(
    valid_df: DataFrame, quarantine_df: DataFrame, *columns: str
) -> DataFrame:
    """Union valid and quarantined rows, adding each row's destination and quarantine reason."""
    return valid_df.selectExpr(
        *columns, "'valid' AS destination", "string(NULL) AS quarantine_reason"
    ).union(quarantine_df.selectExpr(*columns, "'quarantine'", REASON_COLUMN))


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customer records into a valid table and a quarantine table for rows missing a required field."""
    tables = write_with_quarantine(
        load(spark, data_dir, "customer_records"), new_temp_path(spark, "checked")
    )
    return union_with_destination(*tables, "record_no", "customer_id", "email")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill quarantined records from later updates and label every record as valid, released or held."""
    root = new_temp_path(spark, "checked")
    write_with_quarantine(load(spark, data_dir, "customer_records"), root)
    valid_df, quarantine_df = replay_updates(
        root, load(spark, data_dir, "customer_updates"), "record_no"
    )
    update_ids = {
        f"{name}_update_id": F.col(source_name(name)) for name in ("email", "country")
    }
    valid_outcome = F.nvl2(
        F.coalesce(*update_ids.values()), F.lit("released"), F.lit("valid")
    )
    return valid_df.unionByName(quarantine_df, allowMissingColumns=True).select(
        "record_no",
        *REQUIRED_COLUMNS,
        *[update_id.alias(name) for name, update_id in update_ids.items()],
        F.nvl2(F.col(REASON_COLUMN), F.lit("held"), valid_outcome).alias("outcome"),
        F.col(REASON_COLUMN).alias("quarantine_reason"),
    )


def data_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contact by the fraction of ten core fields that are populated, and list the missing fields."""
    core_columns = [
        name
        for name in CONTACT_COLUMNS
        if name not in ("extras", "credit_card", "notes")
    ]
    scored = add_quality_score(
        null_tokens(load(spark, data_dir, "crm_contacts"), core_columns), core_columns
    )
    return scored.select("contact_no", "quality_score", "missing_fields")


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, incomplete contacts, malformed emails and invalid dates by source system and month."""
    return build_source_scorecard(
        load(spark, data_dir, "crm_contacts"), CONTACT_COLUMNS, REQUIRED_CONTACT_COLUMNS
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped country and tier labels, with their source system count and first received time."""
    return labels.find_unmapped_labels(
        load(spark, data_dir, "crm_contacts"),
        load(spark, data_dir, "label_maps"),
        ["country", "tier"],
        source_count=F.count_distinct("source_system"),
        first_received_at=F.min("received_at"),
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer records with CRM contacts to find unmatched customers and email or country mismatches."""
    contacts = load(spark, data_dir, "crm_contacts").withColumnRenamed(
        "cust_id", "customer_id"
    )
    return compare_customers(
        load(spark, data_dir, "customer_records"),
        contacts,
        load(spark, data_dir, "label_maps"),
    )
