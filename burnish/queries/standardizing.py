"""Contact standardization queries: text, labels, phone numbers, currency, types, dates and lineage."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.functions.numbers import count_true
from burnish.functions.text import count_control_chars
from burnish.operators import casting, text
from burnish.operators.date_guessing import guess_dates
from burnish.operators.enrichment import add_age_bucket, add_tenure
from burnish.operators.groups import OrderedGroups
from burnish.operators.labels import standardize_labels
from burnish.operators.lineage import INGESTED_AT, ROW_HASH, add_row_hash, stamp_source
from burnish.queries.inputs import AS_OF, CONTACT_COLUMNS, CONTACT_SETTINGS
from burnish.schema import conform_to_schema
from burnish.session import run_concurrently
from burnish.sources.tables import load

# Contact columns returned by the text cleanup queries, chosen because their encoding errors are worth showing.
_OUTPUT_COLUMNS = (
    "cust_id",
    "full_name",
    "email",
    "mobile",
    "country",
    "revenue",
    "notes",
)


def _load_contacts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "crm_contacts").select("contact_no", *columns)


def _load_contacts_with_raw(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load contacts and copy `columns` into the `_raw` metadata struct so changed values can be counted."""
    return _load_contacts(spark, data_dir, *columns).withColumn(
        "_raw", F.struct(*columns)
    )


def _count_nulled_values(*columns: str) -> Column:
    return count_true(
        F.expr(f"{name} IS NULL AND _raw.{name} IS NOT NULL") for name in columns
    )


def normalize_unicode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize contact text to Unicode NFKC and count the changed values per row."""
    normalized = text.normalize_unicode(
        _load_contacts_with_raw(spark, data_dir, *CONTACT_COLUMNS)
    )
    changed_count = count_true(
        F.expr(f"{name} != _raw.{name}") for name in CONTACT_COLUMNS
    )
    return normalized.select(
        "contact_no", *_OUTPUT_COLUMNS, changed_count.alias("changed_count")
    )


def clean_control_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace control characters in contact text with spaces and count the replacements per row."""
    contacts = _load_contacts(spark, data_dir, *CONTACT_COLUMNS)
    with_counts = contacts.withColumn(
        "replaced_count", count_control_chars(F.concat_ws("", *CONTACT_COLUMNS))
    )
    return text.replace_control_characters(with_counts).select(
        "contact_no", *_OUTPUT_COLUMNS, "replaced_count"
    )


def standardize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert null tokens in contact text to nulls and count the converted values per row."""
    standardized = text.null_tokens(
        _load_contacts_with_raw(spark, data_dir, *CONTACT_COLUMNS)
    )
    return standardized.withColumn(
        "nulled_count", _count_nulled_values(*CONTACT_COLUMNS)
    ).drop("_raw")


def standardize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the join keys of customer records: trim IDs, lowercase emails and uppercase countries."""
    records = load(spark, data_dir, "customer_records").select(
        "record_no", "customer_id", "email", "country"
    )
    return text.normalize_country(
        text.normalize_email(text.trim_text(records, ["customer_id"]))
    )


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each contact's country and tier to their canonical labels."""
    contacts = _load_contacts(spark, data_dir, "country", "tier")
    return standardize_labels(
        contacts, load(spark, data_dir, "label_maps"), ["country", "tier"]
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each contact's phone number to an E.164-like format."""
    return text.normalize_phones(
        _load_contacts(spark, data_dir, "mobile").withColumnRenamed("mobile", "phone")
    )


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each contact's revenue string into a number."""
    return text.parse_currency(_load_contacts(spark, data_dir, "revenue"))


def cast_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast contact text columns to their declared types and count the failed casts per row."""
    columns = ("age", "revenue", "is_active", "signup_date")
    typed = casting.cast_types(_load_contacts_with_raw(spark, data_dir, *columns))
    return conform_to_schema(
        typed.withColumn("failed_count", _count_nulled_values(*columns)),
        "contact_no bigint, age double, revenue double, is_active boolean, signup_date timestamp_ntz, failed_count int",
    )


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse signup dates and detect, for each source file, the first format that matches all its dates."""
    contacts = _load_contacts(spark, data_dir, "source_file", "signup_date")
    with_format = casting.add_group_date_format(
        contacts, "signup_date", ["source_file"], "contact_no", "file_format"
    )
    return casting.cast_types(with_format).select(
        "contact_no", "source_file", "file_format", "signup_date"
    )


def infer_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's raw signup text, its parsed or inferred timestamp, and the method used."""
    contacts = _load_contacts(spark, data_dir, "source_system", "signup_date")
    with_text = contacts.select(
        "contact_no",
        "source_system",
        F.col("signup_date").alias("signup_text"),
        "signup_date",
    )
    return guess_dates(with_text, "signup_date", ["source_system"], "contact_no")


def read_partner_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner signup dates to UTC. Formats vary by file, so day/month order is inferred per file."""
    signups = load(spark, data_dir, "partner_contacts")
    with_text = signups.select(
        "contact_no",
        "source_file",
        F.col("signup_date").alias("signup_text"),
        "signup_date",
    )
    return guess_dates(
        with_text, "signup_date", ["source_file"], "contact_no", formats=["yyyy-M-d"]
    )


def normalize_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert signup timestamps from any source offset to wall-clock times in UTC and New York."""
    converted = casting.normalize_time_zones(
        _load_contacts(spark, data_dir, "signup_date"),
        ["signup_date"],
        "America/New_York",
    )
    return converted.toDF("contact_no", "signup_utc", "signup_local")


def tenure_and_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contact's tenure in days as of 2024-07-01 12:00 and assign an age bucket."""
    typed = casting.cast_types(
        _load_contacts(spark, data_dir, "signup_date", "age"), {"age": "double"}
    )
    enriched = add_age_bucket(add_tenure(typed, datetime(2024, 7, 1, 12)))
    return enriched.select("contact_no", "tenure_days", "age", "age_bucket")


def ingestion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's source, ingestion time, and consecutive global and per-file row numbers."""
    contacts = _load_contacts(spark, data_dir, "source_file", "source_system")
    global_group, file_groups = run_concurrently(
        spark,
        *[
            partial(OrderedGroups, contacts, keys, ["contact_no"])
            for keys in ([], ["source_file"])
        ],
    )
    numbered = file_groups.annotate(
        global_group.annotate(contacts, "row_no"), "file_row_no"
    )
    with_lineage = stamp_source(numbered, CONTACT_SETTINGS.source_system, AS_OF)
    return with_lineage.select(
        *contacts.columns,
        F.col(INGESTED_AT).alias("ingested_at"),
        "row_no",
        "file_row_no",
    )


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 hash of each raw contact's data columns for auditing and change detection."""
    hashed = add_row_hash(
        _load_contacts(spark, data_dir, *CONTACT_COLUMNS), CONTACT_SETTINGS.row_ids
    )
    return hashed.select("contact_no", F.col(ROW_HASH).alias("row_hash"))
