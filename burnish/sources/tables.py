"""Schemas and loaders for the customer and configuration tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.storage import join_path

SCHEMAS = {
    "customer_records": """
        record_no bigint, customer_id string, email string, signup_date string, country string, age bigint,
        revenue double, is_active string, tier string, referral_count bigint, satisfaction_score double,
        ssn string, ip_address string, notes string, fax string""",
    "crm_contacts": """
        contact_no bigint, source_system string, source_file string, received_at timestamp_ntz, cust_id string,
        full_name string, email string, mobile string, signup_date string, country string, age string,
        revenue string, is_active string, tier string, extras string, credit_card string, notes string""",
    "purchases": """
        purchase_id bigint, customer_id string, purchased_at timestamp_ntz, booked_at timestamp_ntz,
        amount decimal(12,2), channel string, category string""",
    "customer_updates": """
        update_id bigint, customer_id string, changed_at timestamp_ntz, logged_at timestamp_ntz, email string,
        country string, tier string, revenue double,
        origin struct<app: string, device: struct<kind: string, build: int>, tags: array<string>>""",
    "shop_profiles": """
        profile_no bigint, country string, city string, age double, membership_years double, login_count bigint,
        session_minutes double, pages_per_session double, cart_abandon_rate double, service_calls bigint,
        credit_balance double, app_minutes double, terms_version bigint, legacy_score double, churned bigint""",
    "landing_files": """
        file_no bigint, source_system string, file_name string, delivered_at timestamp_ntz, file_text string""",
    "partner_contacts": """
        contact_no bigint, source_system string, source_file string, cust_id string, signup_date string""",
    "label_maps": "entry_no bigint, field_name string, source_label string, canonical_label string",
    "header_aliases": "source_name string, canonical_name string",
    "range_rules": "field_name string, min_value double, max_value double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a predefined table. The explicit schema avoids a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def get_range_bounds(
    rules_df: DataFrame, columns: Collection[str]
) -> dict[str, dict[str, float | None]]:
    """Return the bounds of `columns` as `{column: {"min": ..., "max": ...}}`. Assumes at most one rule per column."""
    rows = rules_df.where(F.col("field_name").isin(*columns)).collect()
    return {
        row.field_name: {"min": row.min_value, "max": row.max_value} for row in rows
    }
