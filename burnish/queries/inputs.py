"""Shared query configuration: as-of date, column groups, settings and schemas."""

from datetime import datetime

from burnish.settings import Settings

AS_OF = datetime(2025, 1, 1)

CONTACT_COLUMNS = (
    "cust_id",
    "full_name",
    "email",
    "mobile",
    "signup_date",
    "country",
    "age",
    "revenue",
    "is_active",
    "tier",
    "extras",
    "credit_card",
    "notes",
)
REQUIRED_CONTACT_COLUMNS = ("cust_id", "email", "signup_date", "country")

PROFILE_MEASURES = (
    "age",
    "membership_years",
    "login_count",
    "session_minutes",
    "pages_per_session",
    "cart_abandon_rate",
    "service_calls",
    "credit_balance",
)
PROFILE_NUMERIC_COLUMNS = (
    *PROFILE_MEASURES,
    "app_minutes",
    "terms_version",
    "legacy_score",
    "churned",
)

RECORD_SETTINGS = Settings(row_ids=("record_no",), as_of=AS_OF)
PROFILE_SETTINGS = Settings(row_ids=("profile_no",), as_of=AS_OF)
DELIVERY_SETTINGS = Settings(as_of=AS_OF)
CONTACT_SETTINGS = Settings(
    row_ids=("contact_no",),
    as_of=AS_OF,
    column_aliases={
        "cust_id": "customer_id",
        "mobile": "phone",
        "source_file": "_source_file",
        "source_system": "_source_system",
        "received_at": "_received_at",
    },
    json_columns=("extras",),
    business_keys=(("email",), ("customer_id",)),
    unfilled_columns=("full_name", "phone", "notes"),
)

# DDL schemas for cleaned customer records and the columns added by enrichment.
CLEAN_CUSTOMER_SCHEMA = """customer_id string, email string, signup_date timestamp_ntz, country string, age double,
                    revenue double, is_active boolean"""
CLEAN_RECORD_SCHEMA = f"record_no bigint, {CLEAN_CUSTOMER_SCHEMA}, tier string, referral_count double, satisfaction_score double"
ENRICHMENT_SCHEMA = "tenure_days bigint, age_bucket string, is_high_value boolean"
