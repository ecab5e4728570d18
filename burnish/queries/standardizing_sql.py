"""DuckDB SQL for the standardization queries."""

from burnish.queries.common_sql import (
    AGE_BUCKET,
    CONTACT_TEXT_COLUMNS,
    DATE_FORMATS,
    parse_boolean,
    canonical_label,
    trim_upper,
    parse_date,
    days_until,
    map_columns,
    finite,
    trim_lower,
    count_matching_columns,
    number_of,
    tidied,
    parse_timestamp,
    trimmed,
    unless_token,
)

_CONTROL_CHAR_PATTERN = r"'[\x00-\x08\x0B-\x1F\x7F]'"
_OUTPUT_COLUMNS = "cust_id full_name email mobile country revenue notes".split()
_TYPED_COLUMNS = "age revenue is_active signup_date".split()

TEXT_WITHOUT_CONTROLS = f"""
    SELECT contact_no, {map_columns(_OUTPUT_COLUMNS, lambda name: f"regexp_replace({name}, {_CONTROL_CHAR_PATTERN}, ' ', 'g')")},
           CAST(len(regexp_extract_all(concat({", ".join(CONTACT_TEXT_COLUMNS)}), {_CONTROL_CHAR_PATTERN})) AS INTEGER) AS replaced_count
    FROM crm_contacts"""

TEXT_WITHOUT_NULL_TOKENS = f"""
    SELECT contact_no, {map_columns(CONTACT_TEXT_COLUMNS, unless_token)},
           {count_matching_columns(CONTACT_TEXT_COLUMNS, lambda name: f"{name} IS NOT NULL AND {unless_token(name)} IS NULL")} AS nulled_count
    FROM crm_contacts"""

STANDARD_IDENTIFIERS = f"""
    SELECT record_no, {trimmed("customer_id")} AS customer_id, {trim_lower("email")} AS email,
           {trim_upper("country")} AS country
    FROM customer_records"""

CANONICAL_LABELS = f"""
    SELECT contact_no, {map_columns(["country", "tier"], lambda name: f"coalesce({canonical_label(name, repr(name))}, {name})")}
    FROM crm_contacts"""

INTERNATIONAL_PHONES = rf"""
    SELECT contact_no, CASE WHEN digits = '' THEN NULL
                            WHEN starts_with({trimmed("mobile")}, '+') OR length(digits) > 10 THEN '+' || digits
                            WHEN length(digits) = 10 THEN '+1' || digits ELSE digits END AS phone
    FROM (SELECT *, regexp_replace(mobile, '\P{{Nd}}', '', 'g') AS digits FROM crm_contacts)"""

PARSED_REVENUE = rf"""
    WITH parts AS (
        SELECT contact_no, {trim_lower("revenue")} AS money, regexp_replace(money, '[^0-9.-]', '', 'g') AS digits,
               CASE right(trim(money, '()'), 1) WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1 END
               * if(starts_with(money, '(') AND ends_with(money, ')'), -1, 1) AS factor
        FROM crm_contacts)
    SELECT contact_no, CASE WHEN regexp_full_match(digits, '-?(\d+\.?\d*|\.\d+)')
                            THEN {finite("TRY_CAST(digits AS DOUBLE) * factor")} END AS revenue
    FROM parts"""

TYPED_CONTACTS = f"""
    WITH typed AS (
        SELECT contact_no, {map_columns(["age", "revenue"], number_of)}, {parse_boolean("is_active")} AS is_active,
               {parse_timestamp("signup_date")} AS signup_date
        FROM crm_contacts)
    SELECT typed.*, {count_matching_columns(_TYPED_COLUMNS, lambda name: f"raw.{name} IS NOT NULL AND typed.{name} IS NULL")} AS failed_count
    FROM typed JOIN crm_contacts raw USING (contact_no)"""

_FORMAT_CASES = " ".join(
    f"WHEN bool_and(written IS NULL OR {parse_date('written', name)} IS NOT NULL) OVER file THEN '{name}'"
    for name in DATE_FORMATS
)
SIGNUP_DATES = f"""
    SELECT contact_no, source_file, CASE {_FORMAT_CASES} ELSE 'mixed' END AS file_format,
           {parse_timestamp("written")} AS signup_date
    FROM (SELECT *, {tidied("signup_date")} AS written FROM crm_contacts)
    WINDOW file AS (PARTITION BY source_file)"""

ZONED_SIGNUPS = f"""
    SELECT *, timezone('America/New_York', timezone('UTC', signup_utc)) AS signup_local
    FROM (SELECT contact_no, {parse_timestamp("signup_date")} AS signup_utc FROM crm_contacts)"""

TENURE_AND_AGE = f"""
    SELECT contact_no, {days_until("signup", "2024-07-01 12:00:00")} AS tenure_days, age, {AGE_BUCKET} AS age_bucket
    FROM (SELECT contact_no, {parse_timestamp("signup_date")} AS signup, {number_of("age")} AS age FROM crm_contacts)"""

LINEAGE = """
    SELECT contact_no, source_file, source_system, TIMESTAMP '2025-01-01' AS ingested_at,
           row_number() OVER (ORDER BY contact_no) AS row_no,
           row_number() OVER (PARTITION BY source_file ORDER BY contact_no) AS file_row_no
    FROM crm_contacts"""
