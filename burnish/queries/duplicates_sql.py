"""DuckDB reference SQL for the deduplication queries."""

from burnish.queries.common_sql import (
    CONTACT_TEXT_COLUMNS,
    RECORD_NUMERIC_COLUMNS,
    RECORD_TEXT_COLUMNS,
    map_columns,
    count_matching_columns,
    normalize_key,
    unless_token,
    select_finite_values,
)

DISTINCT_RECORDS = f"""
    SELECT min(record_no) AS record_no, customer_id, email, count(*) AS copy_count
    FROM {select_finite_values("customer_records")} GROUP BY {", ".join(RECORD_TEXT_COLUMNS + RECORD_NUMERIC_COLUMNS)}"""

FIRST_PURCHASES = """
    SELECT *, count(*) OVER (PARTITION BY customer_id) - 1 AS dropped_count FROM purchases
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchase_id) = 1"""

CONTACT_COMPLETENESS = f"""
    SELECT *, {count_matching_columns(CONTACT_TEXT_COLUMNS, lambda name: f"{name} IS NOT NULL")} AS completeness
    FROM (SELECT contact_no, {map_columns(CONTACT_TEXT_COLUMNS, unless_token)} FROM crm_contacts)"""

MOST_COMPLETE_CONTACTS = f"""
    WITH keyed AS (
        SELECT *, {normalize_key("email")} AS email_key, {normalize_key("full_name")} AS name_key, {normalize_key("mobile")} AS phone_key
        FROM ({CONTACT_COMPLETENESS})),
    by_email AS (
        SELECT * FROM keyed
        QUALIFY email_key = '' OR row_number() OVER (PARTITION BY email_key ORDER BY -completeness, contact_no) = 1)
    SELECT contact_no, cust_id, full_name, email, mobile, completeness FROM by_email
    QUALIFY name_key || phone_key = ''
         OR row_number() OVER (PARTITION BY name_key, phone_key ORDER BY -completeness, contact_no) = 1"""
