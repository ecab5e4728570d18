"""DuckDB SQL for the expected output tables of the streaming queries."""

from burnish.queries.common_sql import (
    PURCHASES,
    QUARANTINE_REASON,
    TOTAL_AMOUNT,
    trim_upper,
    clipped,
    finite,
    normalize_key,
    label_of,
    tidied,
    parse_timestamp,
    union,
    unless_token,
    select_finite_values,
)
from burnish.queries.duplicates_sql import CONTACT_COMPLETENESS

ROUTED_RECORDS_SQL = f"""
    SELECT *, if({QUARANTINE_REASON} IS NULL, 'valid', 'quarantine') AS destination,
           {QUARANTINE_REASON} AS quarantine_reason
    FROM (SELECT record_no, {tidied("customer_id")} AS customer_id, lower({tidied("email")}) AS email,
                 {parse_timestamp("signup_date")} AS signup_date, {trim_upper(tidied("country"))} AS country
          FROM customer_records)"""

UNIQUE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

REPAIRED_UPDATES_SQL = f"""
    WITH frozen AS (
        SELECT avg(revenue) - 3 * stddev_samp(revenue) AS low, avg(revenue) + 3 * stddev_samp(revenue) AS high,
               median(clipped) AS fill, quantile_cont(clipped, 0.9) AS threshold
        FROM (SELECT revenue, {clipped("revenue")} AS clipped FROM {select_finite_values("customer_records")})),
    updates AS (
        SELECT DISTINCT update_id, {finite("revenue")} AS raw, (SELECT frozen FROM frozen) AS statistics
        FROM customer_updates)
    SELECT update_id, CASE WHEN raw < low THEN low WHEN raw > high THEN high ELSE coalesce(raw, fill) END AS revenue,
           coalesce(raw < low OR raw > high, false) AS was_clipped, raw IS NULL AS was_missing,
           coalesce(revenue >= threshold, false) AS is_high_value
    FROM (SELECT update_id, raw, statistics.* FROM updates)"""

MOST_COMPLETE_CONTACTS_SQL = f"""
    SELECT {normalize_key("email")} AS email_key, first(contact_no ORDER BY completeness DESC, contact_no) AS contact_no,
           max(completeness) AS completeness, count(*) AS contact_count
    FROM ({CONTACT_COMPLETENESS}) WHERE email IS NOT NULL GROUP BY 1"""

DAILY_TOTALS_SQL = f"""
    SELECT CAST(purchased_at AS DATE) AS purchase_date, {label_of("channel")} AS channel, count(*) AS purchase_count,
           {TOTAL_AMOUNT} AS total_amount, count(*) FILTER (booked_at > purchased_at + INTERVAL 24 HOURS) AS late_count
    FROM {PURCHASES} WHERE purchased_at IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id, count(*) AS purchase_count, {TOTAL_AMOUNT} AS total_amount,
           min(purchased_at) AS first_purchased_at, max(purchased_at) AS last_purchased_at
    FROM {PURCHASES} WHERE customer_id IS NOT NULL GROUP BY 1"""

MISSING_RATES_SQL = union(
    f"""SELECT source_file, '{name}' AS field_name, count(*) AS row_count,
               count(*) - count({unless_token(name)}) AS missing_count, missing_count / row_count AS missing_share,
               missing_share > 0.5 AS is_warning
        FROM crm_contacts GROUP BY 1"""
    for name in ("cust_id", "email", "signup_date", "country")
)
