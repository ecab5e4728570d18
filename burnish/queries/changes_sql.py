"""DuckDB reference queries for the final state of the tables written by the `changes` queries."""

from burnish.queries.common_sql import (
    FIRST_RECORDS,
    PURCHASES,
    TOTAL_AMOUNT,
    trim_upper,
    finite,
    trim_lower,
    trimmed,
)

_STATE_SELECT_LIST = f"""{trim_lower("email")} AS email, {trim_upper("country")} AS country, {trimmed("tier")} AS tier,
             {finite("revenue")} AS revenue"""

_UPDATES = f"""(
    SELECT {trimmed("customer_id")} AS customer_id, update_id, changed_at, {_STATE_SELECT_LIST}
    FROM customer_updates u WHERE {trimmed("u.customer_id")} <> '')"""

LATEST_UPDATES = f"""
    SELECT * FROM {_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""

MERGED_CUSTOMERS = f"""
    WITH stored AS (SELECT customer_id, {_STATE_SELECT_LIST} FROM {FIRST_RECORDS}), latest AS ({LATEST_UPDATES})
    SELECT customer_id, email, country, tier, revenue, update_id AS last_update_id,
           if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted') AS outcome
    FROM latest
    UNION ALL SELECT *, NULL, 'unchanged' FROM stored ANTI JOIN latest USING (customer_id)"""

CUSTOMER_VERSIONS = f"""
    WITH states AS (
        SELECT * FROM {_UPDATES} WHERE changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1),
    openings AS (
        SELECT * FROM states WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
        QUALIFY row_number() OVER timeline = 1 OR country IS DISTINCT FROM lag(country) OVER timeline
             OR tier IS DISTINCT FROM lag(tier) OVER timeline)
    SELECT customer_id, CAST(row_number() OVER timeline AS INTEGER) AS version_no, country, tier,
           changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
    FROM openings WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)"""

PURCHASES_AS_OF_SALE = f"""
    SELECT purchase_id, p.customer_id, purchased_at, amount,
           if(version_no > 0, 'history', if(record_no IS NULL, 'none', 'export')) AS matched_on,
           version_no, if(version_no > 0, v.country, {trim_upper("r.country")}) AS country,
           if(version_no > 0, v.tier, {trimmed("r.tier")}) AS tier
    FROM {PURCHASES} p
    LEFT JOIN ({CUSTOMER_VERSIONS}) v ON v.customer_id = p.customer_id
        AND valid_from <= purchased_at AND purchased_at < coalesce(valid_to, TIMESTAMP 'infinity')
    LEFT JOIN {FIRST_RECORDS} r ON r.customer_id = if(purchased_at IS NULL, NULL, p.customer_id)"""

REFRESHED_MONTHS = f"""
    SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start, count(*) AS purchase_count,
           count(DISTINCT customer_id) AS customer_count, {TOTAL_AMOUNT} AS total_amount,
           count(*) FILTER (booked_at >= TIMESTAMP '2024-07-01') AS added_count,
           added_count NOT IN (0, purchase_count) AS restated
    FROM {PURCHASES} WHERE purchased_at IS NOT NULL GROUP BY 1"""
