"""DuckDB reference queries for the customer analytics."""

from burnish.queries.common_sql import (
    FIRST_RECORDS,
    PURCHASES,
    TOTAL_AMOUNT,
    days_until,
    map_columns,
    label_of,
    parse_timestamp,
    union,
)


def _rfm_scores_sql(as_of: str) -> str:
    def count_cutoffs_below(measure: str) -> str:
        quintile_cutoffs = f"[list({measure} ORDER BY {measure})[k * (count(*) - 1) // 5 + 1] FOR k IN [1, 2, 3, 4]]"
        return f"(SELECT count(*)::INTEGER FROM (SELECT unnest({quintile_cutoffs}) cut FROM buyers) WHERE cut < b.{measure})"

    return f"""(
        WITH buyers AS (
            SELECT customer_id, {days_until("max(purchased_at)", as_of)} AS recency_days, count(*) AS frequency,
                   {TOTAL_AMOUNT} AS monetary
            FROM {PURCHASES} WHERE customer_id IS NOT NULL AND purchased_at < TIMESTAMP '{as_of}' GROUP BY 1),
        scored AS (
            SELECT *, 5 - {count_cutoffs_below("recency_days")} AS r_score, 1 + {count_cutoffs_below("frequency")} AS f_score,
                   1 + {count_cutoffs_below("monetary")} AS m_score
            FROM buyers b)
        SELECT *, CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'champion'
                       WHEN least(r_score, f_score) >= 3 THEN 'loyal' WHEN r_score >= 3 THEN 'promising'
                       WHEN f_score >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment
        FROM scored)"""


LIFETIME_VALUE = f"""
    SELECT customer_id, count(purchase_id) AS purchase_count, {TOTAL_AMOUNT} AS total_amount, avg(amount) AS mean_amount
    FROM {FIRST_RECORDS} LEFT JOIN {PURCHASES} USING (customer_id) GROUP BY 1"""

RFM_SCORES = f"SELECT * EXCLUDE (segment) FROM {_rfm_scores_sql('2025-01-01')}"

SEGMENTS = f"SELECT customer_id, r_score, f_score, m_score, segment FROM {_rfm_scores_sql('2025-01-01')}"

SEGMENT_TRANSITIONS = f"""
    SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS from_share
    FROM (SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment,
                 count(*) AS customer_count
          FROM {_rfm_scores_sql("2025-01-01")} later LEFT JOIN {_rfm_scores_sql("2024-01-01")} earlier USING (customer_id)
          GROUP BY 1, 2)"""

PERIOD_TOTALS = union(
    f"""SELECT '{period}' AS period_kind, CAST(date_trunc('{period}', purchased_at) AS DATE) AS period_start,
               {label_of("channel")} AS channel, count(*) AS purchase_count,
               count(DISTINCT customer_id) AS customer_count, {TOTAL_AMOUNT} AS total_amount, avg(amount) AS mean_amount
        FROM {PURCHASES} WHERE purchased_at IS NOT NULL GROUP BY 1, 2, 3"""
    for period in ("week", "month", "quarter", "year")
)

PURCHASE_FACTS = f"""
    SELECT purchase_id, customer_id, channel, category, sha256(customer_id) AS customer_key,
           sha256(channel) AS channel_key, sha256(category) AS category_key,
           CAST(strftime(purchased_at, '%Y%m%d') AS INTEGER) AS date_key, amount
    FROM (SELECT * REPLACE ({map_columns(["customer_id", "channel", "category"], label_of)}) FROM {PURCHASES})"""

COHORT_FEATURES = f"""
    SELECT *, CAST(date_diff('month', cohort_month, DATE '2025-01-01') AS INTEGER) AS months_since_signup,
           if(cohort_month IS NULL, NULL, count(*) OVER (PARTITION BY cohort_month)) AS cohort_size
    FROM (SELECT customer_id, CAST(date_trunc('month', {parse_timestamp("signup_date")}) AS DATE) AS cohort_month
          FROM {FIRST_RECORDS})"""

COHORT_RETENTION = f"""
    SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(purchased_at AS DATE)) AS INTEGER) AS month_offset,
           cohort_size, count(DISTINCT customer_id) AS active_count, active_count / cohort_size AS retention,
           {TOTAL_AMOUNT} AS total_amount
    FROM ({COHORT_FEATURES}) JOIN {PURCHASES} USING (customer_id) WHERE month_offset >= 0 GROUP BY 1, 2, 3"""
