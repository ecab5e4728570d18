"""DuckDB reference SQL for the cleaning job queries."""

from burnish.queries.common_sql import (
    AGE_BUCKET,
    PROFILE_MEASURES,
    RECORD_NUMERIC_COLUMNS,
    RECORD_TEXT_COLUMNS,
    TABLES,
    parse_boolean,
    trim_upper,
    days_until,
    deduplicate_sql,
    count_dense_columns,
    finite,
    trim_lower,
    count_matching_columns,
    is_dense,
    clip_and_impute_sql,
    parse_timestamp,
    trimmed,
    union,
    select_finite_values,
)


def clean_records_sql(trim_first: bool) -> str:
    """Build a query that applies the cleaning steps to customer records."""
    return f"""
        SELECT record_no, customer_id, lower(email) AS email, {parse_timestamp("signup_date")} AS signup_date, country, age,
               revenue, {parse_boolean("is_active")} AS is_active, tier, referral_count, satisfaction_score
        FROM {clip_and_impute_sql("customer_records", ["country", "tier"], trim_first)}"""


def enrich_sql(cleaned_sql: str) -> str:
    """Build a query that applies the enrichment steps to the result of `cleaned_sql`."""
    return f"""
        SELECT * REPLACE ({trim_upper("country")} AS country), {days_until("signup_date")} AS tenure_days,
               {AGE_BUCKET} AS age_bucket, revenue >= quantile_cont(revenue, 0.9) OVER () AS is_high_value
        FROM ({cleaned_sql})"""


def safe_column_count(table: str) -> str:
    """Count the data columns that are neither sparse nor PII."""
    _, text_cols, numeric_cols = TABLES[table]
    return count_dense_columns(
        [
            name
            for name in text_cols + numeric_cols
            if name not in ("ssn", "ip_address")
        ],
        table,
    )


def added_column_count(table: str) -> str:
    """Count the columns added by enrichment."""
    _, text_cols, numeric_cols = TABLES[table]
    return count_dense_columns(
        [
            name
            for name in text_cols + numeric_cols
            if name in ("signup_date", "age", "revenue")
        ],
        table,
    )


def _run_outcome_sql(run_name: str, table: str, passed_expr: str) -> str:
    _, text_cols, numeric_cols = TABLES[table]
    return f"""
        SELECT '{run_name}' AS run_name, {passed_expr} AS validation_passed, if({passed_expr}, 0, 1) AS exit_code,
               count(*) AS input_rows, {len(text_cols + numeric_cols)} AS input_columns,
               if({passed_expr}, (SELECT count(*) FROM {deduplicate_sql(table)}), 0) AS output_rows,
               if({passed_expr}, {safe_column_count(table)} + {added_column_count(table)}, 0) AS output_columns,
               if({passed_expr}, 14, 0) AS steps_run
        FROM {table}"""


CLEANED_RECORDS = enrich_sql(clean_records_sql(trim_first=False))

CLEANED_PROFILES = f"""
    SELECT profile_no, {trim_upper("country")} AS country, city, {", ".join(PROFILE_MEASURES)}, terms_version, churned,
           {AGE_BUCKET} AS age_bucket
    FROM {clip_and_impute_sql("shop_profiles", ["country", "city"])}"""

CUSTOM_CLEANED_RECORDS = f"""
    WITH tidy AS (
        SELECT record_no, {trimmed("customer_id")} AS customer_id, {trim_lower("email")} AS email,
               {trim_upper("country")} AS country, {finite("revenue")} AS revenue
        FROM customer_records),
    kept AS (SELECT * FROM tidy QUALIFY row_number() OVER (PARTITION BY customer_id, email ORDER BY record_no) = 1),
    filled AS (SELECT * REPLACE (coalesce(revenue, avg(revenue) OVER ()) AS revenue) FROM kept)
    SELECT record_no, customer_id, email, if(contains(email, '@'), split_part(email, '@', -1), NULL) AS email_domain,
           country, revenue, coalesce(revenue >= quantile_cont(revenue, 0.75) OVER (), false) AS is_high_value
    FROM filled"""

COUNTRY_AGE_SUMMARY = f"""
    SELECT coalesce(country, 'unknown') AS country, coalesce(age_bucket, 'unknown') AS age_bucket,
           count(*) AS customer_count, count(*) FILTER (is_high_value) AS high_value_count, avg(revenue) AS mean_revenue
    FROM ({CLEANED_RECORDS}) GROUP BY 1, 2"""

RUN_OUTCOMES = union(
    [
        _run_outcome_sql("records", "customer_records", "count(*) > 0"),
        _run_outcome_sql("profiles", "shop_profiles", "false"),
        _run_outcome_sql("profiles_unchecked", "shop_profiles", "true"),
    ]
)

STEP_SHAPES = f"""
    WITH raw AS (
        SELECT count(*) AS row_count, {count_matching_columns(RECORD_TEXT_COLUMNS + RECORD_NUMERIC_COLUMNS, lambda c: f"count({c}) > 0")} AS filled
        FROM {select_finite_values("customer_records")})
    SELECT CAST(n AS INTEGER) AS step_no,
           ['input', 'standardize_column_names', 'drop_empty_columns', 'drop_sparse_columns', 'drop_duplicate_rows',
            'trim_text', 'normalize_email', 'remove_pii_columns', 'cast_types', 'clip_outliers', 'fill_missing',
            'normalize_country', 'add_tenure', 'add_age_bucket', 'flag_high_value'][n + 1] AS step_name,
           if(n < 4, row_count, (SELECT count(*) FROM {deduplicate_sql("customer_records")})) AS row_count,
           CASE WHEN n < 2 THEN 14
                WHEN n = 2 THEN filled
                WHEN n < 7 THEN {count_dense_columns(RECORD_TEXT_COLUMNS + RECORD_NUMERIC_COLUMNS, "customer_records")}
                ELSE {safe_column_count("customer_records")}
                   + if(n >= 12, {count_dense_columns(["signup_date"], "customer_records")}, 0)
                   + if(n >= 13, {count_dense_columns(["age"], "customer_records")}, 0)
                   + if(n >= 14, {count_dense_columns(["revenue"], "customer_records")}, 0) END AS column_count
    FROM range(15) steps(n) JOIN raw ON n = 0 OR raw.row_count > 0"""


def _changes_sql(name: str, change_kind: str, condition: str, values: str) -> str:
    return f"""SELECT record_no, '{name}', {change_kind}, {values}
               FROM {select_finite_values("customer_records")} o JOIN cleaned n USING (record_no) WHERE {condition}"""


_NUMERIC_CHANGES = [
    _changes_sql(
        name,
        f"if(o.{name} IS NULL, 'imputed', 'clipped')",
        f"n.{name} IS NOT NULL AND o.{name} IS DISTINCT FROM n.{name}",
        f"NULL::VARCHAR, NULL::VARCHAR, o.{name}::DOUBLE, n.{name}",
    )
    for name in RECORD_NUMERIC_COLUMNS
]
_IMPUTED_TEXT_CHANGES = [
    _changes_sql(
        name,
        "'imputed'",
        f"o.{name} IS NULL AND n.{name} IS NOT NULL",
        f"NULL, n.{name}, NULL, NULL",
    )
    for name in ("country", "tier")
]
_UNREADABLE_VALUE_CHANGES = [
    _changes_sql(
        name,
        "'unreadable'",
        f"o.{name} IS NOT NULL AND n.{name} IS NULL AND {is_dense(name, 'customer_records')}",
        f"o.{name}, NULL, NULL, NULL",
    )
    for name in ("signup_date", "is_active")
]

REPAIRED_CELLS = f"""
    WITH cleaned AS MATERIALIZED ({CLEANED_RECORDS})
    SELECT * FROM ({union([*_NUMERIC_CHANGES, *_IMPUTED_TEXT_CHANGES, *_UNREADABLE_VALUE_CHANGES])})
        changes(record_no, field_name, change_kind, old_text, new_text, old_number, new_number)"""
