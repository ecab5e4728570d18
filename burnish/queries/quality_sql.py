"""DuckDB SQL for the data quality reports."""

from collections.abc import Iterator

from burnish.queries.common_sql import (
    CONTACT_TEXT_COLUMNS,
    PROFILE_NUMERIC_COLUMNS,
    QUARANTINE_REASON,
    RECORD_NUMERIC_COLUMNS,
    RECORD_TEXT_COLUMNS,
    TABLES,
    is_malformed_email,
    canonical_label,
    trim_upper,
    map_columns,
    trim_lower,
    count_matching_columns,
    tidied,
    parse_timestamp,
    trimmed,
    union,
    unless_token,
    select_finite_values,
)


def _outlier_count_sql(name: str, table: str) -> str:
    outlier_flag_sql = f"SELECT abs({name} - avg({name}) OVER ()) > 3 * stddev_samp({name}) OVER () AS far"
    return f"(SELECT count(*) FROM ({outlier_flag_sql} FROM {select_finite_values(table)}) WHERE far)"


def _iter_finding_queries(table: str) -> Iterator[str]:
    _, text_columns, numeric_columns = TABLES[table]
    columns = text_columns + numeric_columns
    source_sql = select_finite_values(table)

    def finding_sql(
        check: str, field: str, severity: str, count_expr: str, condition: str
    ) -> str:
        return f"""SELECT '{table}' AS input_name, '{check}' AS check_name, '{field}' AS field_name,
                          '{severity}' AS severity, CAST({count_expr} AS BIGINT) AS row_count,
                          ({count_expr}) / count(*) AS row_share
                   FROM {source_sql} HAVING {condition}"""

    def warning_sql(
        check: str, field: str, count_expr: str, threshold: str = "0"
    ) -> str:
        return finding_sql(
            check, field, "warning", count_expr, f"{count_expr} > {threshold}"
        )

    yield finding_sql("empty", "", "error", "NULL", "count(*) = 0")
    if missing_columns := [
        name
        for name in ("country", "customer_id", "email", "signup_date")
        if name not in columns
    ]:
        yield finding_sql(
            "required_columns",
            ",".join(missing_columns),
            "error",
            "NULL",
            "count(*) > 0",
        )
    yield warning_sql(
        "duplicate_rows", "", f"count(*) - count(DISTINCT row({', '.join(columns)}))"
    )
    yield from (
        warning_sql("missing_rate", name, f"count(*) - count({name})", "count(*) / 2")
        for name in columns
    )
    if "email" in columns:
        yield warning_sql(
            "email_format", "email", f"count(*) FILTER ({is_malformed_email('email')})"
        )
    yield from (
        warning_sql("outliers", name, _outlier_count_sql(name, table))
        for name in numeric_columns
    )


def _column_profile_sql(name: str) -> str:
    numeric_expr = (
        f"CAST({name if name in RECORD_NUMERIC_COLUMNS else 'NULL'} AS DOUBLE)"
    )
    return f"""
        SELECT '{name}' AS field_name, replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
               count(*) AS row_count, count({name}) AS filled_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}, {numeric_expr} AS x FROM {select_finite_values("customer_records")})"""


def _latest_details_sql(table: str, id_column: str) -> str:
    country = f"coalesce({canonical_label('latest.country', repr('country'))}, latest.country)"
    return f"""
        SELECT id, lower(email) AS email, {trim_upper(country)} AS country
        FROM (SELECT {TABLES[table][0]} AS position, {tidied(id_column)} AS id, {map_columns(["email", "country"], tidied)}
              FROM {table}) latest
        WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY position DESC) = 1"""


FINDINGS = union(query for table in TABLES for query in _iter_finding_queries(table))

INVALID_EMAILS = f"""
    SELECT source_system, checked_count, coalesce(len(invalid), 0) AS invalid_count,
           invalid[1] AS example_1, invalid[2] AS example_2, invalid[3] AS example_3
    FROM (SELECT source_system, count(email) AS checked_count,
                 list(email ORDER BY contact_no) FILTER ({is_malformed_email("email")}) AS invalid
          FROM crm_contacts GROUP BY 1)"""

OUTLIER_COLUMNS = union(f"""SELECT * FROM (
            SELECT '{name}' AS field_name, count({name}) AS value_count,
                   {_outlier_count_sql(name, "shop_profiles")} AS outlier_count,
                   avg({name}) AS mean_value, stddev_samp({name}) AS std_value
            FROM {select_finite_values("shop_profiles")})
        WHERE outlier_count > 0""" for name in PROFILE_NUMERIC_COLUMNS)

RECORD_PROFILE = union(
    map(_column_profile_sql, RECORD_TEXT_COLUMNS + RECORD_NUMERIC_COLUMNS)
)

RECORD_DESTINATIONS = f"""
    SELECT record_no, customer_id, email, if({QUARANTINE_REASON} IS NULL, 'valid', 'quarantine') AS destination,
           {QUARANTINE_REASON} AS quarantine_reason
    FROM customer_records"""

QUALITY_SCORES = f"""
    SELECT contact_no, {count_matching_columns(CONTACT_TEXT_COLUMNS[:10], lambda name: f"{name} IS NOT NULL")} / 10 AS quality_score,
           concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in CONTACT_TEXT_COLUMNS[:10])}) AS missing_fields
    FROM (SELECT contact_no, {map_columns(CONTACT_TEXT_COLUMNS, unless_token)} FROM crm_contacts)"""

SOURCE_SCORECARD = f"""
    WITH checked AS (
        SELECT source_system, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
               row_number() OVER (PARTITION BY {", ".join(CONTACT_TEXT_COLUMNS)} ORDER BY contact_no) > 1 AS duplicate,
               cust_id || email || signup_date || country IS NULL AS incomplete, {is_malformed_email("email")} AS bad_email,
               signup_date IS NOT NULL AND {parse_timestamp("signup_date")} IS NULL AS bad_date
        FROM (SELECT * REPLACE ({map_columns(CONTACT_TEXT_COLUMNS, tidied)}) FROM crm_contacts))
    SELECT source_system, received_month, count(*) AS row_count, count(*) FILTER (duplicate) AS duplicate_count,
           count(*) FILTER (incomplete) AS incomplete_count, count(*) FILTER (bad_email) AS bad_email_count,
           count(*) FILTER (bad_date) AS bad_date_count,
           avg(if(duplicate OR incomplete OR bad_email OR bad_date, 0, 1)) AS clean_share
    FROM checked GROUP BY 1, 2"""

UNMAPPED_LABELS = f"""
    WITH used AS (
        SELECT field_name, {trim_lower(unless_token("written"))} AS label_text, source_system, received_at
        FROM crm_contacts UNPIVOT (written FOR field_name IN (country, tier)))
    SELECT field_name, label_text, count(*) AS row_count, count(DISTINCT source_system) AS source_count,
           min(received_at) AS first_received_at
    FROM used WHERE label_text IS NOT NULL AND {canonical_label("label_text", "used.field_name")} IS NULL GROUP BY 1, 2"""

SOURCE_COMPARISON = f"""
    WITH compared AS (
        SELECT coalesce(r.id, c.id) AS customer_id, r.id IS NULL AS no_record, c.id IS NULL AS no_contact,
               if(r.id = c.id, r.email IS DISTINCT FROM c.email, NULL) AS email_differs,
               if(r.id = c.id, r.country IS DISTINCT FROM c.country, NULL) AS country_differs
        FROM ({_latest_details_sql("customer_records", "customer_id")}) r
        FULL JOIN ({_latest_details_sql("crm_contacts", "cust_id")}) c ON r.id = c.id)
    SELECT customer_id,
           CASE WHEN no_contact THEN 'only_records' WHEN no_record THEN 'only_contacts'
                WHEN email_differs OR country_differs THEN 'different' ELSE 'same' END AS status,
           email_differs, country_differs
    FROM compared"""


def _latest_update_value_sql(name: str) -> str:
    return f"""(
        SELECT id, update_id, offered
        FROM (SELECT *, {trimmed("customer_id")} AS id, {trimmed(name)} AS offered FROM customer_updates)
        WHERE id <> '' AND offered <> ''
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""


REPLAYED_RECORDS = f"""
    WITH filled AS (
        SELECT record_no, customer_id, coalesce(r.email, e.offered) AS email, signup_date,
               coalesce(r.country, c.offered) AS country,
               e.update_id AS email_update_id, c.update_id AS country_update_id
        FROM customer_records r
        LEFT JOIN {_latest_update_value_sql("email")} e ON e.id = if(r.email IS NULL, {trimmed("r.customer_id")}, NULL)
        LEFT JOIN {_latest_update_value_sql("country")} c ON c.id = if(r.country IS NULL, {trimmed("r.customer_id")}, NULL))
    SELECT *, CASE WHEN {QUARANTINE_REASON} IS NOT NULL THEN 'held'
                   WHEN coalesce(email_update_id, country_update_id) IS NULL THEN 'valid'
                   ELSE 'released' END AS outcome,
           {QUARANTINE_REASON} AS quarantine_reason
    FROM filled"""
