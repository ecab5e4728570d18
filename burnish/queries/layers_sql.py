"""DuckDB reference SQL for the core layers. The full layers need NFKC normalisation, which DuckDB lacks."""

from burnish.queries.common_sql import (
    RECORD_NUMERIC_COLUMNS,
    RECORD_TEXT_COLUMNS,
    parse_boolean,
    clipped,
    column_mode,
    deduplicate_sql,
    map_columns,
    finite,
    parse_timestamp,
    trimmed,
)
from burnish.queries.jobs_sql import (
    added_column_count,
    clean_records_sql,
    enrich_sql,
    safe_column_count,
)

CORE_BRONZE = f"SELECT * REPLACE ({map_columns(RECORD_TEXT_COLUMNS, trimmed)}, {map_columns(RECORD_NUMERIC_COLUMNS, finite)}) FROM customer_records"

CORE_SILVER = clean_records_sql(trim_first=True)

CORE_GOLD = enrich_sql(CORE_SILVER)

LEVEL_SHAPES = f"""
    WITH silver AS (
        SELECT count(*) AS row_count, {safe_column_count("customer_records")} AS column_count
        FROM {deduplicate_sql("customer_records", trim_first=True)}),
    levels AS (
        SELECT 'bronze' AS level_name, count(*) AS row_count, 14 AS column_count FROM customer_records
        UNION ALL SELECT 'silver', * FROM silver
        UNION ALL SELECT 'gold', row_count, column_count + {added_column_count("customer_records")} FROM silver)
    SELECT 'gold' AS target_level, * FROM levels UNION ALL SELECT 'silver', * FROM levels WHERE level_name <> 'gold'"""


def _null_if_sparse(name: str) -> str:
    return f"if(10 * count({name}) OVER () >= count(*) OVER (), {name}, NULL)"


# Each date is parsed with the first matching format, which assumes the input mixes date formats.
LENIENT_SILVER = f"""
    WITH dense AS (SELECT * REPLACE ({map_columns(RECORD_TEXT_COLUMNS + RECORD_NUMERIC_COLUMNS, _null_if_sparse)}) FROM ({CORE_BRONZE})),
    kept AS (SELECT * FROM dense QUALIFY row_number() OVER (PARTITION BY customer_id, email ORDER BY record_no) = 1),
    clipped AS (SELECT * REPLACE ({map_columns(RECORD_NUMERIC_COLUMNS, lambda name: clipped(name, 2))}) FROM kept),
    filled AS (
        SELECT * REPLACE ({map_columns(RECORD_NUMERIC_COLUMNS, lambda name: f"coalesce({name}, median({name}) OVER ())")},
                          {map_columns(["country", "tier"], lambda name: f"coalesce({name}, {column_mode(name, 'kept')})")})
        FROM clipped)
    SELECT record_no, 'silver' AS level_name, customer_id, lower(email) AS email,
           {parse_timestamp("signup_date", ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy"])} AS signup_date, country, age, revenue,
           {parse_boolean("is_active")} AS is_active, tier, referral_count, satisfaction_score, notes
    FROM filled"""
