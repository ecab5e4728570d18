"""DuckDB reference SQL for the file queries. The landing files themselves cannot be parsed in SQL."""

from burnish.queries.common_sql import map_columns, finite


def _null_if_empty(name: str) -> str:
    return f"nullif({name}, '')"


RECORDS_THROUGH_CSV = f"""
    SELECT record_no, {map_columns(["customer_id", "email", "signup_date", "country"], _null_if_empty)}, age,
           {finite("revenue")} AS revenue, {map_columns(["is_active", "tier", "notes"], _null_if_empty)}
    FROM customer_records"""
