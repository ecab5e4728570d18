"""DuckDB SQL for the data repair queries."""

from burnish.queries.common_sql import (
    PROFILE_MEASURES,
    PROFILE_NUMERIC_COLUMNS,
    PROFILE_TEXT_COLUMNS,
    PURCHASES,
    RECORD_NUMERIC_COLUMNS,
    TABLES,
    clipped,
    column_mode,
    map_columns,
    finite,
    count_matching_columns,
    union,
    select_finite_values,
)

_PROFILES = select_finite_values("shop_profiles")
_CLIPPED_COLUMNS = [*PROFILE_MEASURES, "app_minutes", "terms_version"]
_FLAGGED_COLUMNS = (
    "country city age login_count session_minutes credit_balance app_minutes".split()
)
_IMPUTED_COLUMNS = "age login_count session_minutes credit_balance legacy_score".split()


def _column_decision_sql(table: str, name: str) -> str:
    return f"""
        SELECT '{table}' AS input_name, '{name}' AS field_name, count(*) - count({name}) AS null_count,
               null_count / nullif(count(*), 0) AS null_share,
               CASE WHEN null_share = 1 THEN 'empty' WHEN null_share > 0.5 THEN 'sparse' ELSE 'kept' END AS decision
        FROM {select_finite_values(table)}"""


def _violates_range_rule(name: str) -> str:
    return f"""EXISTS (FROM range_rules WHERE field_name = '{name}'
                       AND (p.{name} < min_value AND NOT isnan(min_value) OR p.{name} > max_value))"""


def _impute_sql(strategy: str) -> str:
    def impute_column(name: str) -> str:
        fill_exprs = {
            "median": f"median({name}) OVER ()",
            "mean": f"avg({name}) OVER ()",
            "mode": f"{column_mode(name, _PROFILES)}, 0",
            "constant": "0",
        }
        return f"coalesce(CAST({name} AS DOUBLE), {fill_exprs[strategy]})"

    return f"SELECT profile_no, '{strategy}' AS strategy, {map_columns(_IMPUTED_COLUMNS, impute_column)} FROM {_PROFILES}"


def _fill_with_mode(name: str) -> str:
    return f"coalesce({name}, {column_mode(name, 'customer_records')}, 'unknown')"


COLUMN_DECISIONS = union(
    _column_decision_sql(table, name)
    for table in ("customer_records", "shop_profiles")
    for name in TABLES[table][1] + TABLES[table][2]
)

RECORDS_WITHOUT_PII = f"""
    SELECT * EXCLUDE (ssn, ip_address, notes, fax) REPLACE ({map_columns(RECORD_NUMERIC_COLUMNS, finite)}) FROM customer_records"""

MEASURES_IN_RANGE = f"""
    SELECT profile_no, {map_columns(PROFILE_MEASURES, lambda name: f"if({_violates_range_rule(name)}, NULL, p.{name})")},
           {count_matching_columns(PROFILE_MEASURES, _violates_range_rule)} AS violation_count
    FROM {_PROFILES} p"""

CLIPPED_MEASURES = f"""
    SELECT c.*, {count_matching_columns(_CLIPPED_COLUMNS, lambda name: f"c.{name} <> p.{name}")} AS clipped_count
    FROM (SELECT profile_no, {map_columns(_CLIPPED_COLUMNS, clipped)} FROM {_PROFILES}) c JOIN {_PROFILES} p USING (profile_no)"""

MISSINGNESS_FLAGS = f"""
    SELECT profile_no, {", ".join(f"{name} IS NULL AS {name}_was_missing" for name in _FLAGGED_COLUMNS)},
           {count_matching_columns(PROFILE_TEXT_COLUMNS + PROFILE_NUMERIC_COLUMNS, lambda name: f"{name} IS NULL")} AS missing_count
    FROM {_PROFILES}"""

IMPUTED_MEASURES = union(map(_impute_sql, ("median", "mean", "mode", "constant")))

IMPUTED_TEXT = f"""
    SELECT record_no, customer_id, email, {map_columns(["country", "tier", "notes", "fax"], _fill_with_mode)},
           coalesce(r.tier, 'unassigned') AS tier_constant
    FROM customer_records r"""

HIGH_VALUE_PURCHASES = f"""
    SELECT *, coalesce(CAST(amount AS DOUBLE) >= threshold, false) AS is_high_value
    FROM (SELECT purchase_id, amount, quantile_cont(CAST(amount AS DOUBLE), 0.99) OVER () AS threshold
          FROM {PURCHASES})"""
