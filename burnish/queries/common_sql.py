"""DuckDB fragments that the SQL statements of the queries share.

They repeat the library's constants on purpose, so that a mistake there cannot hide in both.
"""

from collections.abc import Callable, Iterable

RECORD_TEXT_COLUMNS = "customer_id email signup_date country is_active tier ssn ip_address notes fax".split()
RECORD_NUMERIC_COLUMNS = "age revenue referral_count satisfaction_score".split()
PROFILE_TEXT_COLUMNS = ["country", "city"]
PROFILE_MEASURES = """age membership_years login_count session_minutes pages_per_session cart_abandon_rate
                      service_calls credit_balance""".split()
PROFILE_NUMERIC_COLUMNS = [
    *PROFILE_MEASURES,
    "app_minutes",
    "terms_version",
    "legacy_score",
    "churned",
]
CONTACT_TEXT_COLUMNS = """cust_id full_name email mobile signup_date country age revenue is_active tier extras
                  credit_card notes""".split()

# Each table's row id, text columns and numeric columns.
TABLES = {
    "customer_records": ("record_no", RECORD_TEXT_COLUMNS, RECORD_NUMERIC_COLUMNS),
    "shop_profiles": ("profile_no", PROFILE_TEXT_COLUMNS, PROFILE_NUMERIC_COLUMNS),
    "crm_contacts": ("contact_no", CONTACT_TEXT_COLUMNS, []),
}

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
PURCHASES = "(SELECT DISTINCT * FROM purchases)"
TOTAL_AMOUNT = "CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2))"


def map_columns(names: Iterable[str], expression: Callable[[str], str]) -> str:
    """A select list that replaces each column by an expression of it."""
    return ", ".join(f"{expression(name)} AS {name}" for name in names)


def count_matching_columns(
    names: Iterable[str], condition: Callable[[str], str]
) -> str:
    """The number of columns that meet a condition."""
    return (
        "CAST("
        + " + ".join(f"if({condition(name)}, 1, 0)" for name in names)
        + " AS INTEGER)"
    )


def union(selects: Iterable[str]) -> str:
    """The rows of all statements."""
    return " UNION ALL ".join(f"({select})" for select in selects)


def trimmed(text: str) -> str:
    """Text without outer Unicode white space."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trim_lower(text: str) -> str:
    """Trimmed, lower-case text."""
    return f"lower({trimmed(text)})"


def trim_upper(text: str) -> str:
    """Trimmed, upper-case text. DuckDB alone would not expand the letters that become two."""
    return f"upper(replace(replace(replace({trimmed(text)}, 'ß', 'ss'), 'ﬁ', 'fi'), 'ﬂ', 'fl'))"


def normalize_key(text: str) -> str:
    """Folded text with single inner spaces; empty for null."""
    return f"coalesce(regexp_replace({trim_lower(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g'), '')"


def label_of(text: str) -> str:
    """Folded text, or "unknown"."""
    return f"coalesce(nullif({trim_lower(text)}, ''), 'unknown')"


def unless_token(text: str) -> str:
    """Text, or null if it spells a missing value."""
    return f"CASE WHEN {trim_lower(text)} NOT IN ('', 'null', 'none', 'nan', 'n/a') THEN {text} END"


def tidied(text: str) -> str:
    """Trimmed text, or null if it spells a missing value."""
    return trimmed(unless_token(text))


def finite(number: str) -> str:
    """A number, or null for NaN and infinity."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def number_of(text: str) -> str:
    """Trimmed decimal text as a finite double."""
    is_decimal = (
        rf"regexp_full_match({trimmed(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_decimal} THEN {finite(f'TRY_CAST({trimmed(text)} AS DOUBLE)')} END"


def parse_boolean(text: str) -> str:
    """A spelling of yes or no as a boolean."""
    return f"""CASE WHEN {trim_lower(text)} IN ('true', 'yes', '1', 'y', 't') THEN true
                    WHEN {trim_lower(text)} IN ('false', 'no', '0', 'n', 'f') THEN false END"""


# Each date format as a regular expression and for strptime.
DATE_FORMATS = {
    "yyyy-M-d": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "M-d-yyyy": (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
}
_EXTRA_DATE_FORMATS = {"M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")}


def parse_date(text: str, date_format: str) -> str:
    """Already trimmed text read in one format."""
    shape, pattern = (DATE_FORMATS | _EXTRA_DATE_FORMATS)[date_format]
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') AND year({parsed}) > 0 THEN {parsed} END"


def parse_timestamp(text: str, formats: Iterable[str] = tuple(DATE_FORMATS)) -> str:
    """Text in any date format, or an ISO date-time, as a UTC timestamp."""
    iso = r"""CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                    AND NOT starts_with(t, '0000')
        THEN try_strptime(replace(t[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(regexp_extract(t, '\.(\d+)', 1), 6, '0') AS BIGINT))
           - if(regexp_matches(t, '[+-]\d\d:\d\d$'),
                to_minutes(CAST(t[-6:-4] AS BIGINT) * 60 + CAST(t[-6] || t[-2:] AS BIGINT)), to_minutes(0)) END"""
    attempts = ", ".join(parse_date("t", date_format) for date_format in formats)
    return (
        f"list_transform([{trimmed(text)}], lambda t: coalesce({attempts}, {iso}))[1]"
    )


def days_until(time: str, as_of: str = "2025-01-01") -> str:
    """Whole 24-hour days, rounded down."""
    return f"CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us({time})) / 86400e6) AS BIGINT)"


def is_malformed_email(text: str) -> str:
    """Whether an address is present and malformed."""
    return rf"coalesce(NOT regexp_full_match({text}, '[\pL\pN_.+-]+@[\pL\pN_-]+\.[a-zA-Z]{{2,}}'), false)"


def canonical_label(text: str, field: str) -> str:
    """The label that the label maps give for a value, or null."""
    return f"""(SELECT m.canonical_label FROM label_maps m
                WHERE m.field_name = {field} AND {trim_lower("m.source_label")} = {trim_lower(text)}
                ORDER BY m.entry_no DESC LIMIT 1)"""


def column_mode(name: str, table: str) -> str:
    """A column's most frequent value; the smallest on a tie."""
    return f"(SELECT {name} FROM {table} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def clipped(name: str, deviations: int = 3) -> str:
    """A column clamped to some deviations around its mean."""
    lower, upper = (
        f"avg({name}) OVER () {sign} {deviations} * stddev_samp({name}) OVER ()"
        for sign in "-+"
    )
    return f"CASE WHEN {name} < {lower} THEN {lower} WHEN {name} > {upper} THEN {upper} ELSE {name} END"


def select_finite_values(table: str) -> str:
    """A table's row id and data columns, with non-finite numbers as null."""
    row_id, text, numbers = TABLES[table]
    return f"(SELECT {', '.join([row_id, *text, *(map_columns([name], finite) for name in numbers)])} FROM {table})"


def is_dense(name: str, table: str) -> str:
    """Whether a column of `table` survives the drop of sparse columns."""
    return f"(SELECT 2 * count({name}) >= count(*) FROM {select_finite_values(table)})"


def count_dense_columns(names: Iterable[str], table: str) -> str:
    """How many of the columns survive the drop of sparse columns."""
    return count_matching_columns(names, lambda name: is_dense(name, table))


def deduplicate_sql(table: str, trim_first: bool = False) -> str:
    """The first of equal rows, with sparse columns nulled before the comparison."""
    row_id, text, numbers = TABLES[table]

    def compared(name: str) -> str:
        return f"CASE WHEN {is_dense(name, table)} THEN {trimmed(name) if trim_first and name in text else name} END"

    return f"""(SELECT min({row_id}) AS {row_id}, * EXCLUDE ({row_id})
                FROM (SELECT {row_id}, {map_columns(text + numbers, compared)} FROM {select_finite_values(table)}) GROUP BY ALL)"""


def clip_and_impute_sql(
    table: str, filled_text: list[str], trim_first: bool = False
) -> str:
    """`deduplicated`, then trimmed, clipped and filled."""
    row_id, text, numbers = TABLES[table]
    return f"""(
        WITH clipped AS (
            SELECT {row_id}, {map_columns(text, trimmed)}, {map_columns(numbers, clipped)} FROM {deduplicate_sql(table, trim_first)})
        SELECT * REPLACE ({map_columns(numbers, lambda name: f"coalesce({name}, median({name}) OVER ())")},
                          {map_columns(filled_text, lambda name: f"coalesce({name}, {column_mode(name, 'clipped')})")})
        FROM clipped)"""


AGE_BUCKET = """CASE WHEN age < 0 THEN NULL WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
                     WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64'
                     WHEN age < 120 THEN '65+' END"""

QUARANTINE_REASON = """nullif(concat_ws('; ',
    if(customer_id IS NULL, 'missing customer_id', NULL), if(email IS NULL, 'missing email', NULL),
    if(signup_date IS NULL, 'missing signup_date', NULL), if(country IS NULL, 'missing country', NULL)), '')"""

FIRST_RECORDS = f"""(
    SELECT * REPLACE ({trimmed("customer_id")} AS customer_id) FROM customer_records r
    WHERE {trimmed("r.customer_id")} <> ''
    QUALIFY row_number() OVER (PARTITION BY {trimmed("r.customer_id")} ORDER BY record_no) = 1)"""
