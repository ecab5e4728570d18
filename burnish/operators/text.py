"""Text standardisation operators. All are projections and also support streaming DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.functions.contacts import international_phone
from burnish.functions.numbers import parse_money
from burnish.functions.text import (
    NULL_TOKENS,
    blank_controls,
    fold,
    nfkc,
    null_if_token,
    repair,
    trim,
)
from burnish.schema import transform_columns, get_string_columns


def _resolve_text_columns(
    df: DataFrame, columns: Sequence[str] | None
) -> Sequence[str]:
    return get_string_columns(df) if columns is None else columns


def trim_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace. Defaults to all string columns."""
    return transform_columns(df, _resolve_text_columns(df, columns), trim)


def normalize_unicode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply Unicode NFKC normalisation so that equivalent strings compare equal."""
    return transform_columns(df, _resolve_text_columns(df, columns), nfkc)


def replace_control_characters(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace each control character, except tab and line feed, with a space."""
    return transform_columns(df, _resolve_text_columns(df, columns), blank_controls)


def null_tokens(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return transform_columns(
        df, _resolve_text_columns(df, columns), lambda text: null_if_token(text, tokens)
    )


def standardize_text(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Normalise Unicode, replace control characters, trim, then replace `tokens` with null."""
    columns = _resolve_text_columns(df, columns)
    return transform_columns(
        transform_columns(df, columns, repair),
        columns,
        lambda text: null_if_token(text, tokens, is_trimmed=True),
    )


def clean_text(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Trim whitespace, then replace `tokens` with null."""
    columns = _resolve_text_columns(df, columns)
    return transform_columns(
        trim_text(df, columns),
        columns,
        lambda text: null_if_token(text, tokens, is_trimmed=True),
    )


def normalize_email(df: DataFrame, name: str = "email") -> DataFrame:
    """Trim and lower-case email addresses."""
    return transform_columns(df, [name], fold)


def normalize_country(df: DataFrame, name: str = "country") -> DataFrame:
    """Trim and upper-case country codes."""
    return transform_columns(df, [name], lambda code: F.upper(trim(code)))


def normalize_phones(
    df: DataFrame, columns: Iterable[str] = ("phone",), country_code: str = "+1"
) -> DataFrame:
    """Normalise phone numbers to an E.164-like format."""
    return transform_columns(
        df,
        columns,
        lambda phone: international_phone(phone.cast("string"), country_code),
    )


def parse_currency(df: DataFrame, columns: Iterable[str] = ("revenue",)) -> DataFrame:
    """Parse currency strings into numbers. Numeric columns are left unchanged."""
    return transform_columns(
        df, [name for name in columns if name in get_string_columns(df)], parse_money
    )
