"""Flag and impute missing values. NaN and infinite values are treated as missing."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from burnish.functions.numbers import finite
from burnish.functions.text import UNKNOWN
from burnish.operators.distribution import Distribution
from burnish.operators.statistics import compute_modes, count_missing, compute_moments
from burnish.schema import (
    FLOATING_TYPES,
    data_columns,
    get_numeric_columns,
    get_existing_columns,
    transform_columns,
    get_string_columns,
    finite_or_null,
)
from burnish.session import run_concurrently
from burnish.settings import Settings

IMPUTATION_STRATEGIES = ("median", "mean", "mode", "constant")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that missing values have a single representation."""
    return transform_columns(df, data_columns(df, of_type=FLOATING_TYPES), finite)


def missing_flag_name(name: str) -> str:
    """Return the name of a column's missingness flag."""
    return f"{name}_was_missing"


def add_missingness_flags(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add <name>_was_missing flags, by default for columns with missing values. Existing flags are preserved."""
    target_columns = count_missing(df).above(0) if columns is None else columns
    unflagged_columns = [
        name
        for name in data_columns(df)
        if name in target_columns and missing_flag_name(name) not in df.columns
    ]
    return df.withColumns(
        {
            missing_flag_name(name): finite_or_null(df, name).isNull()
            for name in unflagged_columns
        }
    )


def numeric_fills(
    df: DataFrame, columns: Sequence[str], strategy: str = "median", constant: Any = 0
) -> dict[str, Any]:
    """Compute each numeric column's fill value. An all-missing column has no median or mean, and its mode is 0."""
    if strategy == "median":
        return {
            name: median
            for name, (median,) in Distribution(df, columns).quantiles([0.5]).items()
        }
    if strategy == "mean":
        return {
            name: moments.mean for name, moments in compute_moments(df, columns).items()
        }
    if strategy == "mode":
        return {name: value or 0 for name, value in compute_modes(df, columns).items()}
    if strategy == "constant":
        return dict.fromkeys(columns, constant)
    raise ValueError(
        f"unknown strategy {strategy!r}; use one of {', '.join(IMPUTATION_STRATEGIES)}"
    )


def compute_text_fill_values(
    df: DataFrame, columns: Sequence[str], constant: str | None = None
) -> dict[str, str]:
    """Compute each string column's fill value: `constant` if given, otherwise its mode, falling back to "unknown"."""
    if constant is not None:
        return dict.fromkeys(columns, constant)
    return {
        name: UNKNOWN if value is None else value
        for name, value in compute_modes(df, columns).items()
    }


def fill_missing(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Replace missing values with each column's fill value.

    An integer column stays integral for a whole-number fill value and is widened for a fractional one.
    """
    fill_exprs = {}
    for name in get_existing_columns(df, fills):
        fill_value = fills[name]
        data_type = df.schema[name].dataType
        if (
            isinstance(data_type, IntegralType)
            and fill_value is not None
            and fill_value % 1 == 0
            and abs(fill_value) < 2**63
        ):
            fill_value = int(fill_value)
        fill_exprs[name] = F.coalesce(finite_or_null(df, name), F.lit(fill_value))
    return df.withColumns(fill_exprs)


def impute_missing(
    df: DataFrame,
    strategy: str = "median",
    fill_value: Any = None,
    columns: Sequence[str] | None = None,
    identifiers: Collection[str] = tuple(Settings().identifiers),
) -> DataFrame:
    """Impute numeric columns using `strategy` and string columns using the mode, skipping `identifiers` by default.

    `fill_value` overrides the mode for string columns. If numeric, it is also the value used
    by the "constant" strategy.
    """
    incomplete_columns = count_missing(
        df,
        (
            data_columns(df, identifiers)
            if columns is None
            else get_existing_columns(df, columns)
        ),
    ).above(0)
    numeric_columns = [
        name for name in get_numeric_columns(df) if name in incomplete_columns
    ]
    string_columns = [
        name for name in get_string_columns(df) if name in incomplete_columns
    ]
    constant = 0 if fill_value is None or isinstance(fill_value, str) else fill_value
    numeric_fill_values, string_fill_values = run_concurrently(
        df.sparkSession,
        lambda: numeric_fills(df, numeric_columns, strategy, constant),
        lambda: compute_text_fill_values(
            df, string_columns, None if fill_value is None else str(fill_value)
        ),
    )
    return fill_missing(df, numeric_fill_values | string_fill_values)
