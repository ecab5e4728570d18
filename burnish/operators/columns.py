"""Renaming and dropping columns."""

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from burnish.functions.headers import clean_name, unique_names
from burnish.operators.statistics import MissingCounts, count_missing
from burnish.schema import METADATA_PREFIX, get_existing_columns
from burnish.settings import MISSING_THRESHOLD, PII_NAMES

logger = logging.getLogger(__name__)


def normalize_column_names(
    df: DataFrame, aliased_names: Collection[str] = ()
) -> DataFrame:
    """Rename columns to snake_case.

    Data columns must not gain the metadata prefix, so "# Orders" becomes orders rather than _orders,
    unless the prefixed name is listed in `aliased_names`.
    """

    def normalize_name(name: str) -> str:
        cleaned = clean_name(name)
        if not name.startswith(METADATA_PREFIX) and cleaned not in aliased_names:
            cleaned = cleaned.lstrip(METADATA_PREFIX)
        return cleaned or "unnamed"

    return _rename_columns(df, [normalize_name(name) for name in df.columns])


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Add a numeric suffix to duplicate column names; the first occurrence is unchanged."""
    return _rename_columns(df, unique_names(df.columns))


def apply_column_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename source columns to their canonical names in a single step, so that aliases never chain."""
    return _rename_columns(df, [aliases.get(name, name) for name in df.columns])


def standardize_column_names(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalise and deduplicate column names, then apply aliases. The resulting names are unique."""
    aliases = aliases or {}
    normalized_df = deduplicate_column_names(normalize_column_names(df, aliases))
    return deduplicate_column_names(apply_column_aliases(normalized_df, aliases))


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)


def _drop_columns(df: DataFrame, names: Iterable[str], reason: str) -> DataFrame:
    names = get_existing_columns(df, names)
    if not names:
        return df
    logger.info("removed %s columns: %s", reason, ", ".join(names))
    return df.drop(*names)


def drop_empty_columns(
    df: DataFrame, missing: MissingCounts | None = None
) -> DataFrame:
    """Drop columns in which every value is missing. An empty DataFrame keeps its schema."""
    return _drop_columns(df, (missing or count_missing(df)).empty(), "empty")


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = MISSING_THRESHOLD,
    missing: MissingCounts | None = None,
) -> DataFrame:
    """Drop columns whose fraction of missing values is strictly above `threshold`.

    Only columns counted in `missing` can be dropped, so omit a column from the counts to keep it.
    """
    return _drop_columns(df, (missing or count_missing(df)).above(threshold), "sparse")


def remove_pii_columns(df: DataFrame, extra_names: Iterable[str] = ()) -> DataFrame:
    """Drop the PII columns and any `extra_names`. Names must match exactly."""
    return _drop_columns(df, dict.fromkeys([*PII_NAMES, *extra_names]), "personal-data")
