"""Customer deduplication and reconciliation between two sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.text import SPACE_CLASS
from burnish.operators.groups import first_per_group, last_per_group
from burnish.operators.labels import standardize_labels
from burnish.operators.text import (
    normalize_country,
    normalize_email,
    clean_text,
    trim_text,
)

_COMPARED_COLUMNS = ("email", "country")


def has_customer_id() -> Column:
    """Return whether customer_id is non-null and not blank. The result is never null."""
    return F.col("customer_id").isNotNull() & F.col("customer_id").rlike(
        f"[^{SPACE_CLASS}]"
    )


def filter_valid_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank customer_id and trim the remaining IDs."""
    return trim_text(df.where(has_customer_id()), ["customer_id"])


def distinct_customer_ids(records: DataFrame) -> DataFrame:
    """Return the distinct valid customer IDs in an export."""
    return filter_valid_customer_ids(records).select("customer_id").distinct()


def get_first_records(
    records: DataFrame, columns: Sequence[str], row_id: str = "record_no"
) -> DataFrame:
    """Return customer_id and `columns` from each customer's first record, ordered by `row_id`."""
    valid_df = filter_valid_customer_ids(records).select(
        "customer_id", row_id, *columns
    )
    return first_per_group(valid_df, ["customer_id"], [row_id]).drop(row_id)


def _get_latest_details(
    df: DataFrame, row_id: str, labels: DataFrame, alias: str
) -> DataFrame:
    valid_df = clean_text(df.select(row_id, "customer_id", *_COMPARED_COLUMNS)).dropna(
        subset=["customer_id"]
    )
    latest_df = standardize_labels(
        last_per_group(valid_df, ["customer_id"], [row_id]), labels, ["country"]
    )
    return normalize_country(normalize_email(latest_df)).select(
        "customer_id", F.struct(*_COMPARED_COLUMNS).alias(alias)
    )


def compare_customers(
    records: DataFrame, contacts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Reconcile two sources by customer_id, flagging unmatched IDs and differences in the latest email or country."""
    joined_df = _get_latest_details(records, "record_no", labels, "record").join(
        _get_latest_details(contacts, "contact_no", labels, "contact"),
        "customer_id",
        "full",
    )
    record = F.col("record")
    contact = F.col("contact")
    status = (
        F.when(contact.isNull(), "only_records")
        .when(record.isNull(), "only_contacts")
        .when(record == contact, "same")
        .otherwise("different")
    )
    in_both = record.isNotNull() & contact.isNotNull()
    differences = [
        F.when(in_both, ~record[c].eqNullSafe(contact[c])).alias(f"{c}_differs")
        for c in _COMPARED_COLUMNS
    ]
    return joined_df.select("customer_id", status.alias("status"), *differences)
