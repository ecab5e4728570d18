"""Queries for JSON strings and nested columns."""

from pyspark.sql import DataFrame, SparkSession

from burnish.operators import nested
from burnish.queries.inputs import CONTACT_COLUMNS
from burnish.sources.tables import load
from burnish.storage import new_temp_path, save

# Leaf fields of the extras JSON column that downstream consumers rely on, and their types.
EXTRAS_TYPES = {
    "address_city": "string",
    "address_post_code": "string",
    "address_geo_lat": "double",
    "visits": "double",
    "opt_in": "boolean",
    "tags": "array<string>",
}


def detect_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contact columns that contain JSON objects and count the valid objects in each."""
    return nested.profile_json_columns(
        load(spark, data_dir, "crm_contacts"), CONTACT_COLUMNS
    )


def json_leaf_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that flattening `extras` would add, with their JSON types and frequencies."""
    return nested.build_leaf_catalog(
        load(spark, data_dir, "crm_contacts"), "extras", "contact_no"
    )


def flatten_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write contacts with one column per leaf field of `extras` and return the declared fields."""
    flattened = nested.flatten_json(
        load(spark, data_dir, "crm_contacts"), "extras", EXTRAS_TYPES
    )
    written = save(flattened, new_temp_path(spark, "flattened"))
    return written.table.select(
        "contact_no", *[f"extras_{path}" for path in EXTRAS_TYPES]
    )


def flatten_struct_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the `origin` struct of customer updates into top-level columns."""
    updates = load(spark, data_dir, "customer_updates").select(
        "update_id", "customer_id", "origin"
    )
    return nested.flatten_struct(updates, "origin").drop("origin")


def remove_nested_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove PII nested in the contacts' `extras`, which dropping top-level columns would miss."""
    return nested.remove_nested_pii(
        load(spark, data_dir, "crm_contacts").select("contact_no", "extras"), "extras"
    )
