"""Deduplication and identity resolution queries."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.matching.identities import cluster_contacts
from burnish.matching.probabilistic import match_contacts
from burnish.matching.similar_names import find_one_edit_pairs
from burnish.operators.duplicates import (
    count_non_null,
    drop_duplicate_rows,
    keep_most_complete,
    removed_count_name,
)
from burnish.operators.groups import add_group_aggregates
from burnish.operators.text import null_tokens
from burnish.queries.inputs import CONTACT_COLUMNS, CONTACT_SETTINGS, RECORD_SETTINGS
from burnish.sources.tables import load
from burnish.storage import new_temp_path, report, save, stage


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer records without exact duplicates and return each first occurrence with its copy count."""
    records_df = load(spark, data_dir, "customer_records")
    deduped_df = drop_duplicate_rows(
        records_df, row_ids=RECORD_SETTINGS.row_ids, count_as="copy_count"
    )
    return save(deduped_df, new_temp_path(spark, "distinct")).table.select(
        "record_no", "customer_id", "email", "copy_count"
    )


def keep_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first row by purchase ID, with the number of rows dropped."""
    deduped_df = drop_duplicate_rows(
        load(spark, data_dir, "purchases"),
        ["customer_id"],
        ["purchase_id"],
        count_as="rows",
    )
    return deduped_df.withColumn("dropped_count", F.col("rows") - 1).drop("rows")


def resolve_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete contact per email, then per name and phone. Report the number of rows removed per key."""
    key_groups = (("email",), ("full_name", "mobile"))
    contacts_df = null_tokens(
        load(spark, data_dir, "crm_contacts").select("contact_no", *CONTACT_COLUMNS)
    )
    removed_count_cols = [removed_count_name(group) for group in key_groups]
    deduped_df = keep_most_complete(
        contacts_df, key_groups, CONTACT_SETTINGS.row_ids, count_removed=True
    ).select(
        "contact_no",
        "cust_id",
        "full_name",
        "email",
        "mobile",
        count_non_null(contacts_df, CONTACT_COLUMNS).alias("completeness"),
        *removed_count_cols,
    )
    staged = stage(
        deduped_df,
        {
            " and ".join(group): F.sum(name)
            for group, name in zip(key_groups, removed_count_cols)
        },
    )
    report(
        spark,
        "removed_rows",
        {key: row_count or 0 for key, row_count in staged.metrics.items()},
    )
    return staged.table.drop(*removed_count_cols)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts into identities by transitive matches on email and phone."""
    return cluster_contacts(
        load(spark, data_dir, "crm_contacts").withColumnRenamed("mobile", "phone")
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of contact names at edit distance 1, with the contacts for each name."""
    return find_one_edit_pairs(load(spark, data_dir, "crm_contacts"), "full_name")


def learned_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts into identities by probabilistic matching and save the learned match weights.

    `merged_into` references the identity's most complete contact. Customer IDs are not used for matching.
    """
    contacts_df = load(spark, data_dir, "crm_contacts")
    identities_df, model = match_contacts(
        contacts_df.withColumnRenamed("mobile", "phone")
    )
    report(spark, "match_weights", asdict(model))
    normalized_df = null_tokens(contacts_df, CONTACT_COLUMNS)
    ranks_df = normalized_df.select(
        "contact_no",
        F.struct(-count_non_null(normalized_df, CONTACT_COLUMNS), "contact_no").alias(
            "rank"
        ),
    )
    ranked_df = identities_df.join(ranks_df, "contact_no")
    merged_df = add_group_aggregates(
        ranked_df, ["identity_no"], "contact_no", best=(F.min, F.col("rank"))
    )
    return merged_df.select(
        *identities_df.columns, F.col("best.contact_no").alias("merged_into")
    )
