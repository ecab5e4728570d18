"""Resolve contacts into identities by transitive matching on shared keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.contacts import phone_key
from burnish.functions.text import fold
from burnish.matching.components import connected_components
from burnish.operators.groups import add_group_aggregates
from burnish.storage import Scratch


def email_key(email: Column) -> Column:
    """Return the normalised email address, or null if it has no @."""
    return F.when(email.contains("@"), fold(email))


def _build_edges(
    df: DataFrame, row_id: str, keys: Sequence[Column], scratch: Scratch
) -> DataFrame:
    """Return (leader, row) edges linking each key's lowest row id, `leader`, to every other row with that key."""
    row_keys = df.select(
        F.col(row_id).alias("row"), F.posexplode(F.array(*keys)).alias("kind", "key")
    ).dropna()
    # Keys share long prefixes, so a leading hash speeds up the join's sort.
    row_keys = row_keys.withColumn("hash", F.xxhash64("kind", "key"))
    join_cols = ["hash", "kind", "key"]
    id_bounds = row_keys.groupBy(*join_cols).agg(
        F.min("row").alias("leader"), F.max("row").alias("last")
    )
    # Most keys occur in only one row and produce no edges. Materialize the rest so Spark can split a hot key's join.
    shared_keys = scratch.stage(
        id_bounds.where(F.col("leader") != F.col("last")).drop("last")
    ).table
    return (
        row_keys.join(shared_keys.hint("merge"), join_cols)
        .where(F.col("leader") != F.col("row"))
        .select("leader", "row")
    )


def resolve_identities(df: DataFrame, row_id: str, keys: Sequence[Column]) -> DataFrame:
    """Return (`row_id`, identity_no, identity_size) for each row.

    `identity_no` is the lowest `row_id` among the rows transitively linked by equal non-null keys.
    Rows that share a key are linked to the first of them rather than pairwise, so a
    placeholder value shared by millions of rows produces only one edge per row.
    """
    with Scratch(df.sparkSession) as scratch:
        components = connected_components(_build_edges(df, row_id, keys, scratch))
    identities = add_group_aggregates(
        components,
        ["component"],
        "node",
        identity_no=(F.min, F.col("node")),
        identity_size=(F.sum, F.lit(1)),
    )
    return df.join(identities, F.col(row_id) == F.col("node"), "left").select(
        row_id,
        F.coalesce("identity_no", row_id).alias("identity_no"),
        F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
    )


def cluster_contacts(contacts: DataFrame, row_id: str = "contact_no") -> DataFrame:
    """Cluster contacts that share an email or phone number, directly or transitively, into identities."""
    return resolve_identities(
        contacts, row_id, [email_key(F.col("email")), phone_key(F.col("phone"))]
    )
