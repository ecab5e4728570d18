"""Small jobs that each write a set of related tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from burnish.analytics.dimensions import (
    add_dimension_keys,
    build_date_dimension,
    build_dimension,
)
from burnish.analytics.ledger import deduplicate_purchases
from burnish.functions.text import label_or_unknown
from burnish.operators.quarantine import QuarantineSplit, split_incomplete
from burnish.schema import transform_columns
from burnish.session import run_concurrently
from burnish.settings import REQUIRED_COLUMNS
from burnish.storage import WriteResult, join_path, save

PURCHASE_DIMENSIONS = {
    "customer": "customer_id",
    "channel": "channel",
    "category": "category",
}


def write_with_quarantine(
    df: DataFrame, root: str, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> QuarantineSplit:
    """Overwrite <root>/valid and append incomplete rows, with all columns and a reason, to <root>/quarantine."""
    valid_df, quarantine_df = split_incomplete(df, required_columns)
    write_results = run_concurrently(
        df.sparkSession,
        lambda: save(valid_df, join_path(root, "valid")),
        lambda: save(quarantine_df, join_path(root, "quarantine"), mode="append"),
    )
    return QuarantineSplit(*(result.table for result in write_results))


def write_purchase_star(purchases: DataFrame, root: str) -> dict[str, WriteResult]:
    """Write the ledger as a star schema: <root>/fact_purchase plus customer, channel, category and date dimensions."""
    natural_keys = PURCHASE_DIMENSIONS.values()
    fact_df = transform_columns(
        deduplicate_purchases(purchases, *natural_keys, "purchased_at", "amount"),
        natural_keys,
        label_or_unknown,
    )
    fact_result = save(
        add_dimension_keys(fact_df, PURCHASE_DIMENSIONS, "purchased_at"),
        join_path(root, "fact_purchase"),
    )
    dimensions = {
        f"dim_{name}": build_dimension(fact_result.table, name, key)
        for name, key in PURCHASE_DIMENSIONS.items()
    }
    dimensions["dim_date"] = build_date_dimension(fact_result.table, "purchased_at")
    writes = [
        partial(save, df, join_path(root, name)) for name, df in dimensions.items()
    ]
    return {
        "fact_purchase": fact_result,
        **dict(zip(dimensions, run_concurrently(purchases.sparkSession, *writes))),
    }
