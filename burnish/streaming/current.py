"""Streaming jobs that upsert into keyed tables.

These jobs use no watermark, so late rows are always processed and a future-dated row cannot
cause others to be dropped. Each micro-batch writes only the keys that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.analytics.ledger import total_amount
from burnish.functions.text import label_or_unknown, match_key
from burnish.operators.duplicates import count_non_null
from burnish.operators.groups import first_per_group
from burnish.operators.text import null_tokens
from burnish.plans.customer_changes import CustomerTable
from burnish.settings import MISSING_THRESHOLD
from burnish.streaming.runtime import StreamOutput, StreamTarget


def upsert_customers(updates: DataFrame, target: StreamTarget) -> StreamOutput:
    """Upsert each customer's latest record into <root>/customers. The target table is the only state."""
    table = CustomerTable(updates.sparkSession, target.root)
    return StreamOutput(
        target.for_each_batch(updates, "customers", table.merge), table.customers.read
    )


def track_most_complete_contacts(
    contacts: DataFrame, target: StreamTarget, columns: Sequence[str]
) -> StreamOutput:
    """Maintain the contact count and the contact with the most non-null `columns` for each email."""
    cleaned_df = null_tokens(contacts, columns).dropna(subset=["email"])
    scored_df = cleaned_df.select(
        match_key(F.col("email")).alias("email_key"),
        "contact_no",
        count_non_null(cleaned_df, columns).alias("completeness"),
    )
    most_complete_df = first_per_group(
        scored_df,
        ["email_key"],
        [-F.col("completeness"), "contact_no"],
        contact_count=F.count("*"),
    )
    return target.upsert(most_complete_df, "best_contacts", ["email_key"])


def track_daily_totals(purchases: DataFrame, target: StreamTarget) -> StreamOutput:
    """Maintain the purchase count, total amount and late booking count per day and channel."""
    deduplicated_df = purchases.dropna(subset=["purchased_at"]).dropDuplicates(
        ["purchase_id"]
    )
    totals_df = deduplicated_df.groupBy(
        F.to_date("purchased_at").alias("purchase_date"),
        label_or_unknown(F.col("channel")).alias("channel"),
    ).agg(
        F.count("*").alias("purchase_count"),
        total_amount().alias("total_amount"),
        F.count_if(F.expr("booked_at - purchased_at > INTERVAL 24 HOURS")).alias(
            "late_count"
        ),
    )
    return target.upsert(totals_df, "daily_totals", ["purchase_date", "channel"])


def track_lifetime_value(purchases: DataFrame, target: StreamTarget) -> StreamOutput:
    """Maintain each customer's purchase count, total spend, and first and last purchase timestamps."""
    deduplicated_df = purchases.dropna(subset=["customer_id"]).dropDuplicates(
        ["purchase_id"]
    )
    totals_df = deduplicated_df.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        total_amount().alias("total_amount"),
        F.min("purchased_at").alias("first_purchased_at"),
        F.max("purchased_at").alias("last_purchased_at"),
    )
    return target.upsert(totals_df, "lifetime_value", ["customer_id"])


def monitor_missing_rates(
    contacts: DataFrame,
    target: StreamTarget,
    columns: Sequence[str],
    threshold: float = MISSING_THRESHOLD,
) -> StreamOutput:
    """Maintain the missing-value rate per source file and column, flagging rates above `threshold`."""
    unpivoted_df = null_tokens(contacts, columns).unpivot(
        "source_file", list(columns), "field_name", "value"
    )
    row_count = F.count("*")
    missing_count = F.count_if(F.col("value").isNull())
    metrics_df = unpivoted_df.groupBy("source_file", "field_name").agg(
        row_count.alias("row_count"),
        missing_count.alias("missing_count"),
        (missing_count / row_count).alias("missing_share"),
        (missing_count / row_count > threshold).alias("is_warning"),
    )
    return target.upsert(metrics_df, "missing_rates", ["source_file", "field_name"])
