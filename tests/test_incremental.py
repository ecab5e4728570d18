"""Tests that merges, refreshes and streams match the batch result regardless of input batching or replays."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from burnish.plans.customer_changes import CustomerTable
from burnish.plans.monthly_totals import MonthlyTotals
from burnish.queries import changes_sql, streams, streams_sql
from burnish.sources.tables import SCHEMAS, load, get_table_path
from burnish.streaming import current, ingest
from burnish.streaming.runtime import StreamTarget, read_parquet_stream
from tests.helpers import assert_matches_sql, assert_rows, parametrize_queries, values

STREAMS = {
    streams.stream_quarantine: ("customer_records", streams_sql.ROUTED_RECORDS_SQL),
    streams.stream_deduplicate: ("purchases", streams_sql.UNIQUE_PURCHASES_SQL),
    streams.stream_frozen_repair: (
        "customer_updates",
        streams_sql.REPAIRED_UPDATES_SQL,
    ),
    streams.stream_most_complete_contact: (
        "crm_contacts",
        streams_sql.MOST_COMPLETE_CONTACTS_SQL,
    ),
    streams.stream_daily_aggregates: ("purchases", streams_sql.DAILY_TOTALS_SQL),
    streams.stream_customer_upsert: ("customer_updates", changes_sql.LATEST_UPDATES),
    streams.stream_lifetime_value: ("purchases", streams_sql.CUSTOMER_TOTALS_SQL),
    streams.stream_quality_monitor: ("crm_contacts", streams_sql.MISSING_RATES_SQL),
    streams.stream_bronze_ingest: ("crm_contacts", None),
}


def _list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


@parametrize_queries(*STREAMS)
def test_stream_recovers_from_crash_and_handles_out_of_order_data(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    name, sql = STREAMS[query]
    rows = pq.read_table(get_table_path(sample_dir, name))
    input_dir = tmp_path / "inbox"
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    monkeypatch.setattr(
        streams,
        "_arrivals",
        lambda *_: read_parquet_stream(
            spark, input_dir, SCHEMAS[name], files_per_batch=1
        ),
    )
    monkeypatch.setattr(
        streams, "_target", lambda _: StreamTarget(str(tmp_path / "out"))
    )

    input_dir.mkdir()
    pq.write_table(rows.take(shuffled_indices[::3]), input_dir / "0.parquet")
    query(spark, sample_dir)
    # Delete the commit log entries to replay the micro-batch, simulating a crash between write and commit.
    commits = list(tmp_path.glob("out/checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    for part in (1, 2):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )

    result = query(spark, sample_dir)
    assert_matches_sql(
        result if sql else result.select("contact_no"),
        sample_dir,
        sql or f"SELECT #1 FROM {name}",
    )


def test_frozen_statistics_persist_across_restarts(spark, table, tmp_path):
    schema = "id int, revenue double"
    input_dir = str(tmp_path / "inbox")
    for row_id, history in enumerate([[1.0, 3.0], [100.0]]):
        table(schema, (row_id, None)).write.mode("append").parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, schema)
        target = StreamTarget(str(tmp_path / "out"))
        repaired_df = ingest.repair_stream(
            stream_df, table("revenue double", *history), target, "id"
        ).result()
    assert values(repaired_df, "revenue") == [2.0, 2.0]


def test_running_monitor_clears_warning_when_missing_rate_drops(spark, table, tmp_path):
    schema = "source_file string, email string"
    input_dir = tmp_path / "inbox"
    warnings = []
    input_dir.mkdir()
    target = StreamTarget(str(tmp_path / "out"), interval="100 milliseconds")
    monitor = current.monitor_missing_rates(
        read_parquet_stream(spark, input_dir, schema), target, ["email"]
    )
    try:
        for email in ("n/a", "a@example.org"):
            table(schema, ("f", email)).write.mode("append").parquet(str(input_dir))
            monitor.query.processAllAvailable()
            warnings += values(monitor.read(), "is_warning")
    finally:
        monitor.query.stop()
    assert warnings == [True, False]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_merge_is_idempotent_and_independent_of_batching(spark, sample_dir, tmp_path):
    target = CustomerTable(spark, str(tmp_path))
    updates_df = load(spark, sample_dir, "customer_updates")
    target.start_from(load(spark, sample_dir, "customer_records"))
    for remainder in (2, 0, 1):
        assert target.merge(updates_df.where(f"update_id % 3 = {remainder}")) > 0
    version = target.customers.next_version()
    assert target.merge(updates_df) == 0 and target.customers.next_version() == version

    merged_df = (
        target.customers.read()
        .withColumnRenamed("update_id", "last_update_id")
        .drop("changed_at")
    )
    assert_matches_sql(merged_df, sample_dir, changes_sql.MERGED_CUSTOMERS)
    missing_id_sql = "SELECT DISTINCT update_id FROM customer_updates WHERE coalesce(trim(customer_id), '') = ''"
    assert_matches_sql(
        target.quarantine.read().select("update_id"), sample_dir, missing_id_sql
    )


def test_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, tmp_path
):
    def make_purchases(*rows):
        schema = "purchase_id bigint, customer_id string, purchased_at timestamp_ntz, amount decimal(12,2)"
        return table(
            schema,
            *[
                (purchase_id, "K1", datetime(2024, month, 9), Decimal(5))
                for purchase_id, month in rows
            ],
        )

    totals = MonthlyTotals(spark, str(tmp_path))
    january_partition = tmp_path / "totals/month_start=2024-01-01"
    first_df = make_purchases((1, 1), (2, 2), (2, 2))
    second_df = make_purchases((1, 1), (3, 2), (4, 3))
    totals.load(first_df, 1)
    files_before = _list_parquet_files(january_partition)
    totals.load(second_df, 2)
    assert files_before and files_before == _list_parquet_files(january_partition)
    for batch_df, load_no in ((second_df, 2), (first_df, 1), (second_df, 3)):
        totals.load(batch_df, load_no)
    expected = [(1, 1, 1, 5, 0, False), (2, 2, 1, 10, 1, True), (3, 1, 1, 5, 1, False)]
    assert_rows(
        totals.read(),
        [(date(2024, month, 1), *metrics) for month, *metrics in expected],
    )
