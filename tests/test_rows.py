"""Tests for deduplication, quarantine, lineage, ordered groups and connected components."""

import math
import random
from datetime import datetime
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from burnish.matching.components import connected_components
from burnish.operators.duplicates import drop_duplicate_rows, keep_most_complete
from burnish.operators.groups import OrderedGroups, add_group_aggregates
from burnish.operators.lineage import add_lineage
from burnish.operators.quarantine import split_incomplete
from tests.brute_force import components
from tests.helpers import assert_rows, values


def test_only_exact_duplicates_are_dropped(table):
    rows = [
        (1, "a", None),
        (1, "a", math.nan),
        (1, "A", None),
        (2, None, 0.0),
        (2, None, -0.0),
        (2, "", 0.0),
    ]
    assert drop_duplicate_rows(table("id int, v string, x double", *rows)).count() == 4


def test_rows_without_data_columns_are_all_duplicates(table):
    assert_rows(
        drop_duplicate_rows(table("n int", 2, 1), row_ids=["n"], count_as="copies"),
        [(1, 2)],
    )
    assert drop_duplicate_rows(table("n int"), row_ids=["n"]).isEmpty()


def test_deduplication_keeps_entire_first_row_per_key(table):
    df = table(
        "id int, v string, _row_number int",
        (1, "second", 2),
        (1, None, 1),
        (2, "other", 3),
    )
    assert_rows(
        drop_duplicate_rows(df.repartition(3), ["id"]), [(1, None, 1), (2, "other", 3)]
    )


def test_deduplication_ignores_metadata_and_compares_map_columns(table):
    df = table(
        "m map<string,int>, _tag string, n int",
        ({"k": 1}, "late", 2),
        ({"k": 1}, "early", 1),
        ({}, "other", 3),
    )
    assert sorted(values(drop_duplicate_rows(df, row_ids=["n"]), "_tag")) == [
        "early",
        "other",
    ]


def test_deduplication_is_deterministic_without_ordering_columns(table):
    rows = [(1, str(i)) for i in range(20)]
    forward_df, reversed_df = (
        drop_duplicate_rows(table("id int, v string", *r), ["id"])
        for r in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


@pytest.mark.parametrize("row_ids", [["_n"], []])
def test_keeps_most_complete_row_and_all_rows_with_blank_keys(table, row_ids):
    rows = [
        (1, "Ann  Lee", None),
        (2, " ann lee", "Oslo"),
        (3, None, "Rome"),
        (4, " ", "Rome"),
        (4.5, " ", "Rome"),
    ]
    df = table("_n double, name string, city string", *rows)
    deduped_df = keep_most_complete(df, [["name"], ["name", "absent"]], row_ids)
    assert deduped_df.columns == df.columns and sorted(values(deduped_df, "_n")) == [
        2,
        3,
        4,
        4.5,
    ]


def test_key_groups_apply_sequentially_and_count_removed_rows(table):
    rows = [
        (1, "a", "x", ""),
        (2, "a", "", "x"),
        (3, "b", "", "x"),
        (4, "c", "x", ""),
        (5, "c", "y", ""),
    ]
    df = table("n int, email string, first string, last string", *rows)
    deduped_df = keep_most_complete(
        df, [["email"], ["first", "last"]], ["n"], count_removed=True
    )
    assert_rows(
        deduped_df.select("n", "_removed_by_email", "_removed_by_first_last"),
        [(1, 2, 1), (3, 0, 0)],
    )


def test_quarantine_records_reasons_and_appends_to_existing_rows(table):
    df = table(
        "email string, country string",
        (None, None),
        ("", "US"),
        ("a@example.com", None),
    )
    existing_df = table(
        "email string, _quarantine_reason string",
        ("old@example.com", "missing customer_id"),
    )
    valid_df, quarantine_df = split_incomplete(df, earlier=existing_df)
    assert_rows(valid_df, [("", "US")])
    reasons = values(quarantine_df, "_quarantine_reason")
    assert reasons == [
        "missing customer_id",
        "missing email; missing country",
        "missing country",
    ]
    assert split_incomplete(table("other int", None)).valid.count() == 1


def test_adds_lineage_to_in_memory_dataframe(table):
    rows = sorted(
        add_lineage(
            table("v string", "a", "b", "b", "c"), "crm", datetime(2024, 5, 1)
        ).collect()
    )
    assert [row[:5] for row in rows] == [
        (v, n, "in_memory", "crm", datetime(2024, 5, 1))
        for n, v in enumerate("abbc", 1)
    ]
    assert len({row["_row_hash"] for row in rows}) == 3


def test_ordered_groups_match_python_sort_when_groups_span_many_slices(table):
    rng = random.Random(0)
    keys = ["hot"] * 600 + [None] * 200 + [f"k{rng.randrange(150)}" for _ in range(700)]
    rows = [
        (key, rng.randrange(3), 2**62 - i, rng.choice([None, i]))
        for i, key in enumerate(keys)
    ]
    df = table("key string, day int, id bigint, v int", *rng.sample(rows, len(rows)))
    groups = OrderedGroups(df, ["key"], ["day", "id"])
    expected = []
    for _, group_rows in groupby(
        sorted((r for r in rows if r[2] % 5), key=lambda r: (str(r[0]), r[1:3])),
        lambda r: r[0],
    ):
        group_rows = list(group_rows)
        padded = [None, *(row[3] for row in group_rows), None]
        expected += [
            (*row, i + 1, padded[i], padded[i + 2]) for i, row in enumerate(group_rows)
        ]
    annotated_df = groups.annotate(
        df.where("id % 5 != 0"), "n", {"before": F.col("v")}, {"after": F.col("v")}
    )
    assert_rows(annotated_df, expected)
    assert max(values(groups._sliced(df).groupBy("_group", "_slice").count())) < 150


def test_group_aggregates_include_null_keys(table):
    df = table("id int, key string", *[(i, None if i % 3 else "a") for i in range(300)])
    aggregated_df = add_group_aggregates(
        df, ["key"], "id", rows=(F.sum, F.lit(1)), first=(F.min, F.col("id"))
    )
    assert_rows(
        aggregated_df.groupBy("key", "rows", "first").count(),
        [("a", 100, 0, 100), (None, 200, 1, 200)],
    )


def test_connected_components_are_correct_when_edges_span_many_batches(spark, table):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**61), 2**61), 900)
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[401:600]),
        *pairwise(range(200)),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)] + [
        (-1, -1),
        *edges[:20],
    ]
    df = table("a bigint, b bigint", *rng.sample(edges, len(edges)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        components_df = connected_components(df, edges_in_memory=100)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    component_nodes = values(
        components_df.groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(map(sorted, component_nodes)) == sorted(
        map(sorted, set(map(frozenset, components(edges).values())))
    )
