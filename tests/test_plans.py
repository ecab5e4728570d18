"""Tests for the physical plan properties that determine whether jobs scale."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from burnish.operators.duplicates import drop_duplicate_rows
from burnish.operators.groups import number_rows, add_group_aggregates
from burnish.operators.validation import validate
from burnish.plans.cleaning import CleaningJob
from burnish.queries import (
    analytics,
    deliveries,
    duplicates,
    layers,
    quality,
    repair,
    standardizing,
)
from burnish.sources.deliveries import from_landing_table, parse_validated_records
from burnish.sources.files import read_table
from burnish.sources.keyed_table import KeyedTable
from burnish.sources.tables import load, get_table_path
from burnish.storage import materialize
from tests.helpers import parametrize_queries, configured, get_physical_plan, values

ROW_WISE_QUERIES = [
    standardizing.normalize_unicode_text,
    standardizing.clean_control_characters,
    standardizing.standardize_null_tokens,
    standardizing.normalize_phones,
    standardizing.parse_currency,
    standardizing.cast_declared_types,
    standardizing.normalize_time_zones,
    standardizing.row_hashes,
]
GROUPED_QUERIES = [
    deliveries.normalize_headers,
    standardizing.ingestion_lineage,
    standardizing.parse_signup_dates,
    duplicates.keep_first_per_key,
    duplicates.similar_name_pairs,
    layers.row_reconciliation,
    quality.source_quality_scorecard,
    quality.compare_sources,
    analytics.period_aggregates,
    analytics.cohort_retention,
]


@parametrize_queries(*ROW_WISE_QUERIES)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange|EvalPython", get_physical_plan(query(spark, sample_dir))
    )


@parametrize_queries(*GROUPED_QUERIES)
def test_grouped_queries_avoid_cross_joins_and_single_partition_stages(
    spark, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "struct<contact_no:bigint,mobile:string>" in get_physical_plan(
        standardizing.normalize_phones(spark, sample_dir)
    )
    plan = get_physical_plan(analytics.customer_lifetime_value(spark, sample_dir))
    assert (
        "[IsNotNull(customer_id)], ReadSchema: struct<purchase_id:bigint,customer_id:string,amount:"
        in plan
    )


def test_landing_file_is_validated_and_split_only_once(spark, sample_dir):
    plan = get_physical_plan(
        parse_validated_records(
            from_landing_table(load(spark, sample_dir, "landing_files")), "csv"
        )
    )
    assert (
        plan.count("RLIKE(file_text"),
        plan.count("regexp_extract_all(file_text"),
    ) == (1, 1)


def test_multi_part_results_avoid_redundant_scans(spark, sample_dir):
    assert (
        get_physical_plan(repair.impute_numeric(spark, sample_dir)).count("FileScan")
        == 1
    )
    assert (
        get_physical_plan(layers.row_reconciliation(spark, sample_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_row_positions_and_key_lookups_do_not_shuffle_large_tables(
    spark, sample_dir, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.upsert(spark.range(200_000))
    keyed_table.upsert(spark.range(3))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        lookup_plan = get_physical_plan(keyed_table.lookup(materialize(spark.range(5))))
        positions_plan = get_physical_plan(
            read_table(
                spark, get_table_path(sample_dir, "crm_contacts"), positions=True
            )
        )
    assert "Exchange hashpartitioning" not in lookup_plan + positions_plan


def test_exact_deduplication_uses_single_hash_aggregate(table):
    plan = get_physical_plan(
        drop_duplicate_rows(table("n int, v string", (1, "a")), row_ids=["n"])
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def _count_spark_jobs(spark, action, df):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    action(df)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_validation_counts_outliers_without_extra_spark_jobs(spark):
    baseline_df, outlier_df = (
        spark.range(300).selectExpr(f"if(id = 0, {first}, id % 7) AS n")
        for first in (0, 10**6)
    )
    assert (
        0
        < _count_spark_jobs(spark, validate, baseline_df)
        == _count_spark_jobs(spark, validate, outlier_df)
    )


def test_default_cleaning_spark_job_count_is_independent_of_column_count(spark):
    def count_jobs(columns_per_type):
        numeric_exprs = [f"nullif(id % 50, 0) AS n{i}" for i in range(columns_per_type)]
        string_exprs = [
            f"string(nullif(id % 7, 0)) AS t{i}" for i in range(columns_per_type)
        ]
        wide_df = spark.range(350).selectExpr(*numeric_exprs, *string_exprs)
        return _count_spark_jobs(
            spark, CleaningJob(skip_validation=True).clean_table, wide_df
        )

    assert 0 < count_jobs(2) == count_jobs(80)


def test_row_number_plan_stays_small_with_thousands_of_range_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr("burnish.operators.groups._ROWS_WORTH_A_SLICE", 1)
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        plan = get_physical_plan(number_rows(spark.range(200_000), "n", ["id"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(plan) < 30_000


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: number_rows(df, "n", ["id"], ["key"]),
        lambda df: number_rows(df, "n", ["id"]),
        lambda df: add_group_aggregates(df, ["key"], "id", n=(F.sum, F.lit(1))),
    ],
)
def test_skewed_group_is_split_across_partitions(spark, operator):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = operator(
            spark.range(20_000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
        )
        partition_sizes = values(
            result_df.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("n") > 0))
        )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6_000
