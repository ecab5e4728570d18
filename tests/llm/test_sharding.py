"""Tests that shard assignment is balanced, complete and deterministic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from burnish.llm import queries
from burnish.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_texts,
)


def assert_balanced(rows, num_shards, tolerance=0.001):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    for shards_seen, cumulative_size in enumerate(
        accumulate(shard_sizes[shard] for shard in range(num_shards)), 1
    ):
        assert abs(cumulative_size - shards_seen * target_size) <= max(
            tolerance * target_size, max(row.size for row in rows) / 2
        )


def test_skewed_duplicate_group_is_split_with_single_shuffle(table):
    texts = [
        generate_text(0, 20) if n % 3 == 0 else generate_text(n, n % 40)
        for n in range(9000)
    ]
    docs = table(DOCS_SCHEMA, *enumerate(texts))
    sharded_df = assign_shards(docs, 5)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    rows = sharded_df.collect()
    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    assert_balanced(rows, 5)
    assert_rows(assign_shards(docs.repartition(3), 5), rows)


def test_all_edge_case_rows_are_assigned_and_written(table, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "a"), (1, "b"), (1, "b")]
    docs = table(
        f"{DOCS_SCHEMA}, shard string, size string",
        *[(*row, "mine", None) for row in rows],
    )
    written_df = write_shards(assign_shards(docs, 20), str(tmp_path / "shards"))
    assert_rows(
        written_df.select("doc_id", "text", "size"),
        [(*row, len((row[1] or "").encode()) + 1) for row in rows],
    )
    assert_balanced(written_df.collect(), 20)


def test_empty_table_produces_empty_shards(table, tmp_path):
    written_df = write_shards(
        assign_shards(table(DOCS_SCHEMA), 3), str(tmp_path / "shards")
    )
    assert written_df.select("shard", "slot").collect() == []


def test_query_balances_sample_and_colocates_small_duplicate_groups(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    texts = load_sample_texts(sample_dir)
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        n: zlib.crc32(text.encode()) for n, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_balanced(rows, 8)
