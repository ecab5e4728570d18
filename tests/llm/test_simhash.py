"""Test SimHash fingerprints, pairs and groups against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from burnish.llm import queries
from burnish.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import assert_rows, configured
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_texts,
)


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def groups(texts):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    while unmerged_edges := [(a, b) for a, b in edges if group_ids[a] != group_ids[b]]:
        for a, b in unmerged_edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return [(doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in texts]


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 8), (3, 256)])
def test_finds_all_pairs_in_oversized_buckets(table, max_distance, max_bucket):
    rng = random.Random(0)
    base_hash = rng.getrandbits(64)
    hashes = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(500)
    }
    hashes |= {
        sum(1 << bit for bit in rng.sample(range(3, 64, 8), rng.randrange(8)))
        for _ in range(200)
    }
    expected = [
        sorted([signed(a), signed(b)])
        for a, b in combinations(hashes, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert_rows(
        find_near_duplicate_pairs(
            table("fingerprint bigint", *map(signed, hashes)), max_distance, max_bucket
        ),
        expected,
    )


def test_groups_match_brute_force_for_edge_cases_and_edit_chains(table):
    words = generate_text(0, 3000).split()
    shifted_texts = [" ".join(words[step * 2 : 2500 + step * 2]) for step in range(40)]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "two words", generate_text(1, 200_000), *shifted_texts],
            -5,
        )
    )
    grouped = groups(texts)
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in grouped
    ]
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(grouped, 2)
    )
    assert_rows(near_duplicate_groups(table(DOCS_SCHEMA, *texts.items())), expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(table):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (9, a.upper()),
        (7, b),
        (None, c),
        (None, c),
        (4, None),
        (3, ""),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, fingerprint string, key int",
        *[(*row, "mine", None) for row in rows],
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(*row, "mine", None) for row in [(7, a), (7, b), (None, c), (3, "")]],
    )


def test_hot_key_uses_skew_join_and_partial_window_group_limit(spark):
    id_expr = "if(id % 3 = 0, 0, id)"
    docs = spark.range(0, 6000, 1, 8).selectExpr(
        f"{id_expr} AS doc_id", f"md5(string({id_expr})) AS text", "uuid() AS n"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        deduplicated = drop_near_duplicates(docs)
        assert sorted(row.doc_id for row in deduplicated.collect()) == [
            n for n in range(6000) if n % 3 or not n
        ]
    final_plan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("skew=true") == 2 and re.search(
        "WindowGroupLimit .* Partial", final_plan
    )


def test_empty_input_has_no_groups(table):
    assert near_duplicate_groups(table(DOCS_SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups(load_sample_texts(sample_dir))
    ]
    assert_rows(queries.simhash_groups(spark, sample_dir), expected)
