"""Connected components by iterative graph contraction.

Each task computes the local components of its edges and labels each with one of its nodes,
chosen at random. A node with several labels links those labels, and these links form the
edges of the next, smaller graph. Random labels shrink even a path graph by a constant factor,
so the number of iterations is logarithmic in its length. A high-degree node is emitted as a
single row per task, regardless of its degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.storage import Scratch, stage

MAX_EDGES_IN_MEMORY = 2_000_000


def _label_local_components(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Return (node, name) component labels, computed within each bounded chunk of a partition's edges."""

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        endpoints, hashes = (
            np.concatenate([table[f"{prefix}_{side}"].to_numpy() for side in "ab"])
            for prefix in ("node", "lot")
        )
        # Hashing one 64-bit value is one-to-one, so ranking the hashes gives each node a unique index, in random order.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (is_unmerged := parent[a] != parent[b]).any():
            a = parent[a[is_unmerged]]
            b = parent[b[is_unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        return pa.record_batch({"node": nodes, "name": nodes[parent]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield label_chunk(buffer)
                buffer = []
        if buffer:
            yield label_chunk(buffer)

    hashed_edges = edges.withColumns(
        {f"lot_{side}": F.xxhash64(F.lit(seed), f"node_{side}") for side in "ab"}
    )
    return hashed_edges.mapInArrow(label_partition, "node bigint, name bigint")


def _contract_graph(
    edges: DataFrame, depth: int, edges_in_memory: int, scratch: Scratch
) -> DataFrame:
    # The top-level result is returned to the caller, so it must outlive the scratch space.
    stage_fn = scratch.stage if depth else stage
    rebalanced = edges.toDF("node_a", "node_b").hint("rebalance", "node_a")
    labels = (
        _label_local_components(rebalanced, depth, edges_in_memory)
        .groupBy("node")
        .agg(F.collect_set("name").alias("names"))
    )
    staged_labels = stage_fn(
        labels.withColumn("component", F.array_min("names")),
        {"ties": F.count_if(F.size("names") > 1)},
    )
    if not staged_labels.metrics["ties"]:
        return staged_labels.table.drop("names")
    contracted_edges = staged_labels.table.select(
        "component", F.explode("names").alias("name")
    ).where("component != name")
    merged = _contract_graph(
        contracted_edges, depth + 1, edges_in_memory, scratch
    ).toDF("component", "merged")
    # Both sides are materialized, so adaptive query execution can split a giant component's skewed partition.
    relabelled = staged_labels.table.join(merged, "component", "left")
    return stage_fn(
        relabelled.select("node", F.coalesce("merged", "component").alias("component"))
    ).table


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return (node, component) for every node in the bigint pairs `edges`. A component's id is one of its nodes."""
    with Scratch(edges.sparkSession) as scratch:
        return _contract_graph(edges, 0, edges_in_memory, scratch)
