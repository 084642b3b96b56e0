"""Connected components using randomized graph contraction.

Each iteration merges every node into the lowest-hash node reachable within one partition of the
edges. Edges inside a merged node are dropped, so the graph shrinks by at least a constant fraction
per iteration regardless of its shape: a chain of n edges takes O(log n) iterations, and the total
cost is a small multiple of the first. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from annals.operators.lookup import Lookup
from annals.settings import LINKS_PER_TASK
from annals.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(a, b)``.

    Returns each ``node`` connected to at least one other, with the smallest node in its component
    as ``group_id`` and the component's node count as ``group_size``.
    """
    mappings = []
    edges_per_task = LINKS_PER_TASK.get(edges.sparkSession)
    edges = _deduplicate_edges(edges)
    while (edge_count := edges.count()) > edges_per_task:
        partitioned_edges = edges.repartition(
            edge_count // edges_per_task + 1, "a", "b"
        )
        mappings.append(
            mapping := Lookup(_moves(partitioned_edges, salt=len(mappings)), ["node"])
        )
        edges = _deduplicate_edges(
            _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
        )

    # The remaining edges fit in a single task, so this iteration contracts all of them.
    final_mapping = Lookup(_moves(edges.coalesce(1), salt=len(mappings)), ["node"])
    # Compose the mappings in reverse order so each iteration's nodes are joined only once.
    while mappings:
        previous_df = mappings.pop().rows.toDF("start", "end")
        final_mapping = Lookup(
            _remap_nodes(previous_df, "end", final_mapping).toDF("node", "target"),
            ["node"],
        )

    components = final_mapping.rows.groupBy("target").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        Lookup(components, ["target"])
        .join_to(final_mapping.rows)
        .select("node", "group_id", "group_size")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops, then materialize to truncate the lineage."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(
        edges.where("a != b").select(*endpoints).distinct(), "links"
    ).rows


def _moves(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it is contracted into.

    Even a high-degree node produces only one candidate target per task.
    """

    def node_hash(column: str) -> Column:
        return xxhash64(lit(salt), column)

    # Nested functions are serialized with the task, so executors do not need this package.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        a, b, *hashes = pa.concat_batches(batches).columns
        nodes = (
            pa.concat_arrays([a, b])
            .take(pc.sort_indices(pa.concat_arrays(hashes)))
            .unique()
        )
        endpoints = np.array([pc.index_in(a, nodes), pc.index_in(b, nodes)])
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[endpoints], axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch([nodes, nodes.take(parents)], ["node", "offer"])

    hashed_edges = edges.select(
        "a", "b", node_hash("a").alias("rank_a"), node_hash("b").alias("rank_b")
    )
    candidates = hashed_edges.mapInArrow(
        find_local_components, edges.toDF("node", "offer").schema
    )
    best_candidate = F.min(struct(node_hash("offer"), "offer"))["offer"]
    return candidates.groupBy("node").agg(best_candidate.alias("target"))


def _remap_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their targets, leaving unmapped nodes unchanged."""
    joined = mapping.join_to(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, coalesce("target", "node")).select(*df.columns)
