"""Cluster group members that pass a pairwise match test, without materializing the pairs.

A task processes a *tile*, a bounded subset of one group's members. It tests only pairs that are not
yet connected and emits at most one edge per member. A group too large for one tile is first
randomly partitioned into tiles twice, which connects a large cluster of near-duplicates in linear
time. Only the members left outside the group's largest component (stragglers) are then compared
with every other member, so no match is missed and no group is capped. When there are many
stragglers, such as pages that share only a template, a linear pass first prunes those that provably
have no match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from annals.llm.arrays import run_start_mask
from annals.llm.tasks import Columns, map_batches
from annals.operators.components import connected_components
from annals.operators.lookup import Lookup
from annals.settings import Setting
from annals.sources.scratch import materialize

# Target total member weight per partition of a group. A tile holds one or two partitions.
PART_WEIGHT = Setting("spark.annals.llm.partWeight", 1_000_000)

# Takes a batch and returns a predicate that checks which pairs of row indices match.
Test = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def connect_groups(
    members: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    test: Test,
    compute_bounds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each matched ``doc_id`` with the smallest id connected to it as its ``component``.

    Args:
        members: rows of ``group``, ``doc_id`` and ``weight``. A document may be in many groups.
        add_features: adds the columns that ``test`` reads to a DataFrame with a ``doc_id``.
        test: decides which pairs of group members match.
        compute_bounds: takes rows of ``doc_id`` and its component ``node``, and returns the pruning
            bounds ``burden`` and ``tolerance``. A document never matches one in another component
            whose ``burden`` exceeds its own ``tolerance``.
    """
    part_weight = PART_WEIGHT.get(members.sparkSession)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"), F.sum("weight").alias("total")
    )
    candidate_groups = Lookup(
        group_sizes.where("n > 1").select(
            "group", ceil(col("total") / part_weight).alias("parts")
        ),
        ["group"],
    )
    tile_keys = [xxhash64("group", _assign_partition("parts", salt)) for salt in (0, 1)]
    assignments = candidate_groups.join_to(members).select(
        "doc_id",
        col("doc_id").alias("node"),
        array_distinct(array(*tile_keys)).alias("tiles"),
    )
    components = Lookup(
        _find_components(_find_edges(add_features(assignments), test)), ["doc_id"]
    )

    large_groups = candidate_groups.rows.where("parts > 1").select("group")
    if large_groups.isEmpty():
        return components.rows
    large_group_members = components.join_to(
        Lookup(large_groups, ["group"]).join_to(members), "left"
    )
    large_group_members = large_group_members.withColumn(
        "node", coalesce("component", "doc_id")
    )
    disconnected_groups = _split_groups(large_group_members, part_weight)
    if not disconnected_groups.rows.where("open_parts > 1").isEmpty():
        large_group_members = _prune_unmatchable_members(
            disconnected_groups.join_to(large_group_members, "semi"), compute_bounds
        )
        disconnected_groups = _split_groups(large_group_members, part_weight)
    if disconnected_groups.rows.isEmpty():
        return components.rows
    assignments = disconnected_groups.join_to(large_group_members).select(
        "doc_id", "node", _straggler_tiles().alias("tiles")
    )
    return _find_components(
        _find_edges(add_features(assignments), test).union(components.rows)
    )


def _assign_partition(parts: Column | str, salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), parts)


def _split_groups(members: DataFrame, part_weight: int) -> Lookup:
    """Return each multi-component group's largest component (``core``) and partition counts."""
    components = members.groupBy("group", "node").agg(F.sum("weight").alias("weight"))
    group_stats = components.groupBy("group").agg(
        F.max(struct("weight", "node"))["node"].alias("core"),
        ceil(F.max("weight") / part_weight).alias("core_parts"),
        ceil((F.sum("weight") - F.max("weight")) / part_weight).alias("open_parts"),
    )
    return Lookup(group_stats.where("open_parts > 0"), ["group"])


def _prune_unmatchable_members(
    members: DataFrame, compute_bounds: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep members whose ``tolerance`` is at least the minimum ``burden`` in their group."""
    with_bounds = members.join(
        compute_bounds(members.select("doc_id", "node").distinct()), "doc_id"
    )
    with_bounds = materialize(with_bounds, "crowds").rows
    group_minimums = Lookup(
        with_bounds.groupBy("group").agg(F.min("burden").alias("lightest")), ["group"]
    )
    return group_minimums.join_to(with_bounds).where("tolerance >= lightest")


def _straggler_tiles() -> Column:
    """Assign tiles so that each non-core member shares one with every other group member."""
    in_core = col("node") == col("core")
    open_parts = col("open_parts")
    part_id = when(in_core, open_parts + _assign_partition("core_parts", 0)).otherwise(
        _assign_partition(open_parts, 0)
    )
    num_paired_parts = when(in_core, open_parts).otherwise(
        open_parts + col("core_parts")
    )
    return transform(
        sequence(lit(0), num_paired_parts - 1),
        lambda other_id: xxhash64(
            "group", least(part_id, other_id), greatest(part_id, other_id)
        ),
    )


def _find_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return components.select(
        col("node").alias("doc_id"), col("group_id").alias("component")
    )


def _find_edges(assignments: DataFrame, test: Test) -> DataFrame:
    exploded = assignments.withColumn("tile", explode("tiles")).drop("doc_id", "tiles")
    by_tile = exploded.repartition("tile").sortWithinPartitions("tile")
    return map_batches(by_tile, partial(_link_tiles, test), "a long, b long")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        if last_tile_start := np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))[
            -1
        ]:
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _link_tiles(test: Test, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Find edges in many tiles at once by comparing rows at offset 1, then 2, and so on."""
    for batch in _rebatch_by_tile(batches):
        is_match = test(batch)
        tile_ids = np.append(np.cumsum(run_start_mask(batch["tile"].to_numpy())), 0)
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(batch))
        offset = 1
        while len(rows := rows[tile_ids[rows] == tile_ids[rows + offset]]):
            unconnected = rows[
                roots[node_indices[rows]] != roots[node_indices[rows + offset]]
            ]
            matched = unconnected[is_match(unconnected, unconnected + offset)]
            roots = _union_components(
                roots, node_indices[matched], node_indices[matched + offset]
            )
            offset += 1
        non_root = roots != np.arange(len(nodes))
        yield nodes[non_root], nodes[roots[non_root]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
