from collections import defaultdict

import numpy as np
import pytest

from annals.llm import jobs
from annals.llm.sharding import (
    SlotMap,
    SlotMapStore,
    shard_documents,
    with_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    add_conflicting_columns,
)


def compute_shard_loads(slot_map, slot_sizes):
    return np.bincount(slot_map.owners, slot_sizes, slot_map.shards)


def test_shards_are_balanced_and_numbered_contiguously(spark, larger_dir):
    rows_by_shard = defaultdict(list)
    for row in jobs.slot_sharding(spark, larger_dir).collect():
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(40))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    shard_sizes = [sum(row.size for row in rows) for rows in rows_by_shard.values()]
    assert max(shard_sizes) < 1.005 * min(shard_sizes)


@pytest.mark.parametrize("shards", [39, 41])
def test_resharding_limits_data_movement(shards):
    slot_sizes = np.random.default_rng(1).integers(500, 1500, 8192)
    before = SlotMap.initial(40).rebalanced(slot_sizes, 40)
    assert before.rebalanced(slot_sizes, 40) is before
    after = before.rebalanced(slot_sizes, shards)
    assert (after.version, max(after.owners)) == (before.version + 1, shards - 1)
    assert (
        compute_shard_loads(after, slot_sizes).max()
        < 1.005 * compute_shard_loads(after, slot_sizes).min()
    )
    assert (
        slot_sizes[np.array(before.owners) != after.owners].sum()
        < 1.3 * slot_sizes.sum() / 40
    )


def test_oversized_slot_does_not_skew_other_shards():
    slot_sizes = np.full(8192, 100)
    slot_sizes[5] = 400_000
    sorted_loads = np.sort(
        compute_shard_loads(SlotMap.initial(10).rebalanced(slot_sizes, 10), slot_sizes)
    )
    assert sorted_loads[-1] == 400_000
    assert sorted_loads[-2] - sorted_loads[0] <= 300


def test_stored_slot_map_version_reproduces_shard_assignments(spark, tmp_path):
    docs = make_df(spark, [(doc_id, "x" * (doc_id % 90)) for doc_id in range(500)])
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    original = collect_sorted(
        shard_documents(docs, store, 4).select("doc_id", "shard", "map_version")
    )
    resharded = shard_documents(docs, store, 5)
    assert (store.latest().version, store.latest().shards) == (3, 5)
    reproduced = with_shards(docs, store.version(2))
    assert (
        collect_sorted(reproduced.select("doc_id", "shard", "map_version")) == original
    )
    with pytest.raises(FileExistsError):
        store.add(SlotMap.initial(4))

    write_shards(resharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written.select(resharded.columns)) == collect_sorted(
        resharded
    )


def test_edge_case_rows_get_unique_shard_positions(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (4, "one"),
        (99, "long " * 100_000),
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows), "shard", "size", "position", "slot"
    )
    sharded = shard_documents(docs, SlotMapStore(spark, str(tmp_path)), 3).collect()
    assert len({(row.shard, row.position) for row in sharded}) == len(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in sharded)
    assert (
        shard_documents(
            make_df(spark, []), SlotMapStore(spark, str(tmp_path)), 3
        ).collect()
        == []
    )
