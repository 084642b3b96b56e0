"""Assign documents to size-balanced shards using a fixed number of virtual slots.

Each record ID always hashes to the same one of several thousand slots. A small, versioned map
assigns slots to shards. Rebalancing updates the map based on the bytes per slot, so only records
in reassigned slots change shards, and every previous layout remains reproducible.
"""

import json
from dataclasses import asdict, dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, octet_length, pmod, xxhash64

from annals.llm.arrays import lengths_to_offsets
from annals.llm.tasks import sanitize_text
from annals.sources.files import Folder
from annals.sources.tables import writer

SLOTS = 8192
# Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 16


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each slot."""

    rows: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping, where ``owners[slot]`` is the slot's assigned shard."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def initial(cls, num_shards: int, num_slots: int = SLOTS) -> "SlotMap":
        if not 0 < num_shards <= num_slots:
            raise ValueError(f"{num_slots} slots cannot fill {num_shards} shards")
        return cls(1, num_shards, [slot % num_shards for slot in range(num_slots)])

    def rebalanced(
        self, sizes: np.ndarray, num_shards: int, tolerance: float = 0.002
    ) -> "SlotMap":
        """Return the next map version for the given bytes per slot, or ``self`` if unchanged.

        Greedily moves slots from overloaded shards to the least loaded one, until all shards are
        within ``tolerance`` times the mean load of each other or no move improves the balance.
        """
        owners = np.array(self.owners)
        # Reassigning empty slots moves no data, so distribute them round-robin for future records.
        if num_shards != self.shards:
            owners[sizes == 0] = np.arange(np.count_nonzero(sizes == 0)) % num_shards
        loads = np.bincount(owners, sizes, num_shards)[:num_shards]
        for slot in sorted(
            np.flatnonzero(owners >= num_shards), key=lambda slot: -sizes[slot]
        ):
            owners[slot] = loads.argmin()
            loads[owners[slot]] += sizes[slot]
        while (
            slot := _pick_slot_to_move(owners, sizes, loads, tolerance * loads.mean())
        ) is not None:
            target_shard = loads.argmin()
            loads[owners[slot]] -= sizes[slot]
            loads[target_shard] += sizes[slot]
            owners[slot] = target_shard
        if (num_shards, owners.tolist()) == (self.shards, self.owners):
            return self
        return SlotMap(self.version + 1, num_shards, owners.tolist())


def _pick_slot_to_move(
    owners: np.ndarray, sizes: np.ndarray, loads: np.ndarray, max_imbalance: float
) -> int | None:
    """Return the best slot to move to the least loaded shard, or None if no move qualifies.

    The slot comes from the most loaded shard with a movable slot, and minimizes the load difference
    between the two shards.
    """
    for shard in np.argsort(-loads, kind="stable"):
        if (imbalance := loads[shard] - loads.min()) <= max_imbalance:
            break
        if len(
            movable := np.flatnonzero(
                (owners == shard) & (sizes > 0) & (sizes < imbalance)
            )
        ):
            return movable[np.abs(sizes[movable] - imbalance / 2).argmin()]
    return None


class SlotMapStore:
    """Append-only store of slot maps in a directory, with one immutable file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> SlotMap | None:
        next_version = next(
            v for v in count(1) if not self._folder.exists(_version_filename(v))
        )
        return self.version(next_version - 1) if next_version > 1 else None

    def version(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(_version_filename(version))))

    def add(self, slot_map: SlotMap) -> SlotMap:
        self._folder.create_text(
            _version_filename(slot_map.version), json.dumps(asdict(slot_map))
        )
        return slot_map


def _version_filename(version: int) -> str:
    return f"slots-{version:06d}.json"


def record_size() -> Column:
    return octet_length(sanitize_text()).cast("long") + RECORD_BYTES


def virtual_slot(num_slots: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(num_slots)).cast("int")


def compute_slot_loads(docs_df: DataFrame, num_slots: int) -> SlotLoads:
    by_slot = docs_df.groupBy(virtual_slot(num_slots).alias("slot"))
    totals = by_slot.agg(
        F.count("*").alias("rows"), F.sum(record_size()).alias("sizes")
    ).toArrow()
    row_counts, sizes = np.zeros((2, num_slots), np.int64)
    slot_ids = totals["slot"].to_numpy()
    row_counts[slot_ids], sizes[slot_ids] = (
        totals["rows"].to_numpy(),
        totals["sizes"].to_numpy(),
    )
    return SlotLoads(row_counts, sizes)


def with_shards(docs_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``map_version`` columns without a shuffle."""
    slot = virtual_slot(len(slot_map.owners))
    return docs_df.withColumns(
        {
            "size": record_size(),
            "virtual_slot": slot,
            "shard": _array_literal(slot_map.owners, "int")[slot],
            "map_version": lit(slot_map.version),
        }
    )


def shard_documents(
    docs_df: DataFrame, store: SlotMapStore, num_shards: int
) -> DataFrame:
    """Rebalance the stored slot map for these documents and assign them to shards.

    Adds the ``with_shards`` columns plus ``position``, the zero-based row index within a shard,
    ordered by slot, ID and size. Duplicate texts with distinct IDs spread across all shards. Rows
    with the same ID (including null) share a slot, but each gets its own position.

    Null text is sized as an empty string, and empty input returns an empty result. A document
    larger than the mean shard size gets a shard almost to itself. Other columns pass through,
    unless they are overwritten by an added column of the same name.
    """
    current_map = store.latest() or store.add(SlotMap.initial(num_shards))
    loads = compute_slot_loads(docs_df, len(current_map.owners))
    slot_map = current_map.rebalanced(loads.sizes, num_shards)
    if slot_map is not current_map:
        store.add(slot_map)

    # Number rows within each slot so that no task has to sort an entire shard.
    owners = np.array(slot_map.owners)
    slot_offsets = np.zeros_like(loads.rows)
    for shard in range(num_shards):
        slot_offsets[owners == shard] = lengths_to_offsets(loads.rows[owners == shard])[
            :-1
        ]
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    )
    slot_offset = _array_literal(slot_offsets.tolist(), "long")[col("virtual_slot")]
    return with_shards(docs_df, slot_map).withColumn(
        "position", slot_offset + row_number - 1
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` as Parquet, with one new directory per shard."""
    partitioned_df = sharded_df.repartitionByRange("shard", "position")
    writer(partitioned_df.sortWithinPartitions("shard", "position")).partitionBy(
        "shard"
    ).parquet(path)


def _array_literal(values: list[int], element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in one call rather than one each."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
