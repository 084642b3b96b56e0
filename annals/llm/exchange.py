"""Look up corpus-wide word statistics without shuffling one row per word.

The statistics table is hash-partitioned into *shards*, each about the size of a block of documents.
Each block deduplicates its keys and sends one packed *slice* of them to each shard, which returns a
response per entry. A key therefore costs one entry per block regardless of its frequency, no task
holds more than one block or shard, and nothing is broadcast.

At high shard counts, slices would shrink to single entries. In that case, a block sends one slice
per shard range to a *relay*, which merges slices from many blocks, repartitions them by shard, and
later routes the responses back.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from annals.llm.arrays import lengths_to_offsets, run_start_mask
from annals.llm.tasks import Columns, slice_by_size
from annals.settings import Setting

# Maximum number of shards that a block addresses without relays.
DIRECT_SHARDS = Setting("spark.annals.llm.directShards", 8192)
# Above this many blocks or shards, each task processes several of them sequentially.
MAX_TASKS = Setting("spark.annals.llm.mostTasks", 50_000)

SLICES_SCHEMA = "block int, shard int, payload binary"
# ``Uint16Exchange`` encodes values below this in two bytes and all others in ten.
OVERFLOW_MARKER = 0xFFFF
# Batch size chosen to keep the working set in the CPU cache.
ENTRIES_PER_BATCH = 1 << 15


def group_evenly(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an integer id below ``num_groups``, distributing groups evenly across tasks."""
    num_partitions = min(num_groups, MAX_TASKS.get(df.sparkSession))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


@dataclass(frozen=True)
class Exchange:
    """Routes entries with the given field ``dtypes`` to their shards, and responses back.

    Attributes:
        span: number of shards covered by each slice of a block. Values above one enable relays.
    """

    shards: int
    span: int
    dtypes: tuple[type, ...]

    @classmethod
    def to(cls, spark: SparkSession, num_shards: int, *dtypes: type) -> "Exchange":
        return cls(
            num_shards,
            1 if num_shards <= DIRECT_SHARDS.get(spark) else math.isqrt(num_shards),
            dtypes,
        )

    def sliced(
        self, block_id: int, shard_ids: np.ndarray, *fields: np.ndarray
    ) -> Columns:
        """Partition a block's entries by ``shard_ids`` into ``SLICES_SCHEMA`` rows."""
        order = _argsort_by_shard(shard_ids)
        fields = [
            f.astype(dtype, copy=False)[order] for f, dtype in zip(fields, self.dtypes)
        ]
        routing_fields = [shard_ids[order].astype(np.uint32)] if self.span > 1 else []
        return self._rows(
            block_id, shard_ids[order] // self.span, [*routing_fields, *fields]
        )

    def entries(self, slices: pa.Table) -> list[np.ndarray]:
        """Unpack delivered slices into one array per field, followed by the slice boundaries."""
        return self._unpack(slices["payload"], *self.dtypes)

    def deliver(self, slices_df: DataFrame, num_blocks: int) -> DataFrame:
        """Return slices that each target a single ``shard``, routing through relays if needed."""
        if self.span == 1:
            return slices_df
        return self._at_relays(slices_df, num_blocks).applyInArrow(
            lambda slices: self._forward(slices), SLICES_SCHEMA
        )

    def consult(
        self,
        slices_df: DataFrame,
        num_blocks: int,
        respond: Callable[[DataFrame], DataFrame],
        dtype: type,
    ) -> DataFrame:
        """Deliver slices to ``respond`` and return its responses in ``pack_responses`` format."""
        responses_df = respond(self.deliver(slices_df, num_blocks))
        if self.span == 1:
            return responses_df

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            shard_ids, *_, bounds = self._unpack(
                requests["payload"], np.uint32, *self.dtypes
            )
            return pack_responses(
                requests, unpack_responses(shard_ids, responses, dtype), bounds
            )

        cogrouped = self._at_relays(slices_df, num_blocks).cogroup(
            group_evenly(responses_df, "block", num_blocks)
        )
        return cogrouped.applyInArrow(route_responses, SLICES_SCHEMA)

    def _at_relays(self, slices_df: DataFrame, num_blocks: int) -> GroupedData:
        """Group slices by relay. Each relay handles one shard range for ``num_ranges`` blocks."""
        num_ranges = math.ceil(self.shards / self.span)
        relay_id = col("block") - col("block") % num_ranges + col("shard")
        return group_evenly(
            slices_df.withColumn("relay", relay_id), "relay", num_blocks
        )

    def _forward(self, slices: pa.Table) -> pa.Table:
        """Repartition a relay's slices by shard, sorting first because shuffle order can vary."""
        payloads = slices.sort_by("block")["payload"]
        shard_ids, *fields, _ = self._unpack(payloads, np.uint32, *self.dtypes)
        order = _argsort_by_shard(shard_ids)
        columns = self._rows(
            slices["relay"][0].as_py(), shard_ids[order], [f[order] for f in fields]
        )
        return pa.table(columns, schema=slices.drop("relay").schema)

    def _rows(
        self, block_id: int, shard_ids: np.ndarray, fields: list[np.ndarray]
    ) -> Columns:
        """Build one slice for each run of entries with the same shard id."""
        starts = np.flatnonzero(run_start_mask(shard_ids))
        payloads = list(
            map(self._pack, *(np.split(field, starts)[1:] for field in fields))
        )
        return [np.full(len(starts), block_id), shard_ids[starts], payloads]

    def _pack(self, *fields: np.ndarray) -> bytes:
        return pack(*fields)

    def _unpack(self, payloads: pa.ChunkedArray, *dtypes: type) -> list[np.ndarray]:
        return unpack_payloads(payloads, *dtypes)


class Uint16Exchange(Exchange):
    """An uncompressed exchange for unsigned integers that are mostly below ``OVERFLOW_MARKER``.

    A payload contains the overflow count, the overflow values, and then one uint16 per value.
    """

    def gathered(
        self,
        block_id: int,
        shard_ids: np.ndarray,
        get_fields: Callable[[np.ndarray], Iterable[np.ndarray]],
        shard_range: range,
    ) -> Iterator[Columns]:
        """Like ``sliced``, but yield slices in batches and only for shards in ``shard_range``.

        ``get_fields`` receives each batch's entry indices, so fields are never fully materialized.
        """
        selected = np.flatnonzero(
            (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
        )
        index_bits = len(shard_ids).bit_length()
        key_dtype = np.min_scalar_type((self.shards + self.span) << index_bits)
        keys = np.sort(
            shard_ids[selected].astype(key_dtype) << index_bits
            | selected.astype(key_dtype)
        )
        range_starts = np.arange(0, self.shards + self.span, self.span, key_dtype)
        bounds = np.searchsorted(keys, range_starts << index_bits)
        for batch in slice_by_size(np.diff(bounds), ENTRIES_PER_BATCH):
            batch_keys = keys[bounds[batch.start] : bounds[batch.stop]]
            shard_ids = batch_keys >> index_bits
            indices = (batch_keys & (1 << index_bits) - 1).astype(np.int64)
            routing_fields = [shard_ids] if self.span > 1 else []
            yield self._rows(
                block_id,
                shard_ids // self.span,
                [*routing_fields, *get_fields(indices)],
            )

    def numbers(self, slices: pa.Table) -> np.ndarray:
        """Unpack delivered slices into a 2D array with one row per field."""
        return self._widened(slices["payload"], len(self.dtypes))[0]

    def _pack(self, *fields: np.ndarray) -> bytes:
        values = np.concatenate(fields, dtype=np.uint64)
        encoded = values.astype(np.uint16)
        overflow_indices = np.flatnonzero(values >= OVERFLOW_MARKER)
        encoded[overflow_indices] = OVERFLOW_MARKER
        return b"".join(
            [len(overflow_indices).to_bytes(8), values[overflow_indices], encoded]
        )

    def _unpack(self, payloads: pa.ChunkedArray, *dtypes: type) -> list[np.ndarray]:
        fields, bounds = self._widened(payloads, len(dtypes))
        return [
            *(f.astype(dtype, copy=False) for f, dtype in zip(fields, dtypes)),
            bounds,
        ]

    def _widened(
        self, payloads: pa.ChunkedArray, num_fields: int
    ) -> tuple[np.ndarray, np.ndarray]:
        overflow, encoded = [np.empty(0, np.uint64)], [np.empty(0, np.uint16)]
        for payload in payloads:
            raw = payload.as_buffer()
            overflow.append(
                np.frombuffer(raw, np.uint64, int.from_bytes(raw[:8].to_pybytes()), 8)
            )
            encoded.append(
                np.frombuffer(raw, np.uint16, offset=8 + overflow[-1].nbytes)
            )
        bounds, encoded = np.cumsum([len(part) for part in encoded]), np.concatenate(
            encoded
        )
        values = encoded.astype(np.uint64)
        values[np.flatnonzero(encoded == OVERFLOW_MARKER)] = np.concatenate(overflow)
        parts = [part.reshape(num_fields, -1) for part in np.split(values, bounds)]
        return np.concatenate(parts, axis=1), bounds // num_fields


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize equal-length arrays into a compressed payload."""
    return zstandard.compress(b"".join(array.tobytes() for array in arrays), 1)


def unpack_payloads(payloads: pa.ChunkedArray, *dtypes: type) -> list[np.ndarray]:
    """Return one concatenated array per field, followed by the payload boundaries."""
    offsets = lengths_to_offsets(
        [np.dtype(dtype).itemsize for dtype in dtypes]
    ).tolist()
    parts = [[np.empty(0, dtype)] for dtype in dtypes]
    counts = []
    decompressor = zstandard.ZstdDecompressor()
    for payload in payloads:
        raw = decompressor.decompress(payload.as_buffer())
        counts.append(count := len(raw) // offsets[-1])
        for part, dtype, offset in zip(parts, dtypes, offsets):
            part.append(np.frombuffer(raw, dtype, count, offset * count))
    return [*map(np.concatenate, parts), lengths_to_offsets(counts)]


def pack_responses(
    slices: pa.Table, responses: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """Return the slices with each entry replaced by its response."""
    payloads = [pack(part) for part in np.split(responses, bounds[:-1])[1:]]
    payload_type = slices.schema.field("payload").type
    return slices.select(["block", "shard"]).append_column(
        "payload", pa.array(payloads, payload_type)
    )


def unpack_responses(
    shard_ids: np.ndarray, slices: pa.Table, dtype: type
) -> np.ndarray:
    """Unpack a block's responses, restoring the original order of its entries."""
    responses = np.empty(len(shard_ids), dtype)
    responses[_argsort_by_shard(shard_ids)] = unpack_payloads(
        slices.sort_by("shard")["payload"], dtype
    )[0]
    return responses


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
