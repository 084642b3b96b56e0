"""Deduplicate substrings across a corpus, using a count-min sketch as a prefilter.

1. Build a sketch of the sliding word windows in each document block. Merge the sketches by summing
   counters per shard, so the merged sketch scales with the corpus and stays distributed.
2. A count-min sketch never underestimates, so a window with an estimated count of one is unique.
   Group only the remaining windows, by 128-bit fingerprint, to find their first occurrence.
3. Remove the words of all subsequent occurrences from each block.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from annals.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    span_mask,
    mix64,
    owners,
    run_start_mask,
    row_sums,
)
from annals.llm.blocks import DocumentBlocks
from annals.llm.exchange import (
    SLICES_SCHEMA,
    Exchange,
    pack_responses,
    unpack_responses,
    group_evenly,
    unpack_payloads,
)
from annals.llm.tasks import Columns, batch_texts
from annals.llm.words import Words

# Three rows with eight counters per window each give a false positive rate of 0.2%.
SKETCH_ROWS = 3
COUNTERS_PER_WINDOW = 8

# Sparse sketch entry: count, a flag for the block's first entry in the shard, and hash code.
# Hash codes are delta-encoded and split into byte columns, which compresses well.
_ENTRY_DTYPES = np.uint8, np.bool_, *[np.uint8] * 4
# Each row is either a window's first occurrence in its block or a ``run`` of duplicate windows.
_CANDIDATES_SCHEMA = "high long, low long, doc_id long, further int, start int, run int"


def remove_duplicate_substrings(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by starting word. All duplicates are detected against the original input.
    Each word is removed with its trailing whitespace; all other text is preserved. Adds ``n_words``
    (the word count before removal) and ``n_removed``.

    No rows are dropped. Texts with fewer than ``window`` words are unchanged. Null IDs sort last,
    and ties on ID are broken by the text's CRC-32, so one copy of a duplicated row stays intact.
    Null text is returned as an empty string.

    Texts of any length are processed in full, and empty input returns an empty result. Other
    columns pass through, unless they are overwritten by an added column of the same name.
    """
    blocks = DocumentBlocks(docs_df, replaced=["n_words", "n_removed"])
    shards = blocks.count
    exchange = Exchange.to(docs_df.sparkSession, shards, *_ENTRY_DTYPES)

    def estimate_by_shard(slices: DataFrame) -> DataFrame:
        return group_evenly(slices, "shard", shards).applyInArrow(
            _merge_and_estimate, SLICES_SCHEMA
        )

    sketches = blocks.ask(exchange, partial(_build_sketch, window, shards))
    estimates = exchange.consult(sketches, blocks.count, estimate_by_shard, np.bool_)
    candidates_df = blocks.read(
        estimates, partial(_find_candidates, window, shards), _CANDIDATES_SCHEMA
    )

    # Each fingerprint has at most one row per block, no matter how often its window occurs.
    by_fingerprint = Window.partitionBy("high", "low").orderBy(
        asc_nulls_last("doc_id"), "further"
    )
    duplicates_df = candidates_df.withColumn(
        "place", row_number().over(by_fingerprint)
    ).where("place > 1 OR run > 0")
    cuts = duplicates_df.select(blocks.number().alias("block"), "start", "run")
    return blocks.finish(cuts, partial(_cut, window), "n_words long, n_removed long")


def estimate_counts(
    hash_codes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Merge sparse sketches into rows of ``width`` counters and return the minimum per hash code."""

    def estimate_from_row(row: int) -> np.ndarray:
        buckets = (mix64(hash_codes + np.uint64(row << 32)) % np.uint64(width)).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts.astype(np.uint32))
        return counters[buckets]

    return reduce(np.minimum, map(estimate_from_row, range(SKETCH_ROWS)))


def _windows(block: pa.RecordBatch, window: int, seeds: int) -> list[np.ndarray]:
    """Return the row index, starting word index and one hash per seed for each window in a block."""
    parts, word_offset = [], 0
    for words in map(Words, batch_texts(block["text"])):
        starts, hashes, offsets = zip(
            *(words.windows(window, seed) for seed in range(seeds))
        )
        parts.append(
            [np.diff(offsets[0]), (starts[0] + word_offset).astype(np.int32), *hashes]
        )
        word_offset += len(words)
    window_counts, *columns = map(np.concatenate, zip(*parts))
    return [owners(lengths_to_offsets(window_counts)), *columns]


def _sketch_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Pack the shard ID (high 32 bits) with the hash code that selects its counters (low 32)."""
    return ((hashes >> 32) % np.uint64(shards) << 32) | (hashes & np.uint64(0xFFFFFFFF))


def _build_sketch(window: int, shards: int, block: pa.RecordBatch) -> Columns:
    """Build a block's sparse sketch. Counts are capped at two, which is enough to detect duplicates."""
    hashes = _windows(block, window, seeds=1)[2]
    addresses, counts = np.unique(_sketch_addresses(hashes, shards), return_counts=True)
    is_first = run_start_mask(addresses >> 32)
    deltas = np.where(is_first, addresses, addresses - np.roll(addresses, 1)).astype(
        "<u4"
    )
    return [
        addresses >> 32,
        np.minimum(counts, 2),
        is_first,
        *deltas.view(np.uint8).reshape(-1, 4).T,
    ]


def _merge_and_estimate(slices: pa.Table) -> pa.Table:
    counts, is_first, *delta_bytes, offsets = unpack_payloads(
        slices["payload"], *_ENTRY_DTYPES
    )
    prefix_sums = lengths_to_offsets(np.stack(delta_bytes, axis=1).view("<u4").ravel())
    hash_codes = (
        prefix_sums[1:] - np.maximum.accumulate(prefix_sums[:-1] * is_first)
    ).astype(np.uint32)
    estimates = estimate_counts(
        hash_codes, counts, COUNTERS_PER_WINDOW * len(hash_codes)
    )
    return pack_responses(slices, estimates > 1, offsets)


def _candidate_window_indices(addresses: np.ndarray, estimates: pa.Table) -> np.ndarray:
    """Return the indices of windows whose estimated count in the merged sketch exceeds one."""
    order = np.argsort(addresses)
    addresses = addresses[order]
    is_first = run_start_mask(addresses)
    is_candidate = unpack_responses(addresses[is_first] >> 32, estimates, np.bool_)
    return np.sort(order[is_candidate[np.cumsum(is_first) - 1]])


def _find_candidates(
    window: int, shards: int, block: pa.RecordBatch, estimates: pa.Table
) -> Columns:
    row_idx, starts, high, low = _windows(block, window, seeds=2)
    candidate_idx = _candidate_window_indices(
        _sketch_addresses(high, shards), estimates
    )
    candidate_idx = candidate_idx[np.lexsort((low[candidate_idx], high[candidate_idx]))]
    is_first = run_start_mask(high[candidate_idx], low[candidate_idx])
    first_idx = candidate_idx[is_first]
    duplicate_idx = np.sort(candidate_idx[~is_first])

    run_starts = np.flatnonzero(
        run_start_mask(starts[duplicate_idx] - np.arange(len(duplicate_idx)))
    )
    run_lengths = np.diff(run_starts, append=len(duplicate_idx))
    # Runs are known duplicates. Give each a unique fingerprint so it is not grouped with other rows.
    high[duplicate_idx[run_starts]] = block["block"][0].as_py()
    low[duplicate_idx[run_starts]] = starts[duplicate_idx[run_starts]]
    output_idx = np.concatenate([first_idx, duplicate_idx[run_starts]])
    return [
        high[output_idx].view(np.int64),
        low[output_idx].view(np.int64),
        *(block[name].take(row_idx[output_idx]) for name in ("doc_id", "further")),
        starts[output_idx],
        np.concatenate([np.zeros(len(first_idx), np.int64), run_lengths]),
    ]


def _cut(window: int, block: pa.RecordBatch, cuts: pa.Table) -> Columns:
    words = Words(block["text"])
    starts = cuts["start"].to_numpy()
    run_lengths = np.maximum(cuts["run"].to_numpy(), 1)
    is_removed = span_mask(starts, starts + run_lengths + window - 1, len(words))

    removed_idx = np.flatnonzero(is_removed)
    row_idx = owners(words.bounds)[removed_idx]
    next_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    byte_starts = words.starts[removed_idx]
    byte_ends = np.minimum(next_starts, words.text_bounds[row_idx + 1])
    is_boundary = np.zeros(len(words.data) + 1, bool)
    is_boundary[byte_starts] = True
    is_boundary[byte_ends] ^= True
    retained_data = words.data[~np.logical_xor.accumulate(is_boundary[:-1])]
    removed_byte_counts = np.bincount(
        row_idx, byte_ends - byte_starts, len(block)
    ).astype(np.int64)
    text = to_string_array(
        retained_data, words.text_bounds - lengths_to_offsets(removed_byte_counts)
    )
    return [text, words.counts, row_sums(is_removed, words.bounds)]
