"""Vectorized NumPy helpers for ragged arrays and hashing, avoiding per-word Python loops in tasks.

A ragged array is a flat array of values plus its *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout for strings and lists.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first position in each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the distinct values in order of appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def find(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(data, offsets).cast(pa.string())


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that contains no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array that contains no nulls."""
    joined = str(from_binary_array(texts)[0], "utf-8")
    return code_points(joined), lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash an ordered pair. ``second`` must already be a hash."""
    return mix64(first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64 + second)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort hashes in ascending order and return them with their original indices.

    Sorting values is several times as fast as ``argsort``, so indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sorted_hashes = hashes[indices := packed.view(np.int64)]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[order], indices[order]
    return sorted_hashes, indices


class HashIndex:
    """An index over distinct hashes for repeated ``find`` lookups.

    The leading bits of a hash select its slot. Only the few hashes that collide are sorted. Each
    hash also sets one of eight filter bits in its slot, which reject most misses early.
    """

    _SHARED = -2

    def __init__(self, hashes: np.ndarray):
        self._bits = max(len(hashes).bit_length() + 2, 12)
        self._hashes = np.append(hashes, np.uint64(0))
        slots = self._leading(hashes)
        indices = np.arange(len(hashes), dtype=np.int32)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._slots[slots] = indices
        self._slots[slots[self._slots[slots] != indices]] = self._SHARED
        collisions = np.flatnonzero(self._slots[slots] == self._SHARED)
        self._sorted, order = sort_hashes(hashes[collisions])
        self._sharing = np.append(collisions[order], -1)
        self._marks = np.zeros(1 << self._bits, np.uint8)
        self._marks[slots] = self._mark(hashes)
        self._marks[slots[collisions]] = 0xFF

    def find(self, hashes: np.ndarray) -> np.ndarray:
        result = np.full(len(hashes), -1)
        hits, indices = self.matches(hashes)
        result[hits] = indices
        return result

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes in the input and in the index."""
        candidates = np.flatnonzero(
            self._marks.take(self._leading(hashes)) & self._mark(hashes) != 0
        )
        indices = self._slots.take(self._leading(hashes := hashes[candidates])).astype(
            np.int64
        )
        collisions = np.flatnonzero(indices == self._SHARED)
        probe_hashes, order = sort_hashes(hashes[collisions])
        indices[collisions[order]] = self._sharing[
            np.searchsorted(self._sorted, probe_hashes)
        ]
        matched = np.flatnonzero((self._hashes[indices] == hashes) & (indices >= 0))
        return candidates[matched], indices[matched]

    def _leading(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)

    @staticmethod
    def _mark(hashes: np.ndarray) -> np.ndarray:
        return 1 << (hashes.astype(np.uint8) & 7)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    blocks = unaligned_view(data, "<u8")
    salt = mix64(np.array([seed], np.uint64))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[start] & LOW_BYTE_MASKS[np.minimum(end - start, 8)]) ^ salt
        )

    lengths = ends - starts
    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    block_idx = concat_ranges(1, tail_counts)
    tail_hashes = hash_block(
        np.repeat(starts[long_spans], tail_counts) + 8 * block_idx,
        np.repeat(ends[long_spans], tail_counts),
    )
    hashes[long_spans] += row_sums(
        combine(block_idx, tail_hashes), lengths_to_offsets(tail_counts)
    )
    return combine(lengths, hashes)


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Hash the sliding windows within each row and return their starts, hashes and row offsets."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    starts = concat_ranges(offsets[:-1], window_counts)
    return starts, hashes[starts], lengths_to_offsets(window_counts)
