"""Split a batch of texts into words, operating directly on their UTF-8 bytes."""

import numpy as np
import pyarrow as pa

from annals.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    from_binary_array,
    hash_spans,
    hash_windows,
    concat_ranges,
)

# Lookup tables marking which bytes can be part of a word. All non-ASCII bytes qualify.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


class Words:
    """Word spans for a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds each text's word offsets. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NON_SPACE, lower: bool = False
    ):
        data, self.text_bounds = from_binary_array(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        self.data = np.frombuffer(raw, np.uint8)
        self.inside = np.frombuffer(raw.translate(word_byte_table), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, ...]:
        """Return the start indices, hashes and per-text offsets of all ``size``-word n-grams."""
        return hash_windows(self.hashes(seed), self.bounds, size)

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.ends[indices] - self.starts[indices]
        return to_string_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )
