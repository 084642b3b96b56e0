"""Cached tokenization that encodes each distinct word once.

The supported tokenizers never merge across the start of whitespace, so text can be split there into
*chunks* that are encoded independently. Most chunks in a corpus repeat and only need a cache lookup.
"""

import os
from collections.abc import Callable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa

from annals.llm.arrays import to_binary_array, from_binary_array
from annals.settings import MIB

# Per-task memory budget for the chunk cache, and the overhead of each entry.
CACHE_BYTES = 96 * MIB
_ENTRY_BYTES = 130
# Chunks that encode to more values than this rarely repeat, so they are not cached.
_MAX_CACHED_CHUNK_BYTES = 64

# The second-to-last UTF-8 byte of all non-ASCII whitespace and of the SentencePiece space marker.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xC2])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

RaggedArray = tuple[np.ndarray, np.ndarray]


def read_tokenizer(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so only the driver needs the file.
    """
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename).read_bytes()


def split_chunks(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with their per-text offsets.

    Splits occur before spaces and line feeds not preceded by whitespace, and before any
    ``punctuation`` that follows an ASCII letter.
    """
    data, offsets = from_binary_array(texts)
    delimiter_table = bytes(byte in b" \n" + punctuation for byte in range(256))
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(delimiter_table), bool)
        )
        + 2
    )
    prev_bytes = data[candidates - 1]
    after_word = (prev_bytes > ord(" ")) & ~(
        (prev_bytes > 0x7F) & _IS_MULTIBYTE_SPACE_BYTE[data[candidates - 2]]
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[candidates] = np.where(
        data[candidates] <= ord(" "), after_word, _IS_ASCII_LETTER[prev_bytes]
    )
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


class ChunkEncoder:
    """Encodes whole texts as rows of 32-bit integers by applying and caching a chunk encoder."""

    def __init__(
        self, encode: Callable[[list[str]], RaggedArray], punctuation: bytes = b""
    ):
        self._encode = encode
        self._punctuation = punctuation
        self._known: dict[bytes, bytes] = {}
        self._room = CACHE_BYTES

    def __call__(self, texts: pa.Array) -> RaggedArray:
        chunks, offsets = split_chunks(texts, self._punctuation)
        dict_array = chunks.dictionary_encode()
        distinct_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._known.get, distinct_chunks)), pa.large_binary()
        )
        row_indices = np.arange(len(encoded))
        if encoded.null_count:
            is_cache_miss = encoded.is_null().to_numpy(zero_copy_only=False)
            row_indices[is_cache_miss] = len(encoded) + np.arange(encoded.null_count)
            encoded = pa.concat_arrays(
                [encoded, self._learn(distinct_chunks[is_cache_miss].tolist())]
            )
        data, chunk_offsets = from_binary_array(
            encoded.take(row_indices[dict_array.indices.to_numpy()])
        )
        return data.view(np.int32), chunk_offsets[offsets] // 4

    def _learn(self, chunks: list[bytes]) -> pa.Array:
        values, offsets = self._encode(list(map(bytes.decode, chunks)))
        encoded = to_binary_array(values.astype(np.int32).view(np.uint8), 4 * offsets)
        if self._room > 0:
            lengths = np.diff(offsets)
            is_cacheable = lengths <= _MAX_CACHED_CHUNK_BYTES
            entries = zip(chunks, encoded.to_numpy(zero_copy_only=False))
            self._known.update(compress(entries, is_cacheable.tolist()))
            self._room -= np.sum(_ENTRY_BYTES + 4 * lengths[is_cacheable])
        return encoded
