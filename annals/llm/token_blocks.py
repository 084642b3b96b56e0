"""Persist texts as token blocks, so multi-pass jobs tokenize and hash them only once.

Texts are split on ASCII whitespace, A to Z are lowercased, and each text gets one end token.
A token's *symbol* is its 64-bit hash, or a small integer if it is in ``common_words``. The choice
of common words affects only the shuffle size.
"""

import gc
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, from_json, get, lit

from annals.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    sort_hashes,
)
from annals.llm.blocks import BLOCK_BYTES
from annals.llm.exchange import OVERFLOW_MARKER, pack, unpack_payloads
from annals.llm.tasks import Columns, map_batches, rebatch_by_size, batch_texts
from annals.llm.words import Words
from annals.sources.files import Folder
from annals.sources.tables import writer

# End-of-text symbol, also used as the context preceding a text's first word.
END_TOKEN = np.uint64(1)

_FIRST_COMMON_SYMBOL = 2
_SAMPLED_BLOCKS = 8
_BLOCK_SCHEMA = (
    "part int, place int, size long, words binary, codes binary, lengths binary"
)
# Rows are megabytes each, and by default Parquet buffers 100 rows before checking the page size.
# Packed rows are already compressed and unique, so compression and dictionary encoding are off.
PACKED_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens, where token ``i`` has the symbol ``words[codes[i]]``.

    ``bounds`` holds each text's token offsets. The final end token wraps around to precede the
    first word.
    """

    words: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpacked(
        cls, block: pa.Table | pa.RecordBatch, common_words: np.ndarray
    ) -> "Tokens":
        words, _ = unpack_payloads(block["words"], np.uint64)
        hits, ranks = HashIndex(common_words).matches(words)
        words[hits] = ranks + _FIRST_COMMON_SYMBOL
        codes = (
            np.stack(unpack_payloads(block["codes"], *[np.uint8] * 4)[:-1], axis=1)
            .view("<u4")
            .ravel()
        )
        return cls(
            words,
            codes.astype(np.int64),
            lengths_to_offsets(unpack_payloads(block["lengths"], np.int64)[0]),
        )

    @classmethod
    def of_each(
        cls, batches: Iterator[pa.RecordBatch], common_words: np.ndarray
    ) -> Iterator["Tokens"]:
        for batch in batches:
            for i in range(len(batch)):
                yield cls.unpacked(batch[i : i + 1], common_words)

    def __len__(self) -> int:
        return len(self.codes)

    def symbols(self, positions: np.ndarray) -> np.ndarray:
        return self.words[self.codes[positions]]


class TokenBlocks:
    """A Parquet table of ``count`` token blocks, one per row, covering ``size`` bytes of text.

    Columns other than ``text`` become arrays with one element per text in the block.
    """

    def __init__(self, texts: DataFrame, folder: Folder):
        self.spark = texts.sparkSession
        path = folder.child("tokens")
        array_fields = [
            f"{name} array<{dtype}>" for name, dtype in texts.dtypes if name != "text"
        ]
        tokenize = partial(_tokenize, BLOCK_BYTES.get(self.spark))
        blocks_df = map_batches(
            texts, tokenize, ", ".join([_BLOCK_SCHEMA, *array_fields])
        )
        writer(blocks_df).options(**PACKED_WRITE_OPTIONS).parquet(path)
        self.rows = self.spark.read.schema(blocks_df.schema).parquet(path)

        totals = self.rows.groupBy("part").agg(count("*"), F.sum("size")).toArrow()
        partition_ids, block_counts, sizes = (
            column.to_numpy() for column in totals.columns
        )
        self._firsts = lengths_to_offsets(
            np.bincount(np.repeat(partition_ids, block_counts))
        )
        self.count = max(int(block_counts.sum()), 1)
        self.size = int(sizes.sum())

    def only(self, block_ids: range) -> DataFrame:
        """Return the rows for ``block_ids``, adding each id as a ``block`` column."""
        partition_bounds = (
            np.searchsorted(self._firsts, [block_ids[0], block_ids[-1]], side="right")
            - 1
        )
        partition_offsets = from_json(
            lit(json.dumps(self._firsts.tolist())), "array<int>"
        )
        block_id = get(partition_offsets, "part") + col("place")
        is_selected = block_id.between(block_ids[0], block_ids[-1]) & (
            (block_id - block_ids[0]) % block_ids.step == 0
        )
        # The filter on `part` is pushed down, so Parquet statistics skip other partitions' files.
        selected_df = self.rows.where(
            col("part").between(*partition_bounds.tolist()) & is_selected
        )
        return selected_df.withColumn("block", block_id)

    def common_words(self) -> np.ndarray:
        """Return the hashes of the most frequent words in an evenly spaced sample of blocks."""
        sample = self.only(
            range(0, self.count, math.ceil(self.count / _SAMPLED_BLOCKS))
        )
        counts = map_batches(sample, _count_repeated_words, "word long, n long")
        totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
        top_words = totals.orderBy(desc("n"), "word").limit(
            OVERFLOW_MARKER - _FIRST_COMMON_SYMBOL
        )
        return top_words.toArrow()["word"].to_numpy().view(np.uint64)


@cache
def _freeze_imports() -> None:
    """Exclude a worker's imported modules from the garbage collection run after each task.

    A pass over the blocks runs many short tasks, so scanning every module each time is costly.
    """
    gc.collect()
    gc.freeze()


def _tokenize(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(rebatch_by_size(batches, limit)):
        factorized, lengths = [], []
        for batch in batch_texts(block["text"]):
            words = Words(batch, lower=True)
            factorized.append(
                _factorize_with_counts(
                    np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
                )
            )
            lengths.append(words.counts + 1)
        text_bytes = pc.sum(pc.binary_length(block["text"])).as_py()
        row = (
            partition_id,
            block_index,
            text_bytes,
            *_pack_tokens(factorized),
            pack(np.concatenate(lengths)),
        )
        extra_columns = block.drop_columns(["text"]).columns
        list_arrays = (
            to_list_array(column, lengths_to_offsets([len(block)]))
            for column in extra_columns
        )
        yield [*([value] for value in row), *list_arrays]
    _freeze_imports()


def _factorize_with_counts(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the unique hashes, each input's index into them, and their counts."""
    sorted_hashes, sort_indices = sort_hashes(hashes)
    run_starts = np.flatnonzero(run_start_mask(sorted_hashes))
    codes = np.empty(len(hashes), np.int32)
    counts = np.diff(run_starts, append=len(sorted_hashes))
    codes[sort_indices] = np.repeat(np.arange(len(run_starts), dtype=np.int32), counts)
    return sorted_hashes[run_starts], codes, counts


def _pack_tokens(batches: list[tuple[np.ndarray, ...]]) -> tuple[bytes, bytes]:
    """Merge ``_factorize_with_counts`` results into a packed vocabulary and packed token codes.

    The vocabulary is sorted by descending frequency, so most codes are small and compress best
    when split into byte planes (all first bytes, then all second bytes, and so on).
    """
    hashes, batch_codes, counts = zip(*batches)
    words, merged_codes, _ = _factorize_with_counts(np.concatenate(hashes))
    frequency_order = np.argsort(
        -np.bincount(merged_codes, np.concatenate(counts)), kind="stable"
    )
    ranks = np.empty(len(words), "<u4")
    ranks[frequency_order] = np.arange(len(words))
    batch_ranks = np.split(
        ranks.take(merged_codes),
        np.cumsum([len(batch_hashes) for batch_hashes in hashes]),
    )
    codes = np.concatenate(list(map(np.take, batch_ranks, batch_codes)))
    byte_planes = (
        np.ascontiguousarray(codes.view(np.uint8)[byte::4]) for byte in range(4)
    )
    return pack(words[frequency_order]), pack(*byte_planes)


def _count_repeated_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for tokens in Tokens.of_each(batches, np.empty(0, np.uint64)):
        counts = np.bincount(tokens.codes)
        is_repeated = (counts > 1) & (tokens.words != END_TOKEN)
        yield tokens.words[is_repeated].view(np.int64), counts[is_repeated]
