"""Read and write compact binary files of token ids in document order.

Each file ranks its ids by frequency and stores the ranks instead, so common tokens take one byte.
Ranks are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): each takes one to four bytes,
and its length is stored as two bits in a separate control stream. Decoding therefore uses
vectorized table lookups, with no per-token branching.

Each file embeds its own ranking, so it can be read independently and the corpus is tokenized once,
without materializing all ids for a global count. All integers are little-endian:

    header    "TOKR", then as uint32: CRC-32 of the body, document count, rank count, token count
    index     int64 document ids; a null flag byte per id (1 if null); uint32 token counts
    ranking   the uint32 token id of each rank
    control   two bits per token, least significant first: its byte length minus one
    data      the ranks

A ``manifest`` Parquet table in the same folder lists the files in order. It is written last.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32
from tokenizers import Tokenizer

from annals.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    lengths_to_offsets,
    unaligned_view,
)
from annals.llm.blocks import BLOCK_BYTES, estimate_block_count
from annals.llm.chunks import ChunkEncoder, RaggedArray, split_chunks
from annals.llm.exchange import MAX_TASKS
from annals.llm.storage import creating, create_output_dir, opened
from annals.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_size,
    batch_texts,
)
from annals.settings import MIB
from annals.sources.files import Folder

MAGIC = b"TOKR"
MANIFEST = "manifest"
# A byte-level tokenizer never merges these with a preceding letter.
PUNCTUATION = b".,;:!?"

# Each task writes several files, because its cache hit rate improves as it sees more words.
_FILES_PER_TASK = 8
_BATCH_BYTES = 2 * MIB
_CHUNKS_PER_CALL = 256
_HEADER = struct.Struct("<4s4I")
# Lookup table from a control byte to the byte lengths of its four values.
_LENGTHS_BY_CONTROL_BYTE = (
    (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
).astype(np.uint8)


class TokenFile(NamedTuple):
    """Document ids, their concatenated token ids, and each document's offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def write_token_files(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int
) -> None:
    """Tokenize every ``text``, append ``end_id``, and write the ids to a new folder.

    ``tokenizer`` is the JSON definition of a byte-level BPE for the ``tokenizers`` library; no
    special tokens are added. Each row is a document, and a null or empty text yields only
    ``end_id``. Documents are sorted by ``doc_id``, nulls last, with the text's CRC-32 as tiebreaker.

    A document is never split across files, regardless of length. Empty input produces only an
    empty manifest. Other columns are ignored.
    """
    _load_tokenizer(tokenizer)
    spark = docs.sparkSession
    num_blocks = estimate_block_count(docs)
    num_tasks = max(
        num_blocks // _FILES_PER_TASK,
        min(num_blocks, spark.sparkContext.defaultParallelism),
    )
    # The checksum spreads rows with duplicate or null ids across partitions.
    sort_keys = asc_nulls_last("doc_id"), crc32("text")
    partitioned_df = select_id_and_text(docs).repartitionByRange(
        min(num_tasks, MAX_TASKS.get(spark)), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "text")
    folder = create_output_dir(spark, path)
    write_partition = partial(
        _write_files, folder, BLOCK_BYTES.get(spark), tokenizer, end_id
    )
    manifest = map_batches(
        sorted_df, write_partition, "part int, name string, offset long, n_tokens long"
    )
    manifest.write.parquet(Folder(spark, path).child(MANIFEST))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary; decode it with ``numpy.frombuffer(ids, "<u4")``. A corrupt file raises an
    error.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet(folder.child(MANIFEST))
    # The unpartitioned window sums only one row per writer task.
    partition_totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    file_offsets = manifest.join(
        partition_totals.select("part", partition_offset.alias("before")), "part"
    )
    file_offsets = file_offsets.select(
        "name", (col("before") + col("offset")).alias("start")
    )
    return map_batches(
        file_offsets.repartition(
            min(manifest.count() // 2 + 1, MAX_TASKS.get(spark)), "name"
        ),
        partial(_read_files, folder.uri().rstrip("/")),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_file(token_file: TokenFile) -> bytes:
    counts = np.bincount(token_file.ids)
    rank_to_id = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), "<u4")
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    sections = [
        token_file.doc_ids.fill_null(0).to_numpy().astype("<i8"),
        token_file.doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.diff(token_file.bounds).astype("<u4"),
        rank_to_id.astype("<u4"),
        *encode_stream_vbyte(id_to_rank[token_file.ids]),
    ]
    body = b"".join(section.tobytes() for section in sections)
    header_counts = len(token_file.doc_ids), len(rank_to_id), len(token_file.ids)
    return _HEADER.pack(MAGIC, zlib.crc32(body), *header_counts) + body


def decode_file(content: bytes) -> TokenFile:
    magic, checksum, num_docs, num_ranks, num_tokens = _HEADER.unpack_from(
        content.ljust(_HEADER.size)
    )
    body = np.frombuffer(content, np.uint8)[_HEADER.size :]
    if magic != MAGIC or checksum != zlib.crc32(body):
        raise ValueError("not a token file, or a damaged one")
    section_sizes = [
        8 * num_docs,
        num_docs,
        4 * num_docs,
        4 * num_ranks,
        (num_tokens + 3) // 4,
    ]
    doc_ids, null_mask, lengths, rank_to_id, control, data = np.split(
        body, np.cumsum(section_sizes)
    )
    return TokenFile(
        pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
        rank_to_id.view("<u4").copy()[decode_stream_vbyte(control, data, num_tokens)],
        lengths_to_offsets(lengths.view("<u4")),
    )


def encode_stream_vbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit integers as Stream VByte control bytes and data bytes."""
    codes = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    byte_mask = np.ones((len(values), 4), bool)
    for byte in (1, 2, 3):
        byte_mask[:, byte] = needs_byte = values >= 1 << 8 * byte
        codes[: len(values)] += needs_byte
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, np.compress(
        byte_mask.ravel(), values.astype("<u4", copy=False).view(np.uint8)
    )


def decode_stream_vbyte(
    control: np.ndarray, data: np.ndarray, count: int
) -> np.ndarray:
    lengths = _LENGTHS_BY_CONTROL_BYTE.take(control, axis=0).ravel()[:count]
    offsets = lengths_to_offsets(lengths)
    if offsets[-1] != len(data):
        raise ValueError("the control bytes do not match the data")
    return (
        unaligned_view(data, "<u4")[offsets[:-1]]
        & LOW_BYTE_MASKS.astype("<u4")[lengths]
    )


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer: bytes) -> tuple[Tokenizer, np.ndarray]:
    """Load and validate the tokenizer, returning it with each token's byte length by id."""
    config = json.loads(tokenizer)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space", True)
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves texts as they are"
        )
    hf_tokenizer = Tokenizer.from_buffer(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    vocabulary = hf_tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in config["added_tokens"]:
        chunks, _ = split_chunks(pa.array([token["content"]]), PUNCTUATION)
        if len(chunks) > 1 or token["lstrip"] or token["rstrip"]:
            raise ValueError(
                f"the added token {token['content']!r} reaches across words"
            )
        token_lengths[token["id"]] = len(token["content"].encode())
    return hf_tokenizer, token_lengths


def _tokenize(tokenizer: bytes, chunks: list[str]) -> RaggedArray:
    """Encode many chunks per tokenizer call, then recover chunk offsets from token byte lengths."""
    hf_tokenizer, token_lengths = _load_tokenizer(tokenizer)
    # Chunks may be concatenated only where the boundary is a valid split point.
    group_starts = [
        i
        for i, chunk in enumerate(chunks)
        if i % _CHUNKS_PER_CALL == 0
        or chunk[0] not in " \n"
        or chunks[i - 1][-1].isspace()
    ]
    ids = []
    for start, end in pairwise([*group_starts, len(chunks)]):
        joined = "".join(chunks[start:end])
        ids += hf_tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
    ids = np.array(ids, np.int32)
    chunk_offsets = lengths_to_offsets(list(map(len, map(str.encode, chunks))))
    return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), chunk_offsets)


def _write_files(
    folder: str,
    limit: int,
    tokenizer: bytes,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encode = ChunkEncoder(partial(_tokenize, tokenizer), PUNCTUATION)
    partition_id = TaskContext.get().partitionId()
    file_offset = 0
    for file_index, rows in enumerate(rebatch_by_size(batches, limit)):
        encoded = list(map(encode, batch_texts(rows["text"], _BATCH_BYTES)))
        ids = np.concatenate(
            [np.insert(ids, doc_offsets[1:], end_id) for ids, doc_offsets in encoded]
        )
        lengths = np.concatenate(
            [np.diff(doc_offsets) + 1 for _, doc_offsets in encoded]
        )
        filename = f"tokens-{partition_id:07d}-{file_index:05d}.bin"
        with creating(f"{folder}/{filename}") as stream:
            stream.write(
                encode_file(TokenFile(rows["doc_id"], ids, lengths_to_offsets(lengths)))
            )
        yield [partition_id], [filename], [file_offset], [len(ids)]
        file_offset += len(ids)


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        with opened(f"{folder}/{file['name']}") as stream:
            doc_ids, ids, doc_offsets = decode_file(stream.read())
        starts = file["start"] + doc_offsets[:-1]
        yield doc_ids, starts, np.diff(doc_offsets), to_binary_array(
            ids.view(np.uint8), 4 * doc_offsets
        )
