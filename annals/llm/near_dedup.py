"""Near-duplicate detection using MinHash LSH, with odd sketches to filter candidate pairs.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Documents whose MinHash signatures match in at least one band become candidate pairs.
3. Each signature is compressed into an *odd sketch*: every MinHash value flips one bit of a bitmap.
   Shared values cancel in the XOR of two sketches, so its popcount estimates similarity, most
   accurately when similarity is high (Mitzenmacher, Pagh and Pham, WWW 2014). Candidates clearly
   below the threshold are pruned here, at the cost of a few bytes each.
4. Only the remaining candidates are re-read and verified by exact Jaccard similarity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, least, lit

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    combine,
    factorize,
    from_binary_array,
    hash_windows,
    mix64,
    run_start_mask,
    row_sums,
)
from annals.llm.tasks import Columns, select_id_and_text, batch_texts, with_text_columns
from annals.llm.tiles import connect_groups
from annals.llm.words import Words
from annals.operators.lookup import Lookup
from annals.sources.scratch import materialize

# Minimum weight of a document in a tile, which caps the number of rows per tile.
_ROW_WEIGHT = 1000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. The default false negative rate is one in five million at a
    similarity of 0.8, and one in ten billion at 0.85. Reduce ``band_size`` for lower thresholds.

    Attributes:
        margin: number of standard errors an estimate may fall below the threshold before the
            pair is pruned.
    """

    bands: int = 40
    band_size: int = 5
    sketch_bits: int = 512
    margin: float = 5.5

    @property
    def samples(self) -> int:
        return self.bands * self.band_size

    def sample(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature: its minimum per permutation, combined with the seed."""
        hashes = np.concatenate(sets).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        min_hashes = np.zeros((self.samples, len(sets)), np.uint32)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                hashes * multiplier, offsets[non_empty]
            )
        return combine(min_hashes.T, seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.reshape(-1, self.bands, self.band_size).sum(axis=2)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's odd sketch: the flip parity of every bit, packed into bytes."""
        bits = (signatures % np.uint64(self.sketch_bits)).astype(np.int64)
        bits += self.sketch_bits * np.arange(len(signatures))[:, None]
        flip_counts = np.bincount(
            bits.ravel(), minlength=self.sketch_bits * len(signatures)
        )
        return np.packbits(flip_counts & 1).reshape(len(signatures), -1)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of odd sketches."""
        hamming = np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).sum(
            axis=1
        )
        parity_bias = np.maximum(1 - 2 * hamming / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def standard_error(self, similarity: float) -> float:
        """Return an estimate's standard error due to MinHash sampling and sketch collisions."""
        sampling_var = similarity * (1 - similarity) / self.samples
        load = 8 * self.samples * (1 - similarity) / self.sketch_bits
        collision_var = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return math.sqrt(sampling_var + collision_var)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words``
    words is a single shingle. For each row, returns ``doc_id``, ``n_shingles``, ``component_id``
    (the minimum id in its component) and ``kept`` (whether the row has that id).

    Null or blank texts never match. Rows with a null id never match either, and are kept with a
    null component. Rows that share an id are treated as one document, which can match on any of
    its texts.

    Texts are never truncated, empty input produces empty output, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    raw_signatures_df = with_text_columns(
        texts,
        partial(_compute_signatures, shingle_words, minhash),
        "n_shingles long, digest binary, bands array<long>, sketch binary",
    )
    signatures_df = materialize(raw_signatures_df.drop("text"), "signatures").rows
    signatures_df = signatures_df.withColumn(
        "digest", expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )
    by_digest = signatures_df.where("digest IS NOT NULL").groupBy("digest")
    by_digest = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicates = Lookup(by_digest.where("copies > 1").drop("copies"), ["digest"])
    signatures_df = duplicates.join_to(signatures_df, "left").withColumn(
        "first", coalesce("first", "doc_id")
    )
    deduped_df = signatures_df.where("digest IS NOT NULL AND doc_id = first")

    buckets_df = deduped_df.select(
        explode("bands").alias("group"), "doc_id", lit(_ROW_WEIGHT).alias("weight")
    )
    exact_threshold = Fraction(str(threshold))
    compute_bounds = partial(
        _compute_pruning_bounds, texts, shingle_words, exact_threshold
    )
    lowest_estimate = threshold - minhash.margin * minhash.standard_error(threshold)
    approx_components_df = connect_groups(
        buckets_df,
        lambda assignments_df: assignments_df.join(
            deduped_df.select("doc_id", "sketch"), "doc_id"
        ),
        partial(_make_minhash_predicate, minhash, lowest_estimate),
        compute_bounds,
    )

    candidates_df = approx_components_df.join(deduped_df, "doc_id").select(
        col("component").alias("group"),
        "doc_id",
        greatest("n_shingles", lit(_ROW_WEIGHT)).alias("weight"),
    )
    components_df = connect_groups(
        materialize(candidates_df, "suspects").rows,
        lambda assignments_df: Lookup(assignments_df, ["doc_id"]).join_to(texts),
        partial(_make_jaccard_predicate, shingle_words, exact_threshold),
        compute_bounds,
    )

    component_lookup = Lookup(
        components_df.withColumnRenamed("doc_id", "first"), ["first"]
    )
    component_id = coalesce("component", "first")
    return component_lookup.join_to(signatures_df, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``, with all their columns."""
    duplicate_ids_df = (
        near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id")
    )
    return (
        Lookup(duplicate_ids_df, ["doc_id"]).join_to(docs, "left_anti").to(docs.schema)
    )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    sets = []
    for batch in batch_texts(texts):
        words = Words(batch, lower=True)
        hashes = words.hashes()
        _, shingles, offsets = hash_windows(hashes, words.bounds, size)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            if start < end:
                row_shingles = np.sort(shingles[start:end])
                sets.append(row_shingles[run_start_mask(row_shingles)])
            else:
                row_bytes = hashes[words.bounds[row] : words.bounds[row + 1]].tobytes()
                sets.append(
                    np.array(
                        [xxhash.xxh3_64_intdigest(row_bytes)] if row_bytes else [],
                        np.uint64,
                    )
                )
    return sets


def _compute_signatures(size: int, minhash: MinHash, texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, size)
    signatures = minhash.sample(sets)
    offsets = np.arange(len(sets) + 1)
    return [
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        to_list_array(
            minhash.band_keys(signatures).ravel().view(np.int64),
            offsets * minhash.bands,
        ),
        to_binary_array(
            minhash.odd_sketches(signatures).ravel(),
            offsets * (minhash.sketch_bits // 8),
        ),
    ]


def _compute_pruning_bounds(
    texts: DataFrame, size: int, threshold: Fraction, members: DataFrame
) -> DataFrame:
    """Compute per-document bounds for pruning pairs that cannot reach the threshold.

    ``burden`` counts the document's shingles that appear in no other component. These add to the
    union of any new pair but never to its intersection. The remaining shingles bound the
    intersection, which gives ``tolerance``, the maximum ``burden`` of a matching document.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, size)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        ]

    member_texts_df = Lookup(members, ["doc_id"]).join_to(texts)
    shingle_sets_df = with_text_columns(
        member_texts_df, compute_shingles, "shingles array<long>"
    )
    shingles_df = shingle_sets_df.select(
        "doc_id",
        "node",
        F.size("shingles").alias("n"),
        explode("shingles").alias("shingle"),
    )
    flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("node") < F.max("node")).alias("common")
    )
    shared_df = Lookup(flags_df.where("common"), ["shingle"]).join_to(
        shingles_df, "semi"
    )
    counts_df = shared_df.groupBy("doc_id", "n").agg(
        least(F.count("*"), "n").alias("common")
    )
    max_union = expr(f"common * {threshold.denominator} DIV {threshold.numerator}")
    return counts_df.groupBy("doc_id").agg(
        F.min(col("n") - col("common")).alias("burden"),
        F.max(max_union - col("n")).alias("tolerance"),
    )


def _make_minhash_predicate(
    minhash: MinHash, lowest_estimate: float, rows: pa.RecordBatch
) -> Callable:
    sketches = from_binary_array(rows["sketch"])[0].reshape(len(rows), -1)
    return lambda a, b: minhash.similarity(sketches[a], sketches[b]) >= lowest_estimate


def _make_jaccard_predicate(
    size: int, threshold: Fraction, rows: pa.RecordBatch
) -> Callable:
    """Build an exact Jaccard predicate. Shingles unique to a row only count toward its set size."""
    sets = shingle_sets(rows["text"], size)
    sizes = np.array([len(shingles) for shingles in sets])
    codes, _ = factorize(np.concatenate(sets))
    is_shared = np.bincount(codes)[codes] > 1
    shared_counts = row_sums(is_shared, lengths_to_offsets(sizes))
    shared_codes = np.split(codes[is_shared], np.cumsum(shared_counts))
    mask = np.zeros(len(codes), bool)

    def count_overlap(a: int, b: int) -> int:
        mask[shared_codes[a]] = True
        count = np.count_nonzero(mask[shared_codes[b]])
        mask[shared_codes[a]] = False
        return count

    def meets_threshold(
        overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        union = sizes[a] + sizes[b] - overlap
        return (overlap > 0) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(np.minimum(shared_counts[a], shared_counts[b]), a, b)
        a, b = a[is_match], b[is_match]
        overlaps = np.fromiter(
            map(count_overlap, a.tolist(), b.tolist()), np.int64, len(a)
        )
        is_match[is_match] = meets_threshold(overlaps, a, b)
        return is_match

    return is_similar
