"""Detect benchmark contamination in training documents using winnowing.

Winnowing selects the minimum hash in each sliding window of word k-grams as a fingerprint
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). The selection depends only on the words in the
window, so two texts that share a span of that length also share a fingerprint within it. Documents
are joined to benchmark items on fingerprint, and each candidate match is extended word by word in
both directions. Matches are verified on the words, so hash collisions cause no false positives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from annals.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine,
    hash_windows,
    owners,
    concat_ranges,
    run_start_mask,
)
from annals.llm.tasks import Columns, columns_except, sanitize_text, with_text_columns
from annals.llm.words import ALPHANUMERIC, Words
from annals.operators.lookup import Lookup
from annals.sources.scratch import materialize

# Number of k-grams per winnowing window. A span of ten words gives k = 7.
GRAMS_PER_WINDOW = 4
# A bitmap of benchmark fingerprints (at most 16 MiB) filters out most non-matches before the join.
_BITS_PER_FINGERPRINT, _MOST_BITS = 1024, 1 << 27

# An anchor holds a fingerprint, its ``start`` position, the preceding words in reverse order
# (``before``) and the words from that position on (``onward``).
_ANCHORS_SCHEMA = """n_words long, anchors array<struct<
    fingerprint: long, span: int, start: int, before: array<string>, onward: array<string>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10
) -> DataFrame:
    """Find all matches of ``span`` consecutive words between documents and benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items shorter than ``span`` must match
    in full, and items with no words are skipped. Words are runs of ASCII letters, digits and
    non-ASCII characters. Only ASCII letters are lowercased.

    Returns one row per input row with ``doc_id``, ``n_words``, the matched ``spans`` as half-open
    ranges of word positions, their total length ``n_hit``, and the distinct matching ``item_ids``.
    Each row is evaluated on its own text, even if its id is null or duplicated. Items with a null
    id produce matches but are omitted from ``item_ids``, and duplicate items count once. Null text
    is treated as empty.

    Texts are never truncated, empty input gives an empty result, and other columns are ignored.
    """
    scanned_df, matches_df = _find_matching_spans(docs, benchmark, span)
    doc_matches = matches_df.withColumn(
        "word", explode(sequence("first", "last"))
    ).groupBy("document")
    doc_matches = doc_matches.agg(
        sort_array(collect_set("word")).alias("words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = coalesce("words", array())
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
    return scanned_df.join(doc_matches, "document", "left").select(
        "document.doc_id",
        "n_words",
        size(positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = 10
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, preserving all columns."""
    _, matches_df = _find_matching_spans(docs, benchmark, span)
    keyed_df = docs.select(
        _document_key(), struct(*columns_except(docs, [])).alias("old")
    )
    contaminated = Lookup(matches_df.select("document").distinct(), ["document"])
    return contaminated.join_to(keyed_df, "left_anti").select("old.*")


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and fingerprint of the minimum-hash k-gram in each ``span``-word window.

    Ties go to the rightmost k-gram.
    """
    width = min(GRAMS_PER_WINDOW, (span + 1) // 2)
    starts, gram_hashes, gram_bounds = hash_windows(hashes, bounds, span - width + 1)
    min_hashes = gram_hashes.copy()
    offsets = np.zeros(len(gram_hashes), np.int8)
    for offset in range(1, width):
        np.putmask(
            offsets[:-offset], gram_hashes[offset:] <= min_hashes[:-offset], offset
        )
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    windows = concat_ranges(
        gram_bounds[:-1], np.maximum(np.diff(gram_bounds) - width + 1, 0)
    )
    selected = windows + offsets[windows]
    selected = selected[run_start_mask(selected)]
    return starts[selected], combine(np.array([span]), gram_hashes[selected])


def _document_key() -> Column:
    digest = xxhash64(sanitize_text()).alias("digest")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("document")


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, span: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts by ``document``, and each match's ``first`` and ``last`` word position."""
    items_df = with_text_columns(
        benchmark.select("item_id", "text"),
        partial(_extract_item_anchors, span),
        _ANCHORS_SCHEMA,
    )
    item_lookup = Lookup(
        items_df.select("item_id", inline("anchors"))
        .select(
            "fingerprint", "item_id", struct("span", "before", "onward").alias("item")
        )
        .distinct(),
        ["fingerprint"],
    )
    count, spans = item_lookup.rows.agg(F.count("*"), collect_set("item.span")).first()
    extract_anchors = partial(
        _extract_document_anchors,
        spans or [span],
        _build_bitmap(item_lookup.rows, count),
    )
    scanned_df = with_text_columns(
        docs.select(_document_key(), "text"), extract_anchors, _ANCHORS_SCHEMA
    )
    scanned_df = materialize(
        scanned_df.select("document", "n_words", "anchors"), "fingerprints"
    ).rows

    def match_length(side: str) -> Column:
        equal = zip_with(
            side, f"item.{side}", lambda a, b: coalesce(a == b, lit(False))
        )
        return (array_position(array_append(equal, False), False) - 1).cast("int")

    start = col("start")
    extended_df = item_lookup.join_to(
        scanned_df.select("document", inline("anchors"))
    ).withColumns(
        {
            "first": start - match_length("before"),
            "last": start + match_length("onward") - 1,
        }
    )
    return scanned_df.drop("anchors"), extended_df.where(
        "last - first + 1 >= item.span"
    )


def _build_bitmap(fingerprints_df: DataFrame, count: int) -> np.ndarray:
    num_bits = min(_BITS_PER_FINGERPRINT << count.bit_length(), _MOST_BITS)
    cells = fingerprints_df.groupBy(
        expr(f"pmod(fingerprint, {num_bits}) DIV 64").alias("cell")
    )
    cells = cells.agg(
        expr("bit_or(shiftleft(1L, int(pmod(fingerprint, 64)))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _extract_item_anchors(longest: int, texts: pa.Array) -> Columns:
    words = Words(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    span_at = np.minimum(words.counts, longest)[owners(words.bounds)]
    anchors = {}
    for span in {longest, *np.unique(span_at).tolist()}:
        positions, fingerprints = winnow(hashes, words.bounds, span)
        anchors[span] = (
            positions[span_at[positions] == span],
            fingerprints[span_at[positions] == span],
        )
    return _with_context(words, anchors)


def _extract_document_anchors(
    spans: Sequence[int], bitmap: np.ndarray, texts: pa.Array
) -> Columns:
    words = Words(texts, ALPHANUMERIC, lower=True)
    hashes, anchors = words.hashes(), {}
    for span in spans:
        positions, fingerprints = winnow(hashes, words.bounds, span)
        cells = bitmap[
            ((fingerprints >> 6) & np.uint64(len(bitmap) - 1)).view(np.int64)
        ]
        in_bitmap = ((cells >> (fingerprints & np.uint64(63))) & np.uint64(1)) > 0
        anchors[span] = positions[in_bitmap], fingerprints[in_bitmap]
    return _with_context(words, anchors)


def _with_context(
    words: Words, anchors: dict[int, tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Return each text's word count and anchors, with the context needed to verify a match."""
    spans = np.repeat(
        list(anchors), [len(positions) for positions, _ in anchors.values()]
    )
    positions, fingerprints = map(np.concatenate, zip(*anchors.values()))
    order = np.argsort(positions, kind="stable")
    spans, positions, fingerprints = spans[order], positions[order], fingerprints[order]
    bounds = np.searchsorted(positions, words.bounds)
    rows = owners(bounds)

    starts = positions - words.bounds[rows]
    num_before = np.minimum(starts, GRAMS_PER_WINDOW - 1)
    num_onward = np.minimum(words.counts[rows] - starts, spans)
    fields = {
        "fingerprint": fingerprints.view(np.int64),
        "span": spans,
        "start": starts,
        "before": to_list_array(
            words.strings(-concat_ranges(1 - positions, num_before)),
            lengths_to_offsets(num_before),
        ),
        "onward": to_list_array(
            words.strings(concat_ranges(positions, num_onward)),
            lengths_to_offsets(num_onward),
        ),
    }
    return [
        words.counts,
        to_list_array(pa.record_batch(fields).to_struct_array(), bounds),
    ]
