"""Suffix tree branches: contexts infrequent enough for a single task to process all their tokens.

A branch consists of a root context whose suffix is in the trunk (see ``suffix_tree``), plus all
longer contexts that end in it. A token's *path* through a branch is the root context's key,
followed by the words preceding that context, nearest first.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa

from annals.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    combine,
    mix64,
    owners,
    concat_ranges,
    run_start_mask,
    sort_hashes,
    row_sums,
)
from annals.llm.exchange import (
    ENTRIES_PER_BATCH,
    OVERFLOW_MARKER,
    pack,
    unpack_payloads,
)

# Candidate weights for interpolating a context's distribution with that of its suffix.
INTERPOLATION_WEIGHTS = np.array([0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.99])
# Pads a path beyond the start of the text or the maximum depth.
NULL_SYMBOL = np.uint64(0)


def leave_one_out_probability(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Estimate a token's probability from all other tokens observed in its context."""
    return (counts - 1) / np.maximum(totals - 1, 1)


def select_best_weights(gains: np.ndarray, min_divergence: float) -> np.ndarray:
    """Return each context's highest-gain weight, or zero if the gain is below ``min_divergence``."""
    weights = np.zeros(len(gains))
    eligible_idx = np.flatnonzero(gains.max(axis=1) >= min_divergence)
    weights[eligible_idx] = INTERPOLATION_WEIGHTS[gains[eligible_idx].argmax(axis=1)]
    return weights


@dataclass(frozen=True)
class Branches:
    """One shard's contexts, with their successors flattened into ``words`` and ``counts``.

    Attributes:
        nodes: trunk node of each context's suffix, or -1 if the suffix is also in the branch.
        sizes: number of distinct successor words per context.
    """

    keys: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def grown(
        cls,
        words: np.ndarray,
        nodes: np.ndarray,
        paths: Sequence[np.ndarray],
        trunk_counts: np.ndarray,
        min_count: int,
        min_divergence: float,
    ) -> "Branches":
        """Build branches level by level, counting contexts and scoring them against their suffixes.

        Successors of trunk nodes are counted in other shards, so each root context is assumed to
        have its maximum possible divergence until ``settled`` computes the actual value.
        """
        # Later sorts preserve this order within each context, keeping equal successors contiguous.
        _, input_idx = sort_hashes(mix64(words))
        words = words[input_idx]
        keys = paths[0][input_idx]
        token_suffix_probs = None
        levels = []
        for prev_words in [*paths[1:], None]:
            keys, order = sort_hashes(keys)
            words = words[order]
            is_context_start = run_start_mask(keys)
            pair_offsets = np.append(
                np.flatnonzero(is_context_start | run_start_mask(words)), len(keys)
            )
            context_offsets = np.flatnonzero(
                np.append(is_context_start, True)[pair_offsets]
            )
            sizes = np.diff(context_offsets)
            totals = np.diff(pair_offsets[context_offsets])
            # Without a repeated successor, a context and all its extensions have negative gain.
            is_eligible = (totals > sizes) | (min_divergence < 0)
            active_idx = np.flatnonzero(is_eligible & (totals >= min_count))
            starts = pair_offsets[context_offsets[active_idx]]
            sizes = sizes[active_idx]
            totals = totals[active_idx]
            pair_idx = concat_ranges(context_offsets[active_idx], sizes)
            pair_starts = pair_offsets[pair_idx]
            contexts = owners(lengths_to_offsets(sizes))
            counts = pair_offsets[pair_idx + 1] - pair_starts

            repeated_idx = np.flatnonzero(counts > 1)
            if levels:
                suffixes = np.full(len(active_idx), -1)
                suffix_probs = token_suffix_probs[order[pair_starts[repeated_idx]]]
            else:
                suffixes = nodes[input_idx[order[starts]]].astype(np.int64)
                suffix_probs = leave_one_out_probability(
                    counts[repeated_idx], trunk_counts[suffixes[contexts[repeated_idx]]]
                )
            weights = select_best_weights(
                _compute_gains(contexts, counts, totals, suffix_probs), min_divergence
            )
            level = cls(
                keys[starts], suffixes, weights, sizes, words[pair_starts], counts
            )
            levels.append(level._kept())
            should_expand = _gain_upper_bound(totals, sizes) >= min_divergence
            if prev_words is None or not should_expand.any():
                break

            token_idx = concat_ranges(starts[should_expand], totals[should_expand])
            prev_words = prev_words[input_idx := input_idx[order[token_idx]]]
            has_prev = prev_words != NULL_SYMBOL
            repeats = counts * should_expand[contexts]
            token_suffix_probs = np.repeat(
                leave_one_out_probability(counts, totals[contexts]), repeats
            )[has_prev]
            input_idx = input_idx[has_prev]
            token_idx = token_idx[has_prev]
            words = words[token_idx]
            keys = combine(keys[token_idx], prev_words[has_prev])
        return cls.joined(levels)

    @classmethod
    def joined(cls, parts: Iterable["Branches"]) -> "Branches":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    @classmethod
    def unpacked(cls, rows: pa.Table | pa.RecordBatch) -> "Branches":
        *contexts, _ = unpack_payloads(
            rows["branches"], np.uint64, np.int64, np.float64, np.int64
        )
        *successors, _ = unpack_payloads(rows["successors"], np.uint64, np.int64)
        return cls(*contexts, *successors)

    def packed(self) -> list[list[bytes]]:
        """Serialize to a single row with ``branches`` and ``successors`` columns."""
        contexts = pack(self.keys, self.nodes, self.weights, self.sizes)
        return [[contexts], [pack(self.words, self.counts)]]

    def open_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the words and trunk nodes whose counts are still needed to score root contexts."""
        nodes = np.repeat(self.nodes, self.sizes)
        needs_lookup = (nodes >= 0) & (self.counts > 1)
        return self.words[needs_lookup], nodes[needs_lookup]

    def settled(self, suffix_probs: np.ndarray, min_divergence: float) -> "Branches":
        """Finalize the root context weights and return the retained contexts.

        ``suffix_probs`` holds the ``leave_one_out_probability`` of each pair from ``open_pairs``.
        """
        roots = self._only(self.nodes >= 0)
        weights = self.weights.copy()
        offsets = lengths_to_offsets(roots.sizes)
        gains = _compute_gains(
            owners(offsets), roots.counts, row_sums(roots.counts, offsets), suffix_probs
        )
        weights[self.nodes >= 0] = select_best_weights(gains, min_divergence)
        return replace(self, weights=weights)._kept()

    def indexed(self) -> list[list[bytes]]:
        """Serialize to one ``BranchIndex`` row with ``contexts``, ``common`` and ``rare`` columns."""
        offsets = lengths_to_offsets(self.sizes)
        is_common = self.words < OVERFLOW_MARKER
        contexts = owners(offsets)
        counts = self.counts.astype(np.uint32)
        common = np.flatnonzero(is_common)
        rare = np.flatnonzero(~is_common)
        common = common[
            sort_hashes(
                _pack_pair_keys(contexts[common], self.words[common], len(self.keys))
            )[1]
        ]
        pair_keys, order = sort_hashes(
            combine(self.keys[contexts[rare]], self.words[rare])
        )
        return [
            [
                pack(
                    self.keys,
                    self.weights,
                    row_sums(self.counts, offsets),
                    row_sums(is_common, offsets),
                )
            ],
            [pack(counts[common], self.words[common].astype(np.uint16))],
            [pack(pair_keys, counts[rare[order]])],
        ]

    def _kept(self) -> "Branches":
        return self._only(self.weights > 0)

    def _only(self, mask: np.ndarray) -> "Branches":
        contexts = (
            column[mask] for column in (self.keys, self.nodes, self.weights, self.sizes)
        )
        successor_mask = np.repeat(mask, self.sizes)
        return Branches(
            *contexts, self.words[successor_mask], self.counts[successor_mask]
        )


class BranchIndex:
    """Index of one shard's retained contexts, stored presorted for lookup.

    ``common`` successor words, which have small symbol IDs, are sorted by context and symbol.
    ``rare`` ones are sorted by the combined hash of context and word.
    """

    def __init__(self, rows: pa.Table):
        contexts = unpack_payloads(
            rows["contexts"], np.uint64, np.float64, np.int64, np.int64
        )
        self._keys, self._weights, self._totals, sizes, _ = contexts
        self._known = HashIndex(self._keys)
        counts, words, _ = unpack_payloads(rows["common"], np.uint32, np.uint16)
        self._common = (
            _pack_pair_keys(owners(lengths_to_offsets(sizes)), words, len(sizes)),
            counts,
        )
        self._rare = unpack_payloads(rows["rare"], np.uint64, np.uint32)[:-1]

    def predict(
        self, words: np.ndarray, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return each token's probability from its branch and the remaining backoff weight."""
        levels = [[] for _ in paths]
        for start in range(0, len(words), ENTRIES_PER_BATCH):
            batch_paths = (path[start : start + ENTRIES_PER_BATCH] for path in paths)
            for level, keys in zip(levels, accumulate(batch_paths, combine)):
                token_idx, contexts = self._known.matches(keys)
                level.append((start + token_idx, contexts))

        probs = np.zeros(len(words))
        backoff_weights = np.ones(len(words))
        for level in filter(None, levels):
            token_idx, contexts = map(np.concatenate, zip(*level))
            weights = self._weights[contexts]
            probs[token_idx] = (
                weights * self._shares(contexts, words[token_idx])
                + (1 - weights) * probs[token_idx]
            )
            backoff_weights[token_idx] *= 1 - weights
        return probs, backoff_weights

    def _shares(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's relative frequency among its context's successors."""
        common = np.flatnonzero(words < OVERFLOW_MARKER)
        rare = np.flatnonzero(words >= OVERFLOW_MARKER)
        counts = np.empty(len(words))
        pair_keys = _pack_pair_keys(contexts[common], words[common], len(self._keys))
        counts[common] = _lookup_counts(pair_keys, *self._common)
        counts[rare] = _lookup_counts(
            combine(self._keys[contexts[rare]], words[rare]), *self._rare
        )
        return counts / self._totals[contexts]


def _pack_pair_keys(
    contexts: np.ndarray, words: np.ndarray, num_contexts: int
) -> np.ndarray:
    """Pack each (context index, common word) pair into the high bits of a 64-bit key."""
    pair_keys = contexts.view(np.uint64) << OVERFLOW_MARKER.bit_length()
    pair_keys |= words
    pair_keys <<= 64 - OVERFLOW_MARKER.bit_length() - num_contexts.bit_length()
    return pair_keys


def _lookup_counts(
    query_keys: np.ndarray, sorted_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the count for each query key, or zero if it is not in ``sorted_keys``."""
    result = np.zeros(len(query_keys), counts.dtype)
    if len(sorted_keys):
        query_keys, order = sort_hashes(query_keys)
        match_idx = np.searchsorted(sorted_keys[:-1], query_keys)
        result[order] = counts[match_idx] * (sorted_keys[match_idx] == query_keys)
    return result


def _gain_upper_bound(totals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return, for each context, an upper bound on the divergence of any longer context ending in it.

    A context with one distinct successor allows no further gain. Otherwise, ``k`` of a suffix's ``n``
    tokens gain at most ``k * log((n - 1) / (k - 1))``, which is below ``(n - 1) / e + log(n - 1)``.
    """
    leave_one_out_totals = np.maximum(totals - 1, 1)
    return (leave_one_out_totals / np.e + np.log(leave_one_out_totals)) * (sizes > 1)


def _compute_gains(
    contexts: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    suffix_probs: np.ndarray,
) -> np.ndarray:
    """Compute each context's divergence (log-likelihood gain) at each interpolation weight.

    ``suffix_probs`` holds the suffix's probabilities for words that follow a context more than once.
    Singletons have zero leave-one-out probability, so their gain does not depend on the suffix.
    """
    repeated_idx = np.flatnonzero(counts > 1)
    contexts = contexts[repeated_idx]
    counts = counts[repeated_idx].astype(float)
    num_contexts = len(totals)
    ratios = leave_one_out_probability(counts, totals[contexts]) / suffix_probs
    gains = np.outer(
        np.log1p(-INTERPOLATION_WEIGHTS),
        totals - np.bincount(contexts, counts, num_contexts),
    )
    for row, weight in zip(gains, INTERPOLATION_WEIGHTS):
        row += np.bincount(
            contexts, counts * np.log1p(weight * (ratios - 1)), num_contexts
        )
    return gains.T
