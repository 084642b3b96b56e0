"""Batch tokenization as a shortest-path search.

The states of a *lattice* are the positions between input symbols, and each arc is a token that
matches the text between two states. A single forward pass finds the best path to every state, which
gives the encoding of every prefix.

Byte-pair encoding (BPE) fits this model even though it is defined by merges. A token sequence is a
valid BPE output if and only if each adjacent pair, encoded in isolation, yields the same two
tokens. Allowing an arc only after a token with which it forms such a pair leaves exactly one path.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from annals.llm.arrays import GOLDEN_RATIO_64, span_mask, run_start_mask

# Start-of-sequence sentinel token.
START = -1

_CODE_POINT_BITS = 21
_PAIR_CACHE_BITS = 21
# Below this many arcs, a scalar loop is faster than vectorized operations.
_MIN_VECTORIZED_SIZE = 100


class Arcs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    tokens: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Arcs":
        return Arcs(
            self.starts[selection], self.ends[selection], self.tokens[selection]
        )

    def relabelled(self, labels: np.ndarray) -> "Arcs":
        """Map tokens through ``labels``, dropping arcs with a negative label."""
        tokens = labels[self.tokens]
        return Arcs(self.starts, self.ends, tokens).only(tokens >= 0)

    @staticmethod
    def joined(parts: Sequence["Arcs"]) -> "Arcs":
        return Arcs(*(np.concatenate(column, dtype=np.int32) for column in zip(*parts)))


class Lexicon:
    """A deterministic transducer that maps a token string to its vocabulary index.

    ``readings`` optionally maps a vocabulary character to the input symbols that match it.
    """

    def __init__(
        self, vocabulary: Sequence[str], readings: Mapping[str, str] | None = None
    ):
        transitions, outputs = {}, [-1]
        for token_id, token in enumerate(vocabulary):
            state = 0
            for character in token:
                inputs = (readings or {}).get(character, character)
                keys = [state << _CODE_POINT_BITS | ord(symbol) for symbol in inputs]
                if keys[0] not in transitions:
                    transitions.update(dict.fromkeys(keys, len(outputs)))
                    outputs.append(-1)
                state = transitions[keys[0]]
            outputs[state] = token_id if token else -1
        self._moves = pd.Index(list(transitions), dtype=np.int64)
        # A missing transition has index -1 and leads back to state 0, which has no output.
        self._targets = np.array([*transitions.values(), 0])
        self._written = np.array(outputs, np.int32)

    def compose(self, symbols: np.ndarray, bounds: np.ndarray) -> Arcs:
        """Return an arc for every vocabulary match within a single input, shortest first."""
        is_interior = np.ones(len(symbols) + 1, bool)
        is_interior[bounds] = False
        positions = np.arange(len(symbols), dtype=np.int32)
        states = np.zeros(len(symbols), np.int64)
        matches = []
        while len(positions) or not matches:
            keys = states << _CODE_POINT_BITS | symbols[positions]
            positions = positions + 1
            states = self._targets[self._moves.get_indexer(keys)]
            matches.append(
                Arcs(positions - (len(matches) + 1), positions, states).relabelled(
                    self._written
                )
            )
            active = np.flatnonzero((states > 0) & is_interior[positions])
            positions = positions[active]
            states = states[active]
        return Arcs.joined(matches)


class MergeRule:
    """Determines which tokens can be adjacent in BPE output.

    Args:
        symbols: returns a token's initial symbols, before any merges.
        rank: returns the merge rank of an adjacent pair, or infinity if it never merges. The
            lowest rank merges first, and ties go to the leftmost pair.
    """

    def __init__(
        self, symbols: Callable[[int], list[str]], rank: Callable[[str, str], float]
    ):
        self._symbols, self._rank = symbols, rank
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        # Fixed-size cache of recent results. Each slot is a pair key with the result in bit 0.
        self._verdicts = np.full(1 << _PAIR_CACHE_BITS, -1, np.int64)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) - START) << 30 | right
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            pairs, inverse = np.unique(keys[misses], return_inverse=True)
            pair_tokens = ((pairs >> 30) + START).tolist(), (
                pairs & (1 << 30) - 1
            ).tolist()
            allowed = np.fromiter(map(self.stay_apart, *pair_tokens), bool, len(pairs))
            self._verdicts[slots[misses]] = entries[misses] = (pairs << 1 | allowed)[
                inverse
            ]
        return entries & 1 == 1

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return a token's merge history: each merge's rank and the first and last part before it.

        The history is empty if the symbols do not merge into the token.
        """
        if token not in self._histories:
            parts, history = self._symbols(token), []
            while not history or history[-1][0] < math.inf:
                ranks = [*(self._rank(*pair) for pair in pairwise(parts)), math.inf]
                history.append((min(ranks), parts[0], parts[-1]))
                if min(ranks) < math.inf:
                    index = ranks.index(min(ranks))
                    parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = history if len(parts) == 1 else []
        return self._histories[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        if not (right_history := self._history(right)) or left == START:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while i < len(left_history):
            (left_rank, _, last), (right_rank, first, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._rank(last, first)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return bool(left_history)


class BestPaths(NamedTuple):
    """The last token, its length and the total cost of the best path to each state."""

    tokens: np.ndarray
    lengths: np.ndarray
    costs: np.ndarray


def shortest_paths(
    arcs: Arcs, size: int, weights: np.ndarray, rule: MergeRule | None
) -> BestPaths:
    """Find the shortest paths through ``size`` symbols in the tropical (min-plus) semiring.

    Every path passes through the states that no arc spans, so the segments between those states
    are processed in parallel. Ties in cost go to the arc listed last.
    """
    spanned = span_mask(arcs.starts + 1, arcs.ends, size + 1)
    segment_starts = np.maximum.accumulate(
        np.where(spanned, 0, np.arange(size + 1, dtype=np.int32))
    )
    depths = arcs.ends - segment_starts[arcs.starts]
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    arcs = arcs.only(order)
    step_bounds = np.append(np.flatnonzero(run_start_mask(depths[order])), len(order))
    num_vectorized_steps = (
        np.flatnonzero(np.diff(step_bounds) >= _MIN_VECTORIZED_SIZE).max(initial=-1) + 1
    )

    tokens = np.full(size + 1, START, np.int32)
    lengths = np.zeros(size + 1, np.int32)
    costs = np.append(0.0, np.full(size, np.inf))
    for start, stop in pairwise(step_bounds[: num_vectorized_steps + 1]):
        step_arcs = arcs.only(slice(start, stop))
        # Every segment uses state 0 as its initial state.
        sources = step_arcs.starts * spanned[step_arcs.starts]
        if rule:
            allowed = np.flatnonzero(rule.allows(tokens[sources], step_arcs.tokens))
            step_arcs = step_arcs.only(allowed)
            sources = sources[allowed]
        candidate_costs = costs[sources] + weights[step_arcs.tokens]
        np.minimum.at(costs, step_arcs.ends, candidate_costs)
        best = step_arcs.only(candidate_costs == costs[step_arcs.ends])
        tokens[best.ends], lengths[best.ends] = best.tokens, best.ends - best.starts

    remaining_arcs = arcs.only(slice(step_bounds[num_vectorized_steps], None))
    _relax_arcs_sequentially(
        remaining_arcs, spanned, weights, rule, BestPaths(tokens, lengths, costs)
    )
    prefix_costs = np.cumsum(np.where(spanned, 0, costs))
    return BestPaths(tokens, lengths, prefix_costs + np.where(spanned, costs, 0))


def _relax_arcs_sequentially(
    arcs: Arcs,
    spanned: np.ndarray,
    weights: np.ndarray,
    rule: MergeRule | None,
    paths: BestPaths,
) -> None:
    """Relax arcs one at a time to finish the forward pass on the tails of the longest segments."""
    allows = lru_cache(1 << 16)(rule.stay_apart) if rule else lambda left, right: True
    tokens, lengths, costs, spanned, weights = map(
        memoryview, (*paths, spanned, weights)
    )
    for start, end, token in zip(*map(memoryview, arcs)):
        source = start if spanned[start] else 0
        candidate_cost = costs[source] + weights[token]
        if candidate_cost <= costs[end] and allows(tokens[source], token):
            tokens[end], lengths[end], costs[end] = token, end - start, candidate_cost


def backtrack(lengths: np.ndarray) -> np.ndarray:
    """Return the path to the final state, excluding state 0, given each incoming arc's length."""
    states = np.arange(len(lengths))
    on_path = ~span_mask(states[1:] - lengths[1:] + 1, states[1:], len(states))
    frontier = np.flatnonzero(on_path)
    while len(frontier):
        frontier = frontier - lengths[frontier]
        frontier = frontier[~on_path[frontier]]
        on_path[frontier] = True
    return np.flatnonzero(on_path)[1:]
