"""Compute the exact token count of every prefix of a text in a single pass.

Truncating a text changes how its last word is tokenized, so prefix counts cannot be derived from
the tokens of the full text, and a longer prefix can even have fewer tokens. Dynamic programming
finds the last token of each prefix from those of the shorter ones (see ``lattice``). The resulting
array supports token budget checks and truncation in plain Spark SQL, without the tokenizer.
"""

import json
import math
from functools import lru_cache, partial
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from annals.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    code_points,
    factorize,
    row_sums,
)
from annals.llm.chunks import ChunkEncoder, RaggedArray
from annals.llm.lattice import START, Lexicon, MergeRule, BestPaths, shortest_paths
from annals.llm.tasks import Columns, with_text_columns

PREFIX_COUNTS = "prefix_counts"

# A base character and everything Unicode normalisation may compose with it: combining marks,
# Hangul vowels and final consonants, and two Kirat Rai vowel signs.
_COMBINING = regex.compile(r"(?s).[\p{M}\u1160-\u11FF\U00016D67\U00016D68]+")
# Truncating inside a combining sequence yields a different letter, which can shift earlier word
# boundaries (e.g. in a contraction). This many preceding symbols are pre-tokenized again.
_RESPLIT_LIMIT = 32


def with_prefix_counts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Add ``prefix_counts``, whose element ``n`` is the token count of the first ``n`` characters.

    ``tokenizer`` is the JSON file of a BPE tokenizer that uses an end-of-word suffix and drops
    whitespace. Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special
    token that appears literally in the text counts as one token.

    Null or empty texts yield ``[0]``. Rows are processed independently.

    Texts are never truncated, and empty input produces empty output. Other columns pass through,
    unless overwritten by an output column of the same name.
    """
    _get_prefix_counter(tokenizer)
    count_batch = partial(
        _compute_prefix_counts, ChunkEncoder(partial(_compute_count_deltas, tokenizer))
    )
    return with_text_columns(docs, count_batch, f"{PREFIX_COUNTS} array<int>")


def token_count(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``num_chars`` characters (default: the full text)."""
    last_index = size(PREFIX_COUNTS) - 1
    index = last_index if num_chars is None else least(lit(num_chars), last_index)
    return get(PREFIX_COUNTS, index).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    within_budget = transform(reverse(PREFIX_COUNTS), lambda count: count <= budget)
    pos_from_end = when(token_count() <= budget, 1).otherwise(
        array_position(within_budget, True)
    )
    return (size(PREFIX_COUNTS) - nullif(pos_from_end, lit(0))).cast("int")


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget))


class _SweepResult(NamedTuple):
    """Forward pass output: the concatenated symbols, the word offsets and, at each position, the
    best path if the word continues and the token count if the text ends there."""

    symbols: str
    bounds: np.ndarray
    inner: BestPaths
    counts: np.ndarray

    def word_at(self, pos: int) -> tuple[int, int]:
        """Return the span of the word containing ``pos``, or an empty span if past the end."""
        index = self.bounds.searchsorted(pos, "right")
        return int(self.bounds[index - 1]), int(
            self.bounds[min(index, len(self.bounds) - 1)]
        )


class PrefixCounter:
    """A BPE tokenizer compiled to compute per-character token count deltas."""

    def __init__(self, tokenizer: bytes):
        config = json.loads(tokenizer)
        model = config["model"]
        hf_tokenizer = Tokenizer.from_buffer(tokenizer)
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._splitter = hf_tokenizer.pre_tokenizer
        suffix = model.get("end_of_word_suffix")
        if not (suffix and self._splitter) or self._words(" \n"):
            raise ValueError(
                "the tokenizer must be a BPE that marks word ends and drops spaces"
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, reversed(special_tokens))) or "(?!)"
        )
        self._spelling = lru_cache(1 << 16)(lambda text: "".join(self._words(text)))

        vocabulary = model["vocab"]
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }

        def get_symbols(token_id: int) -> list[str]:
            stem = id_to_token[token_id].removesuffix(suffix)
            return [*stem[:-1], id_to_token[token_id][len(stem) - 1 :]]

        self._rule = MergeRule(
            get_symbols, lambda left, right: ranks.get((left, right), math.inf)
        )
        stems = sorted(
            {token.removesuffix(suffix) for token in vocabulary} - {*special_tokens}
        )
        self._lexicon = Lexicon(stems)
        self._longest = max(map(len, stems))
        self._stems = {stem: stem_id for stem_id, stem in enumerate(stems)}
        self._inner = np.array([vocabulary.get(stem, -1) for stem in stems], np.int32)
        self._final = np.array(
            [vocabulary.get(stem + suffix, -1) for stem in stems], np.int32
        )
        self._weights = np.ones(max(id_to_token) + 1)

    def steps(self, chunks: list[str]) -> RaggedArray:
        """Return the change in token count caused by each character of each chunk."""
        text = " ".join(chunks) + " "
        special_spans = [match.span() for match in self._special.finditer(text)]
        # An incomplete special token is ordinary text; a complete one acts as a word boundary.
        text = self._special.sub(lambda match: match[0][:-1] + " ", text)
        deltas = np.diff(self._table(text))
        for start, end in special_spans:
            deltas[end - 1] += 1 - deltas[start:end].sum()
        offsets = lengths_to_offsets(list(map(len, chunks)))
        return np.delete(deltas, offsets[1:] + np.arange(len(chunks))), offsets

    def _words(self, text: str) -> list[str]:
        return [
            word for word, _ in self._splitter.pre_tokenize_str(self._normalize(text))
        ]

    def _table(self, text: str) -> np.ndarray:
        """Return the token count of each prefix of a text that contains no special tokens."""
        sweep, (offsets, composed_spans) = self._sweep(
            self._words(text)
        ), self._alignment(text)
        counts = sweep.counts[offsets]
        for span_start, span_end in composed_spans:
            # Restart at a word boundary, or deep enough in a word that it is a uniform symbol run.
            lookback = max(offsets[span_start] - _RESPLIT_LIMIT, 0)
            start = (
                offsets.searchsorted(
                    max(sweep.word_at(lookback)[0], lookback - _RESPLIT_LIMIT), "right"
                )
                - 1
            )
            start = max(min(start, span_start), text.rfind(" ", start, span_start) + 1)
            for end in range(span_start + 1, span_end):
                counts[end] = self._recount(
                    sweep, int(offsets[start]), self._words(text[start:end])
                )
        return counts

    def _recount(self, sweep: _SweepResult, pos: int, words: list[str]) -> int:
        """Return the token count of the symbols before ``pos`` followed by ``words``.

        Each word reuses the paths in ``sweep`` for the prefix it shares with the original word.
        """
        word_start, _ = sweep.word_at(pos)
        total, (tokens, _, costs) = sweep.counts[word_start], sweep.inner
        for word in words:
            start, end = sweep.word_at(word_start)
            if start == word_start < end:
                original = sweep.symbols[pos : min(end, pos + len(word)) - 1]
                reuse_end = pos + len(commonprefix([original, word]))
                reuse_start = max(word_start, reuse_end - self._longest)
                reused = slice(reuse_start, reuse_end + 1)
                paths = list(
                    zip(
                        tokens[reused].tolist(),
                        (costs[reused] - costs[word_start]).tolist(),
                    )
                )
                total += self._resume(
                    sweep.symbols[reuse_start:reuse_end] + word[reuse_end - pos :],
                    paths,
                )
            else:
                total += self._resume(word, [(START, 0)])
            word_start = pos = pos + len(word)
        return total

    def _resume(self, symbols: str, paths: list[tuple[int, float]]) -> int:
        """Return the token count of a word ending in ``symbols``, resuming the search from
        ``paths``, the (last token, cost) pairs already computed for the leading positions.
        """
        for end in range(len(paths), len(symbols) + 1):
            labels = self._final if end == len(symbols) else self._inner
            paths.append((START, paths[-1][1] + 1))
            for start in reversed(range(max(end - self._longest, 0), end)):
                stem_id, (prev_token, cost) = (
                    self._stems.get(symbols[start:end]),
                    paths[start],
                )
                token = -1 if stem_id is None else int(labels[stem_id])
                if token >= 0 and self._rule.stay_apart(prev_token, token):
                    paths[end] = token, cost + 1
                    break
        return int(paths[-1][1])

    def _alignment(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Map raw text positions to normalised symbol offsets. Also return the spans where the
        mapping is undefined because normalisation composed their characters."""
        codes, uniques = factorize(code_points(text))
        characters, spans = "".join(map(chr, uniques)), []
        widths = np.array([len(self._spelling(character)) for character in characters])[
            codes
        ]
        for match in _COMBINING.finditer(
            text if _COMBINING.search(" " + characters) else ""
        ):
            if (composed := self._spelling(match[0])) != "".join(
                map(self._spelling, match[0])
            ):
                span_start = match.start() + (widths[match.start()] == 0)
                widths[span_start : match.end()] = 0
                widths[span_start] = len(composed)
                spans.append((span_start, match.end()))
        return lengths_to_offsets(widths), spans

    def _sweep(self, words: list[str]) -> _SweepResult:
        symbols = "".join(words)
        offsets = lengths_to_offsets(list(map(len, words)))
        arcs = self._lexicon.compose(code_points(symbols), offsets)
        inner_arcs = arcs.relabelled(self._inner)
        final_arcs = arcs.relabelled(self._final)
        paths = shortest_paths(inner_arcs, len(symbols), self._weights, self._rule)
        paths.tokens[offsets] = START
        final_arcs = final_arcs.only(
            self._rule.allows(paths.tokens[final_arcs.starts], final_arcs.tokens)
        )

        counts = np.zeros(len(symbols) + 1)
        counts[final_arcs.ends] = paths.costs[final_arcs.starts] + 1
        # Correct for preceding words, which were counted without their end-of-word suffix.
        correction = np.cumsum(paths.costs[offsets[:-1]] - counts[offsets[:-1]])
        counts[1:] -= np.repeat(correction, np.diff(offsets))
        return _SweepResult(symbols, offsets, paths, counts.astype(np.int64))


@lru_cache(maxsize=1)
def _get_prefix_counter(tokenizer: bytes) -> PrefixCounter:
    return PrefixCounter(tokenizer)


def _compute_count_deltas(tokenizer: bytes, chunks: list[str]) -> RaggedArray:
    return _get_prefix_counter(tokenizer).steps(chunks)


def _compute_prefix_counts(steps_of: ChunkEncoder, texts: pa.Array) -> Columns:
    deltas, offsets = steps_of(texts)
    # Prepend a delta to each row that resets the cumulative sum to zero.
    resets = -np.append(0, row_sums(deltas, offsets)[:-1])
    counts = np.cumsum(np.insert(deltas, offsets[:-1], resets), dtype=np.int32)
    return [
        to_list_array(counts, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1))
    ]
