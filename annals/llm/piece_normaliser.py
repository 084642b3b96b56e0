"""SentencePiece text normalisation, implemented as a deterministic transducer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from annals.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)
from annals.llm.lattice import backtrack
from annals.llm.piece_model import SPACE_MARK, PieceModel


class Normaliser:
    """Applies the character map, collapses spaces and prepends a space, per the model config."""

    def __init__(self, model: PieceModel):
        self._rules = CharacterMap(model.character_map) if model.character_map else None
        self._squeeze = model.squeeze_spaces
        self._leading_space = model.leading_space

    def __call__(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self._rules:
            texts = self._rules.rewrite(texts)
        if self._squeeze:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        if self._leading_space:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.utf8_rtrim(texts, " " + SPACE_MARK) if self._squeeze else texts


class CharacterMap:
    """Precompiled normalisation rules (e.g. NFKC): a byte-level trie and its replacement strings.

    The trie is a double array of 32-bit units. Each unit encodes a state's incoming byte label,
    whether a rule ends at that state, and the offset of its successors.
    """

    def __init__(self, blob: bytes):
        trie_size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._is_final = units & 0x100 > 0
        self._successors = np.arange(len(units)) ^ (
            units >> 10 << ((units & 0x200) >> 6)
        )
        self._output_starts = units & 0x7FFFFFFF
        self._outputs = np.frombuffer(blob, np.uint8, offset=4 + trie_size)
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the longest matching rule from left to right, copying unmatched bytes as is."""
        data, offsets = from_binary_array(texts)
        lengths, output_starts = self._longest_matches(data, offsets)
        # Backtracking over the reversed lengths follows the matches from the start of the text.
        match_starts = len(data) - backtrack(np.append(0, lengths[::-1]))[::-1]
        starts = match_starts + len(self._outputs)
        sizes = np.ones(len(match_starts), np.int64)
        has_rule = output_starts[match_starts] >= 0
        starts[has_rule] = rule_starts = output_starts[match_starts[has_rule]]
        sizes[has_rule] = (
            self._output_ends[self._output_ends.searchsorted(rule_starts)] - rule_starts
        )
        rewritten = np.concatenate([self._outputs, data])[concat_ranges(starts, sizes)]
        return to_string_array(
            rewritten, lengths_to_offsets(sizes)[match_starts.searchsorted(offsets)]
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest match's length and output offset at each byte (1 and -1 if none)."""
        lengths = np.ones(len(data), np.int64)
        output_starts = np.full(len(data), -1)
        within_text = np.ones(len(data) + 1, bool)
        within_text[offsets] = False
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            states = self._successors[states] ^ data[starts + depth]
            is_active = self._labels[states] == data[starts + depth]
            depth += 1
            is_final = is_active & self._is_final[states]
            lengths[starts[is_final]] = depth
            output_starts[starts[is_final]] = self._output_starts[
                self._successors[states[is_final]]
            ]
            is_active &= within_text[starts + depth]
            starts = starts[is_active]
            states = states[is_active]
        return lengths, output_starts
