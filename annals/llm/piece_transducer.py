"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Three model components are compiled into a cascade that maps characters to piece ids:

* the normaliser, which is deterministic; its mapping of spaces to the space mark is composed into
  the lexicon;
* the lexicon, which consumes a piece, emits its id weighted by its negated score, and returns to
  the start state;
* byte fallback, which consumes an out-of-vocabulary character and emits the ids of its UTF-8 bytes.

Composing the transducer with an input yields a lattice, whose shortest path in the tropical
semiring is the encoding. This is sufficient for unigram models. BPE scores are merge priorities and
are not additive, so for BPE the transducer also tracks the previous piece and assigns infinite
weight to pairs that merging could never produce. The ids match the ``sentencepiece`` library.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from annals.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    code_points,
    from_binary_array,
    from_list_array,
    concat_ranges,
)
from annals.llm.chunks import ChunkEncoder, RaggedArray
from annals.llm.lattice import Arcs, Lexicon, MergeRule, shortest_paths, backtrack
from annals.llm.piece_model import SPACE_MARK, PieceType, PieceModel, parse_model
from annals.llm.piece_normaliser import Normaliser
from annals.llm.tasks import (
    BATCH_BYTES,
    Columns,
    slice_by_size,
    with_computed_columns,
    with_text_columns,
)

# Extra cost of a fallback relative to the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """Tokenize ``text`` with a SentencePiece model file and add ``ids``, without BOS or EOS.

    Null or empty texts yield an empty array. Rows are encoded independently. If the model has no
    byte fallback, each run of out-of-vocabulary characters becomes a single unknown piece.

    Setting ``decode`` is equivalent to applying ``decode_pieces`` to the result, but avoids a
    second Python worker per task.

    Texts are never truncated, and empty input produces empty output. Other columns pass through,
    unless overwritten by an output column of the same name.
    """
    parse_model(model)
    encode_batch = partial(
        _encode, model, ChunkEncoder(partial(_encode_chunks, model)), decode
    )
    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_text_columns(docs, encode_batch, schema)


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` to text and add it as ``decoded``.

    The result is the normalised text, with the space mark U+2581 replaced by a space. Null arrays
    are treated as empty, control ids produce no output, null or out-of-range ids decode as the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    ids = col("ids").cast("array<int>")
    return with_computed_columns(
        df, ids, partial(_decode_batches, model), "decoded string"
    )


class Transducer:
    """A compiled SentencePiece model. Labels are the piece ids, followed by fallback labels."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        self.normalise = Normaliser(model)
        costs = {
            piece.spelling: -piece.score
            for piece in pieces
            if piece.kind == PieceType.NORMAL
        }
        # Characters that only occur inside longer pieces also fall back, but may be merged first.
        vocab = [
            piece.spelling if piece.kind == PieceType.NORMAL else "" for piece in pieces
        ]
        vocab += sorted({*"".join(costs)} - {*costs})
        self._pieces = len(pieces)
        self._other = len(vocab)
        self._lexicon = Lexicon(vocab, readings={SPACE_MARK: SPACE_MARK + " "})

        fallback_cost = max(costs.values(), default=0.0) + FALLBACK_PENALTY
        self._weights = np.array(
            [*(costs.get(text, fallback_cost) for text in vocab), fallback_cost]
        )
        self._rule = None
        if model.byte_pair:
            # No piece contains a literal space, so use it as a placeholder for unmergeable input.
            labels = [*vocab, " "]
            self._rule = MergeRule(
                lambda label: list(labels[label]),
                lambda a, b: costs.get(a + b, math.inf),
            )

        surfaces = [
            _get_surface_bytes(model, piece_id) for piece_id in range(len(pieces))
        ]
        self.unknown = [piece.kind for piece in pieces].index(PieceType.UNKNOWN)
        self._byte_ids = np.full(256, self.unknown, np.int32)
        for piece_id, piece in enumerate(pieces):
            if piece.kind == PieceType.BYTE:
                self._byte_ids[ord(surfaces[piece_id])] = piece_id
        # The second half of the lookup table holds the surface forms used at the start of a text.
        strip_space = model.leading_space or model.squeeze_spaces
        start_surfaces = [
            surface[strip_space and piece.spelling.startswith(SPACE_MARK) :]
            for piece, surface in zip(pieces, surfaces)
        ]
        self._visible = np.array(
            list(map(bool, start_surfaces if model.squeeze_spaces else surfaces))
        )
        self._surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())

    def encode(self, inputs: list[str]) -> RaggedArray:
        """Return the piece ids along the shortest path through each input's lattice."""
        symbols = code_points("".join(inputs))
        offsets = lengths_to_offsets(list(map(len, inputs)))
        lattice = self._compose(symbols, offsets)
        paths = shortest_paths(lattice, len(symbols), self._weights, self._rule)
        ends = backtrack(paths.lengths)
        labels = paths.tokens[ends]

        is_fallback = labels >= self._pieces
        fallback_chars = symbols[ends[is_fallback] - 1]
        widths = np.ones(len(labels), np.int64)
        widths[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, side="right"
        )
        ids = np.repeat(labels, widths)
        utf8_bytes = np.frombuffer(
            fallback_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._pieces] = self._byte_ids[utf8_bytes]
        return (
            ids,
            lengths_to_offsets(widths)[np.searchsorted(ends, offsets, side="right")],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode piece ids to text by table lookup; no path search is needed."""
        ids = np.where((ids >= 0) & (ids < self._pieces), ids, self.unknown).astype(
            np.int32
        )
        visible = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible[np.searchsorted(visible, offsets[:-1])]
        ids[
            concat_ranges(
                offsets[:-1], np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
            )
        ] += self._pieces
        data, piece_offsets = from_binary_array(self._surfaces.take(ids))
        return list(
            map(_decode_utf8, to_binary_array(data, piece_offsets[offsets]).to_pylist())
        )

    def _compose(self, symbols: np.ndarray, offsets: np.ndarray) -> Arcs:
        arcs = self._lexicon.compose(symbols, offsets)
        is_unmatched = np.ones(len(symbols), bool)
        is_unmatched[arcs.starts[arcs.ends - arcs.starts == 1]] = False
        starts = np.flatnonzero(is_unmatched)
        return Arcs.joined(
            [Arcs(starts, starts + 1, np.full(len(starts), self._other)), arcs]
        )


def _get_surface_bytes(model: PieceModel, piece_id: int) -> bytes:
    piece = model.pieces[piece_id]
    match piece.kind:
        case PieceType.BYTE:
            return bytes.fromhex(piece.spelling.removeprefix("<0x").removesuffix(">"))
        case PieceType.UNKNOWN:
            return model.unknown_surface.encode()
        case PieceType.CONTROL:
            return b""
    return piece.spelling.replace(SPACE_MARK, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@lru_cache(maxsize=1)
def _get_transducer(model: bytes) -> Transducer:
    return Transducer(parse_model(model))


def _encode_chunks(model: bytes, chunks: list[str]) -> RaggedArray:
    return _get_transducer(model).encode(chunks)


def _encode(
    model: bytes, encoder: ChunkEncoder, decode: bool, texts: pa.Array
) -> Columns:
    transducer = _get_transducer(model)
    ids, offsets = encoder(transducer.normalise(texts))
    unk_positions = np.flatnonzero(ids == transducer.unknown)
    repeated_unks = np.setdiff1d(
        unk_positions[1:][np.diff(unk_positions) == 1], offsets
    )
    ids = np.delete(ids, repeated_unks)
    offsets = offsets - repeated_unks.searchsorted(offsets)
    return [
        to_list_array(ids, offsets),
        *([transducer.decode(ids, offsets)] if decode else []),
    ]


def _decode_batches(model: bytes, lists: pa.Array) -> Iterator[Columns]:
    for batch_slice in slice_by_size(
        pc.list_value_length(lists).fill_null(0).to_numpy(), BATCH_BYTES
    ):
        yield [_get_transducer(model).decode(*from_list_array(lists[batch_slice]))]
