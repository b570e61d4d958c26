"""Backtracking BPE encoder and decoder whose output exactly matches the SentencePiece library.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its own
concatenated text. The encoder therefore never runs merges over a full text. It greedily takes the longest piece that
is compatible with the previous one, and backtracks when there is none.

Documents are encoded within their partitions, with no shuffle. The model is read once, on the driver.
"""

import re
from array import array
from collections.abc import Collection
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    Piece,
    PieceModel,
)
from walletlake.llm.tables import select_clean_texts
from walletlake.llm.tasks import BoundedCache, map_blocks

_NO_MERGE_SCORE = float("-inf")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, with the EOS id appended by default.

    Null text is treated as empty and produces no pieces. Rows are encoded independently, so null or duplicate ids
    pass through. Other columns are ignored.
    """
    model = _read_model(model_path)

    def encode_block(block):
        return block["doc_id"], _get_codec(model).encode(block["text"], end_id)

    return map_blocks(
        select_clean_texts(docs), encode_block, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its token `ids`.

    Control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. The text is null if `ids` is null or
    contains a null or an out-of-vocabulary id.
    """
    model = _read_model(model_path)

    def decode_block(block):
        return block["doc_id"], _get_codec(model).decode(block["ids"])

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_blocks(ids_df, decode_block, "doc_id long, text string", column="ids")


def round_trip(docs: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` text a model would be trained on."""
    model = _read_model(model_path)

    def round_trip_block(block):
        ids = _get_codec(model).encode(block["text"], end_id)
        return block["doc_id"], ids, _get_codec(model).decode(ids)

    return map_blocks(
        select_clean_texts(docs),
        round_trip_block,
        "doc_id long, ids array<int>, decoded string",
    )


class PieceCodec:
    """Encoder and decoder for a single model. Caches encoded segments and the compatibility of piece pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = {
            piece.text: token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {
            piece.byte: token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._surfaces = np.array(
            [self._surface(piece) for piece in model.pieces], object
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        self._segments = _build_segment_pattern(self._ids)

        # A piece that is not the BPE encoding of its own text can't appear in any encoding.
        reachable = {piece for piece in self._ids if self._merge(piece) == [piece]}
        self._shorter = {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 0, -1)
                    if piece[:size] in reachable
                ),
                None,
            )
            for piece in reachable
        }
        self._matcher = ahocorasick.Automaton()
        for piece in reachable:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()

        self._compatible = BoundedCache(
            lambda pair: self._merge("".join(pair)) == list(pair), capacity=300_000
        )
        self._encoded = BoundedCache(self._encode_segment, capacity=400_000)

    def encode(self, texts: pa.Array, end_id: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        eos_bytes = array("i", [self._model.end_id] if end_id else []).tobytes()
        packed_ids = []
        for text in texts.to_pylist():
            segments = (
                self._segments.findall(
                    self._model.prefix + text.replace(SPACE_MARK, " ")
                )
                if text
                else ()
            )
            packed_ids.append(
                b"".join(map(self._encoded.__getitem__, segments)) + eos_bytes
            )
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        bounds = pairwise([0, *np.cumsum(ids.value_lengths().fill_null(0))])
        return [
            self._decode(flat_ids[start:end]) if row.is_valid else None
            for row, (start, end) in zip(ids, bounds)
        ]

    def _encode_segment(self, segment: str) -> bytes:
        if segment[0] in self._ids:
            return array(
                "i", map(self._ids.__getitem__, self._backtrack(segment))
            ).tobytes()
        return array("i", map(self._byte_ids.__getitem__, segment.encode())).tobytes()

    def _backtrack(self, segment: str) -> list[str]:
        """Split a segment of in-vocabulary characters into pieces.

        Only one sequence of compatible pieces can end at a given position. If it can't be extended, the position is
        marked in a bitset and never retried, which keeps the search linear.
        """
        size = len(segment)
        longest_prefix = self._shorter
        compatible = self._compatible
        longest_match = [None] * (size + 1)
        for last_index, piece in self._matcher.iter(segment):
            longest_match[last_index + 1 - len(piece)] = piece
        failed_positions = bytearray(size // 8 + 1)
        pieces, position, piece = [], 0, longest_match[0]
        while position < size:
            if piece is None:
                failed_positions[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = longest_prefix[pieces.pop()]
                continue
            end = position + len(piece)
            if failed_positions[end >> 3] >> (end & 7) & 1 or (
                pieces and not compatible[pieces[-1], piece]
            ):
                piece = longest_prefix[piece]
            else:
                pieces.append(piece)
                position, piece = end, longest_match[end]
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE on the text of one or two pieces: highest-scoring pair first, leftmost on ties."""
        get_score = self._scores.get
        parts = list(text)
        scores = [
            get_score(left + right, _NO_MERGE_SCORE) for left, right in pairwise(parts)
        ]
        while scores and (best_score := max(scores)) > _NO_MERGE_SCORE:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE_SCORE)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE_SCORE)
        return parts

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([piece.byte])
        return {NORMAL: piece.text.encode(), CONTROL: b""}.get(
            piece.kind, self._model.unknown_surface
        )

    def _decode(self, ids: np.ndarray) -> str | None:
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._kinds):
            return None
        kinds = self._kinds[ids]
        # A multi-byte character can't span a control token.
        chunks = np.split(ids, np.flatnonzero(kinds == CONTROL))
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[chunk].tolist())) for chunk in chunks
        )
        starts_with_normal_piece = NORMAL in kinds[kinds != CONTROL][:1]
        return (
            text.removeprefix(self._model.prefix) if starts_with_normal_piece else text
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )


def _build_segment_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a pre-tokenisation regex that splits only at boundaries no piece spans, so segments encode independently.

    It splits around unknown characters, before spaces (unless a piece has a non-leading space), and between the
    characters that pieces transitively connect to Latin letters and all other characters. For typical models the
    resulting segments are words and punctuation.
    """
    alphabet = {piece for piece in pieces if len(piece) == 1}
    if not alphabet >= {" ", *"".join(pieces)}:
        raise ValueError(
            "the model must have a piece for the space and for every character of its longer pieces"
        )
    char_sets = {frozenset(piece.lstrip(" ")) for piece in pieces}
    letters = alphabet & {"e"}
    while (
        expanded := letters.union(
            *(chars for chars in char_sets if not letters.isdisjoint(chars))
        )
    ) != letters:
        letters = expanded
    char_classes = (
        [alphabet]
        if any(" " in chars for chars in char_sets)
        else [letters, alphabet - letters - {" "}]
    )
    patterns = (
        f" *[{re.escape(''.join(sorted(char_class)))}]+"
        for char_class in char_classes
        if char_class
    )
    return re.compile("|".join([*patterns, " +", "."]), re.DOTALL)


def _read_model(path: str) -> bytes:
    """Read and validate a model file, so that an unsupported model fails before any task starts."""
    content = Path(path).read_bytes()
    PieceModel.parse(content)
    return content


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the worker process's shared codec, so that its caches are reused across tasks."""
    return PieceCodec(PieceModel.parse(model))
