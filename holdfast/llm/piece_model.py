"""SentencePiece tokenization using a lattice that is extended one character at a time.

The lattice cell for a prefix holds its best segmentation: the forward score, the last piece and the
token count. It is independent of later characters, so words with a common prefix share its cells.

In a unigram model any piece may follow any other. In a BPE model a piece may follow another only
if applying the merges to their concatenated text yields the same two pieces. Exactly one path
satisfies that constraint, and it is the BPE encoding, so for both model types the best path matches
the output of the ``sentencepiece`` library.
"""

import sys
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from holdfast.errors import UnusableDataError
from holdfast.llm.frames import WorkerLocal
from holdfast.llm.words import TokenizedTexts, split_at_boundaries

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADDS_PREFIX, _TRIMS = 3, 3, 3, 4
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

_MAX_CACHE_SIZE = 500_000


class Piece(NamedTuple):
    number: int
    text: str
    score: float
    packed_ids: bytes


# (longest suffix that can be extended to a piece, forward score, last piece, token count)
LatticeCell = tuple[str, float, Piece, int]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


def _parse_model_section(model: bytes, field_number: int) -> dict[int, int | bytes]:
    """Parse a nested settings message of the model, such as the trainer or normalizer spec."""
    return dict(_fields(dict(_fields(model)).get(field_number, b"")))


def _parse_piece_types(model: bytes) -> list[int]:
    pieces = (
        payload for field_number, payload in _fields(model) if field_number == _PIECES
    )
    return [dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL) for piece in pieces]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of word boundary markers starts."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]


class PieceModel:
    """A unigram or BPE model with no user-defined pieces and no pieces that cross word boundaries."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        trainer = _parse_model_section(model, _TRAINER)
        normalizer = _parse_model_section(model, _NORMALIZER)
        piece_types = _parse_piece_types(model)
        self._pieces = {
            text: Piece(
                piece_id,
                text,
                processor.get_score(piece_id),
                np.int32(piece_id).tobytes(),
            )
            for piece_id, text in enumerate(
                map(processor.id_to_piece, range(len(piece_types)))
            )
            if piece_types[piece_id] == _NORMAL
        }
        spans_words = any(
            WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
            for text in self._pieces
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            spans_words
            or model_type not in (_UNIGRAM, _BPE)
            or {_USER_DEFINED, _UNUSED} & {*piece_types}
        ):
            raise UnusableDataError(
                "Only unigram and BPE models of plain word pieces can be used"
            )
        self.marks_first_word = bool(
            normalizer.get(_ADDS_PREFIX, 1) or normalizer.get(_TRIMS, 1)
        )
        self.start: LatticeCell = ("", 0.0, Piece(-1, "", 0.0, b""), 0)
        self._is_bpe = model_type == _BPE
        self._has_bytes = _BYTE in piece_types
        self._numbers = len(piece_types) + sys.maxunicode + 1
        self._unknown_id = np.int32(processor.unk_id()).tobytes()
        self._unknown_score = (
            min(piece.score for piece in self._pieces.values()) - _UNKNOWN_PENALTY
        )
        self._prefixes = {
            text[:stop] for text in self._pieces for stop in range(len(text))
        }
        self._endings: dict[str, tuple] = {}
        self._may_follow: dict[int, bool] = {}

    def marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise texts with the model and split them before each run of word boundary markers."""
        normalized = pa.array(
            map(self.processor.normalize, texts.to_pylist()), pa.large_string()
        )
        return split_at_boundaries(normalized, _find_word_starts)

    def extend(self, path: list[LatticeCell], chars: str) -> None:
        """Append one lattice cell per character to ``path``, which must begin with ``start``."""
        # This loop runs once per trie node, so it uses local variables and plain tuples for speed.
        endings_cache = self._endings
        transition_cache = self._may_follow
        id_space_size = self._numbers
        is_bpe = self._is_bpe
        unknown_id = self._unknown_id
        for char in chars:
            suffix, _, previous_piece, previous_count = path[-1]
            suffix, edges = endings_cache.get(suffix + char) or self._find_endings(
                suffix + char
            )
            best_score = best_piece = best_count = None
            for back_offset, piece_id, score, n_tokens, piece in edges:
                _, forward_score, last_piece, count = path[back_offset]
                if is_bpe:
                    is_allowed = transition_cache.get(
                        last_piece.number * id_space_size + piece_id
                    )
                    if (
                        is_allowed
                        or is_allowed is None
                        and self._survive_merging(last_piece, piece)
                    ):
                        best_score = forward_score + score
                        best_piece = piece
                        best_count = count + n_tokens
                        break
                elif best_piece is None or forward_score + score > best_score:
                    best_score = forward_score + score
                    best_piece = piece
                    best_count = count + n_tokens
            if (
                best_piece.packed_ids is unknown_id
                and previous_piece.packed_ids is unknown_id
            ):
                best_count = previous_count
            path.append((suffix, best_score, best_piece, best_count))

    def _find_endings(self, context: str) -> tuple:
        """Return the longest extendable suffix of ``context`` and the edges ending it, longest first."""
        if len(self._endings) >= _MAX_CACHE_SIZE:
            self._endings.clear()
        suffixes = [context[start:] for start in range(len(context) + 1)]
        pieces = [self._pieces[text] for text in suffixes if text in self._pieces]
        if context[-1] not in self._pieces:
            pieces.append(self._unknown(context[-1]))
        edges = [
            (
                -len(piece.text),
                piece.number,
                piece.score,
                len(piece.packed_ids) // 4,
                piece,
            )
            for piece in pieces
        ]
        self._endings[context] = (
            next(filter(self._prefixes.__contains__, suffixes)),
            edges,
        )
        return self._endings[context]

    def _unknown(self, char: str) -> Piece:
        """Build a piece for an out-of-vocabulary character, using byte fallback if available.

        Without byte fallback, a run of such characters is encoded as a single unknown id.
        """
        packed_ids = self._unknown_id
        if self._has_bytes:
            ids = [
                self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()
            ]
            packed_ids = np.array(ids, np.int32).tobytes()
        return Piece(
            self._numbers - 1 - ord(char), char, self._unknown_score, packed_ids
        )

    def _survive_merging(self, left: Piece, right: Piece) -> bool:
        if len(self._may_follow) >= _MAX_CACHE_SIZE:
            self._may_follow.clear()
        symbols = list(left.text + right.text)
        pieces = self._pieces
        while merges := [
            (-pieces[merged].score, index)
            for index, merged in enumerate(map(str.__add__, symbols, symbols[1:]))
            if merged in pieces
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        is_valid_pair = symbols == [text for text in (left.text, right.text) if text]
        self._may_follow[left.number * self._numbers + right.number] = is_valid_pair
        return is_valid_pair


def _build_from_model(model: bytes, build: Callable[[PieceModel], object]) -> object:
    return build(PieceModel(model))


def broadcast_with_model(
    spark: SparkSession, model_file: str, build: Callable[[PieceModel], object]
) -> Broadcast:
    """Validate a model file and broadcast it so that each worker can apply ``build`` to the model.

    The file only needs to exist on the driver.
    """
    model = Path(model_file).read_bytes()
    PieceModel(model)
    return spark.sparkContext.broadcast(WorkerLocal(_build_from_model, model, build))
