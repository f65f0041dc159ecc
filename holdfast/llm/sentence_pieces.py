"""Shuffle-free SentencePiece encoding (Viterbi with shared prefixes) and decoding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import SMALL_BATCH_BYTES, sanitize_text, with_arrow_columns
from holdfast.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    broadcast_with_model,
)
from holdfast.llm.words import (
    WordCache,
    sizes_to_offsets,
    unflatten_strings,
    flatten_strings,
    expand_word_ids,
)

_WORD_CACHE_SIZE = 500_000


def encode_sorted_words(model: PieceModel, words: list[bytes]) -> Iterator[bytes]:
    """Yield the packed token ids of each word.

    Iterating over sorted words is a depth-first traversal of their trie. ``path`` holds the Viterbi
    cells from the root to the current node. For each word it is truncated to the prefix shared with
    the previous word, so only the remaining suffix is scored.
    """
    path, prev_word = [model.start], ""
    for word in map(bytes.decode, words):
        prefix_length = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            prefix_length += 1
        del path[prefix_length + 1 :]
        model.extend(path, word[prefix_length:])
        ids, stop, prev_word = [], len(word), word
        while stop:
            _, _, (_, piece_text, _, packed_ids), token_count = path[stop]
            stop -= len(piece_text)
            if token_count > path[stop][3]:
                ids.append(packed_ids)
        yield b"".join(reversed(ids))


class PieceCodec:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._memo = WordCache(partial(encode_sorted_words, model), _WORD_CACHE_SIZE)
        piece_ids = range(len(model.processor))
        self._surfaces = pa.array(map(self._surface, piece_ids), pa.large_binary())

    def _surface(self, piece_id: int) -> bytes:
        processor = self._model.processor
        if processor.is_byte(piece_id):
            return bytes.fromhex(processor.id_to_piece(piece_id)[3:5])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return (
            processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = self._model.marked_words(texts)
        ids, offsets = expand_word_ids(words, self._memo.results(words))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocabulary, ids, self._model.processor.unk_id())
        )
        data, offsets = flatten_strings(surfaces)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        dummy_prefix = " " if self._model.marks_first_word else ""
        texts = unflatten_strings(data, offsets[sizes_to_offsets(lengths)]).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(dummy_prefix) for text in texts
        ]


def with_piece_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each ``text`` in full and add ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false if the model's
    normalisation is lossy or the text contains the word boundary marker U+2581, which decodes to a
    space. A null or empty text has no ids and counts as a successful round trip. Score ties are
    broken as in the ``sentencepiece`` library.

    All input rows, including duplicates, and their columns are preserved. An existing column with
    the same name as an output column is replaced. Empty input produces empty output.
    """
    broadcast_codec = broadcast_with_model(docs.sparkSession, model_file, PieceCodec)

    def encode_batch(texts: pa.Array) -> tuple:
        codec = broadcast_codec.value.built
        ids = codec.encode(texts)
        round_trip = pc.equal(pa.array(codec.decode(ids), texts.type), texts)
        return ids, pc.list_value_length(ids), round_trip

    output_schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(
        docs, [sanitize_text("text")], output_schema, encode_batch, SMALL_BATCH_BYTES
    )


def with_decoded_text(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` and add the text as ``decoded``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, control pieces produce no output, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_codec = broadcast_with_model(df.sparkSession, model_file, PieceCodec)
    return with_arrow_columns(
        df,
        [F.col("ids")],
        "decoded string",
        lambda ids: [broadcast_codec.value.built.decode(ids)],
    )
