"""Token counting without materialising ids, using dynamic programming over a trie of pre-tokens."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.frames import sanitize_text, with_arrow_columns
from holdfast.llm.piece_model import PieceModel, broadcast_with_model
from holdfast.llm.words import WordCache, sizes_to_offsets

_WORDS_PER_TRIE = 20_000
_ALPHABET_SIZE = sys.maxunicode + 1


class PrefixTrie:
    """A trie whose nodes store the forward score and token count of their prefix, set on insertion."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._cells = [model.start]
        self._children: dict[int, int] = {}

    def __len__(self) -> int:
        """Return the number of prefixes scored so far."""
        return len(self._children)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return the token count at its terminal node."""
        cells, children = self._cells, self._children
        node, path = 0, cells[:1]
        for code_point in map(ord, pre_token):
            if (child := children.get(node * _ALPHABET_SIZE + code_point)) is None:
                break
            node = child
            path.append(cells[node])
        prefix_length = len(path) - 1
        self._model.extend(path, pre_token[prefix_length:])
        for child, code_point in enumerate(
            map(ord, pre_token[prefix_length:]), len(cells)
        ):
            children[node * _ALPHABET_SIZE + code_point] = child
            node = child
        cells += path[prefix_length + 1 :]
        return cells[node][3]


def _iter_token_counts(model: PieceModel, pre_tokens: list[bytes]) -> Iterator[int]:
    for batch in batched(pre_tokens, _WORDS_PER_TRIE):
        yield from map(PrefixTrie(model).insert, map(bytes.decode, batch))


class _TokenCounter:
    """Counts the pre-tokens and tokens in batches of texts."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._memo = WordCache(partial(_iter_token_counts, model))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self._model.marked_words(texts)
        counts = np.array(self._memo.results(words), np.int64)
        return np.diff(words.bounds), np.diff(
            sizes_to_offsets(counts[words.codes])[words.bounds]
        )


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` for each full ``text``, using a SentencePiece model.

    A pre-token is a word with its leading spaces. Both counts are 0 for a null or empty text. No
    shuffle is needed: each worker scores the distinct pre-tokens it sees and caches their token
    counts. Score ties are broken as in the ``sentencepiece`` library.

    All input rows, including duplicates, and their columns are preserved. An existing column with
    the same name as an output column is replaced. Empty input produces empty output.
    """
    broadcast_counter = broadcast_with_model(
        docs.sparkSession, model_file, _TokenCounter
    )
    output_schema = "n_pre_tokens long, n_tokens long"
    return with_arrow_columns(
        docs,
        [sanitize_text("text")],
        output_schema,
        lambda texts: broadcast_counter.value.built(texts),
    )
