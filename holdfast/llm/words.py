"""Split batches of texts into dictionary-encoded words."""

from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\v\f\r "

_LOWER_CASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a Python list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def split_lower_case_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words on ASCII separators and lowercase A-Z."""
    data, text_offsets = flatten_strings(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = unflatten_strings(
        raw_bytes.translate(_LOWER_CASE_TABLE, separators),
        sizes_to_offsets(ends - starts),
    )
    return _dictionary_encode(words, np.searchsorted(starts, text_offsets))


def split_at_boundaries(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts losslessly before each byte position returned by ``find_boundaries``."""
    data, text_offsets = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        unflatten_strings(data, boundaries), np.searchsorted(boundaries, text_offsets)
    )


class WordCache:
    """Cache a computed result per distinct word.

    At ``capacity`` the newer half is evicted, since the older half contains most of the common words.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], capacity: int = 600_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict = {}

    def results(self, words: TokenizedTexts) -> list:
        """Return the result for each vocabulary word. Cache misses are computed in sorted order."""
        if len(self._known) >= self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        vocabulary = words.distinct()
        results = list(map(self._known.get, vocabulary))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        miss_indices.sort(key=vocabulary.__getitem__)
        computed = self._compute([vocabulary[i] for i in miss_indices])
        for i, result in zip(miss_indices, computed, strict=True):
            results[i] = self._known[vocabulary[i]] = result
        return results


def expand_word_ids(
    words: TokenizedTexts, ids_per_word: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each distinct word's packed 32-bit ids into a flat id array and per-text offsets."""
    packed_ids, word_offsets = flatten_strings(
        pa.array(ids_per_word, pa.large_binary()).take(words.codes)
    )
    return packed_ids.view(np.int32), word_offsets[words.bounds] // 4
