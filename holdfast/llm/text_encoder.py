"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.words import (
    WordCache,
    sizes_to_offsets,
    split_at_boundaries,
    expand_word_ids,
)

_WORDS_PER_CALL = 200
_WORD_CACHE_SIZE = 1_200_000
_PUNCTUATION = ",."


def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a text may end in white space, given its last two bytes."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_ENDS_IN_WHITE_SPACE = _build_white_space_suffix_table()


def _find_char_positions(data: np.ndarray, chars: str) -> np.ndarray:
    """Return the positions of the given ASCII characters, skipping the first two bytes."""
    return (
        np.flatnonzero(np.logical_or.reduce([data[2:] == ord(char) for char in chars]))
        + 2
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and line feeds not preceded by white space, and commas and periods after a-z.

    The byte-level pre-tokenizer regex never matches or looks across these positions.
    """
    space_positions = _find_char_positions(data, " \n")
    punct_positions = _find_char_positions(data, _PUNCTUATION)
    follows_space = _ENDS_IN_WHITE_SPACE[
        data[space_positions - 2], data[space_positions - 1]
    ]
    follows_letter = (data[punct_positions - 1] >= ord("a")) & (
        data[punct_positions - 1] <= ord("z")
    )
    return np.concatenate(
        (space_positions[~follows_space], punct_positions[follows_letter])
    )


def _encodes_words_independently(config: dict) -> bool:
    """Check for plain byte-level BPE, where a text's ids are the concatenated ids of its words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_plain_word, config.get("added_tokens", [])))
    )


def _is_plain_word(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_never_split = all(
        "!" <= char <= "~" and char not in _PUNCTUATION for char in token["content"]
    )
    return is_never_split and not is_context_sensitive


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _encodes_words_independently(json.loads(tokenizer_json)):
            self._memo = WordCache(_WordEncoder(self._tokenizer), _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo:
            words = split_at_boundaries(texts, _find_word_ends)
            return expand_word_ids(words, self._memo.results(words))
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


def _concat_separable_words(words: Sequence[bytes]) -> list[str]:
    """Concatenate words that the pre-tokenizer will split again, to reduce per-text overhead."""
    texts = []
    for word in map(bytes.decode, words):
        if texts and word[0] in " \n" and not texts[-1][-1].isspace():
            texts[-1] += word
        else:
            texts.append(word)
    return texts


class _WordEncoder:
    """Encodes words in batches, then splits the ids by word.

    A byte-level token has one character per input byte, so token lengths locate the word boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        results = []
        for batch in batched(words, _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [_concat_separable_words(batch)],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.int32)
            word_offsets = sizes_to_offsets([len(word) for word in batch])
            packed_offsets = 4 * np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), word_offsets
            )
            packed_ids = ids.tobytes()
            results += [
                packed_ids[start:stop]
                for start, stop in pairwise(packed_offsets.tolist())
            ]
        return results


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> TextEncoder:
    """Return the per-process encoder, so that a reused worker keeps its word cache."""
    return TextEncoder(tokenizer_json)
