"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1- to 3-grams of lowercased words, with spaces marking
word boundaries. Each document is assigned the language with the smallest out-of-place distance.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    add_source_to_worker_path,
    iter_text_batches,
    sanitize_text,
    with_arrow_columns,
)
from holdfast.llm.passes import iter_row_blocks, fold_blocks
from holdfast.operators.small_tables import join_group_stats

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Number of n-grams per broadcast (about 24 MB). More languages require more passes.
BLOCK_GRAMS = 1_000_000

_BLANK = ord(" ")
_BITS = sys.maxunicode.bit_length()
_CHARS_AT_ONCE = 2**19


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and every other code point to a space."""
    table = np.full(sys.maxunicode + 1, _BLANK, np.int32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << (_BITS * position) for position, char in enumerate(reversed(ngram))
    )


def _decode_ngram(key: int) -> str:
    return "".join(
        chr(key >> (_BITS * position) & 2**_BITS - 1) for position in (2, 1, 0)
    ).lstrip("\0")


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted n-gram keys and their counts. Long texts are processed in chunks."""
    codes = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
    )
    in_word = codes != _BLANK
    codes = codes[np.concatenate(([True], in_word[1:] | in_word[:-1]))]
    chunk_counts = []
    for start in range(0, len(codes), _CHARS_AT_ONCE):
        chars = codes[start : start + _CHARS_AT_ONCE + 2].astype(np.int64)
        bigrams = chars[:-1] << _BITS | chars[1:]
        trigrams = bigrams[:-1] << _BITS | chars[2:]
        ngrams = np.concatenate(
            (chars[:_CHARS_AT_ONCE], bigrams[:_CHARS_AT_ONCE], trigrams)
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    spans_words = (keys >> 2 * _BITS > 0) & (keys >> _BITS & 2**_BITS - 1 == _BLANK)
    is_valid = (keys != _BLANK) & ~spans_words
    return keys[is_valid], counts[is_valid]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_batches(batch["text"]):
            texts_by_lang: dict[str, list[str]] = {}
            for row in batch[row_slice].to_pylist():
                texts_by_lang.setdefault(row["lang"], []).append(row["text"])
            for lang, texts in texts_by_lang.items():
                keys, counts = _count_ngrams(" ".join(texts))
                langs = pa.repeat(lang, len(keys))
                yield pa.record_batch({"lang": langs, "key": keys, "n": counts})


def learn_profiles(
    labelled: DataFrame,
    profile_size: int = PROFILE_SIZE,
    docs_per_language: int = 20_000,
) -> DataFrame:
    """Return one row per ``lang`` with the most frequent ``grams`` of its ``text``, in rank order.

    Ties are broken by length, then by code point. A language with more than ``docs_per_language``
    rows is downsampled to roughly that many using a hash of the text. Rows with a null label or no
    letters contribute no n-grams, duplicate rows are counted each time, and empty input gives no
    profiles.
    """
    add_source_to_worker_path(labelled.sparkSession)
    rows = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    with_counts = join_group_stats(rows, rows.groupBy("lang").count(), ["lang"])
    sampled = with_counts.filter(
        F.pmod(F.xxhash64("text"), F.col("count")) < docs_per_language
    )
    partial_counts = sampled.drop("count").mapInArrow(
        _count_ngrams_by_language, "lang string, key long, n long"
    )
    totals = partial_counts.groupBy("lang", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top_ngrams = totals.select("lang", rank.alias("rank"), "key").filter(
        F.col("rank") <= profile_size
    )
    ranked_keys = F.sort_array(F.collect_list(F.struct("rank", "key")))["key"]
    return with_arrow_columns(
        top_ngrams.groupBy("lang").agg(ranked_keys.alias("grams")),
        [F.col("grams")],
        "grams array<string>",
        lambda profiles: [
            [list(map(_decode_ngram, keys)) for keys in profiles.to_pylist()]
        ],
    )


class _ProfileIndex:
    """Lookup table of language profiles, sorted by n-gram, used to score documents."""

    def __init__(
        self, profiles: Iterable[tuple[str, Sequence[str]]], profile_size: int
    ) -> None:
        ngrams_by_lang = dict(profiles)
        self.languages = sorted(ngrams_by_lang)
        self._size = profile_size
        entries = sorted(
            (_encode_ngram(ngram), lang_index, rank)
            for lang_index, lang in enumerate(self.languages)
            for rank, ngram in enumerate(ngrams_by_lang[lang][:profile_size])
        )
        self._keys, self._numbers, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str) -> tuple[str, float]:
        keys, counts = _count_ngrams(text)
        top_indices = np.argsort(-counts, kind="stable")[: self._size]
        doc_ranks = np.full(len(keys), -1)
        doc_ranks[top_indices] = np.arange(len(top_indices))
        positions = np.minimum(np.searchsorted(keys, self._keys), len(keys) - 1)
        ranks = doc_ranks[positions]
        # An n-gram missing from a profile gets the maximum penalty, so it adds nothing to the score.
        is_shared = (keys[positions] == self._keys) & (ranks >= 0)
        scores = np.bincount(
            self._numbers, is_shared * (self._size - np.abs(ranks - self._ranks))
        )
        best = int(scores.argmax())
        return self.languages[best], scores[best] / (self._size * len(top_indices))


def _with_nearest_language(docs: DataFrame, ranker: Broadcast) -> DataFrame:
    """Update ``lang_pred`` and ``score`` where this block of profiles contains a closer language.

    Text without letters gets a null score. The language stays null until the text has been scored
    against at least one profile.
    """

    def predict_language(text: str, lang: str | None, score: float | None) -> tuple:
        if not any(map(str.isalpha, text)):
            return None, None
        candidates = [] if lang is None else [(lang, score)]
        if ranker.value.languages:
            candidates.append(ranker.value.nearest(text))
        return min(
            candidates,
            key=lambda candidate: (-candidate[1], candidate[0]),
            default=(None, 0.0),
        )

    return with_arrow_columns(
        docs,
        [sanitize_text("text"), F.col("lang_pred"), F.col("score")],
        "lang_pred string, score double",
        lambda *columns: list(
            zip(*map(predict_language, *[column.to_pylist() for column in columns]))
        ),
    )


def with_language(
    docs: DataFrame,
    profiles: DataFrame,
    profile_size: int = PROFILE_SIZE,
    min_score: float = 0.1,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``, based only on each row's full ``text``.

    The score is 1 minus the out-of-place distance divided by its maximum; ties are broken by
    language name. A text is accepted if it scores at least ``min_score``, which text in an unknown
    script does not. Null text or text without letters gets ``und`` with score 0 and is rejected.
    If there are no profiles, every text gets ``und``, but those with letters are accepted because
    there is no evidence for rejecting them.

    All rows, including duplicates, are returned with their other columns. Existing columns with the
    same name as an added column are overwritten. Empty input gives empty output.
    """
    valid_profiles = profiles.select("lang", "grams").filter(
        "lang IS NOT NULL AND size(grams) > 0"
    )
    blocks = iter_row_blocks(valid_profiles, F.size("grams"), BLOCK_GRAMS)
    initial_columns = {
        "lang_pred": F.lit(None).cast("string"),
        "score": F.lit(None).cast("double"),
    }
    rankers = (_ProfileIndex(block, profile_size) for block in blocks)
    scored = fold_blocks(
        docs.drop("accepted").withColumns(initial_columns),
        rankers,
        _with_nearest_language,
    )
    has_letter = F.col("score").isNotNull()
    return scored.withColumns(
        {
            "lang_pred": F.coalesce("lang_pred", F.lit(UNDETERMINED)),
            "score": F.coalesce("score", F.lit(0.0)),
            "accepted": has_letter
            & (F.col("lang_pred").isNull() | (F.col("score") >= min_score)),
        }
    )
