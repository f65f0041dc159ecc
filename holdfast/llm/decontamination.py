"""Detect benchmark passages in training text, using one FM-index per shard of documents.

A shard is a few megabytes of whole documents within a task, so the corpus is never shuffled. The
benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.fm_index import FmIndex
from holdfast.llm.frames import sanitize_text, with_arrow_columns
from holdfast.llm.passes import iter_row_blocks, fold_blocks
from holdfast.llm.words import TokenizedTexts, split_lower_case_words, concat_ranges

WINDOW_WORDS = 13
BLOCK_BYTES = 16 * 2**20
# A document is contaminated when at least one word in this many is a benchmark hit.
WORDS_PER_HIT = 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATOR_BYTES.decode())}]+")
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, stop: long>>"


class _BenchmarkBlock(NamedTuple):
    item_ids: list[str | None]
    words: TokenizedTexts


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    for items in iter_row_blocks(items_df.filter("text != ''"), row_bytes, block_bytes):
        texts = pa.array([item.text for item in items], pa.large_string())
        yield _BenchmarkBlock(
            [item.item_id for item in items],
            split_lower_case_words(texts, _SEPARATOR_BYTES),
        )


def _find_candidate_windows(
    items: TokenizedTexts, in_vocab: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, end offset and length of each window of only in-vocabulary words."""
    word_counts = np.diff(items.bounds)
    lengths = np.minimum(word_counts, window)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
    ends = concat_ranges(items.bounds[:-1] + lengths, window_counts)
    lengths = lengths[item_indices]
    in_vocab_cumsum = np.concatenate(([0], np.cumsum(in_vocab)))
    is_candidate = in_vocab_cumsum[ends] - in_vocab_cumsum[ends - lengths] == lengths
    return item_indices[is_candidate], ends[is_candidate], lengths[is_candidate]


def _find_occurrences(
    shard: TokenizedTexts, block: _BenchmarkBlock, window: int
) -> Iterator[tuple[int, list, set]]:
    """Yield the document index, word ranges and item ids for each matching phrase and document."""
    codes = (
        pc.index_in(block.words.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    codes = codes[block.words.codes]
    item_indices, ends, lengths = _find_candidate_windows(
        block.words, codes >= 0, window
    )
    index = FmIndex(
        np.insert(shard.codes + _FIRST_WORD, shard.bounds[1:], _END_OF_DOCUMENT)
    )
    first_rows, counts = index.search(codes + _FIRST_WORD, ends, lengths)

    # Identical windows share a suffix array range, so deduplicate across items and locate it once.
    items_by_phrase: dict[tuple[int, int, int], set] = {}
    matches = np.column_stack((first_rows, counts, lengths, item_indices))[counts > 0]
    for first_row, count, length, item_idx in matches.tolist():
        items_by_phrase.setdefault((first_row, count, length), set()).add(
            block.item_ids[item_idx]
        )
    first_rows, counts, _ = np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_starts = shard.bounds + np.arange(len(shard.bounds))
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    occurrences = zip(
        doc_indices.tolist(), (positions - doc_starts[doc_indices]).tolist()
    )
    for (_, count, length), item_ids in items_by_phrase.items():
        ranges_by_doc: dict[int, list] = {}
        for _, (doc_idx, start) in zip(range(count), occurrences):
            ranges_by_doc.setdefault(doc_idx, []).append((start, start + length))
        for doc_idx, word_ranges in ranges_by_doc.items():
            yield doc_idx, word_ranges, item_ids


def _merge_spans(text: str, word_ranges: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping or adjacent word ranges and compute their character offsets."""
    merged: list[list[int]] = []
    for start, stop in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    char_offsets = np.fromiter(
        map(re.Match.span, _WORD_PATTERN.finditer(text)), (np.int64, 2), merged[-1][1]
    )
    return [
        dict(
            first_word=start,
            n_words=stop - start,
            start=char_offsets[start, 0],
            stop=char_offsets[stop - 1, 1],
        )
        for start, stop in merged
    ]


def _with_block_hits(docs: DataFrame, block: Broadcast, window: int) -> DataFrame:
    """Merge the matches from one benchmark block into each document's spans and item ids."""

    def search_shard(
        texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> tuple:
        shard = split_lower_case_words(texts, _SEPARATOR_BYTES)
        spans = prev_spans.to_pylist()
        item_ids = list(map(set, prev_item_ids.to_pylist()))
        hits: dict[int, list] = {}
        for doc_idx, word_ranges, matched_ids in _find_occurrences(
            shard, block.value, window
        ):
            hits.setdefault(doc_idx, []).extend(word_ranges)
            item_ids[doc_idx] |= matched_ids
        for doc_idx, word_ranges in hits.items():
            for span in spans[doc_idx]:
                word_ranges.append(
                    (span["first_word"], span["first_word"] + span["n_words"])
                )
            spans[doc_idx] = _merge_spans(texts[doc_idx].as_py(), word_ranges)
        return np.diff(shard.bounds), spans, [sorted(ids - {None}) for ids in item_ids]

    input_cols = [sanitize_text("text"), F.col("spans"), F.col("item_ids")]
    output_ddl = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    return with_arrow_columns(docs, input_cols, output_ddl, search_shard)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    an n-gram of ``window`` words from a benchmark ``text``, or the whole text if it is shorter.
    Every document word covered by a matching window is a hit. ``spans`` are the merged runs of
    hits, with ``start`` and ``stop`` as zero-based code point offsets. ``item_ids`` lists the
    matching benchmark items as sorted strings.

    Null and empty texts have no words in either input. Benchmark rows that share an id form one
    item; a row with a null id still produces hits but is not listed. An empty benchmark produces
    no hits.

    All input rows, including duplicates, are returned with their other columns. An added column
    replaces any input column of the same name. Empty input produces empty output.
    """
    empty_hits = {
        "spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    search_block = partial(_with_block_hits, window=window)
    hits_df = fold_blocks(
        docs.withColumns(empty_hits),
        _iter_benchmark_blocks(benchmark_df, block_bytes),
        search_block,
    )
    n_hit = F.aggregate("spans.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n)
    is_contaminated = (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
    return hits_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from the text. With no spans, return the text unchanged, even if null."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.substring(text, start + 1, stop - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)
