"""Tests for the FM-index and benchmark decontamination."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.decontamination import with_benchmark_hits, remove_spans
from holdfast.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import made_up
from tests.llm.made_up import table
from tests.support import assert_rows_equal, get_physical_plan

TOKEN_SEQUENCES = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=40)


@given(TOKEN_SEQUENCES, st.integers(1, 5))
def test_suffix_array_matches_naive_sort(tokens, repeats):
    tokens = tokens * repeats + [0]
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@given(TOKEN_SEQUENCES, st.data())
@settings(deadline=None)
def test_fm_index_locates_every_occurrence(tokens, data):
    pattern = data.draw(st.lists(st.sampled_from(tokens), min_size=1, max_size=4))
    tokens, pattern_length = tokens * 3, np.array([len(pattern)])
    index = FmIndex(np.array(tokens))
    (first_row,), (count,) = index.search(
        np.array(pattern), pattern_length, pattern_length
    )
    expected = [
        i for i in range(len(tokens)) if tokens[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("block_bytes", [1, 10_000])
def test_spans_merge_across_items_and_blocks(spark, block_bytes):
    items = [
        (2, "one two three four"),
        (10, "four five six"),
        (None, "é"),
        (3, None),
        (4, "?"),
    ]
    rows = [
        (1, "😀 ONE, two; three four-five six! seven é."),
        (2, "ends with one two"),
        (3, "three starts the next"),
        (None, "four five six"),
        (None, "four five six"),
        (5, None),
    ]
    docs = table(spark, rows).coalesce(1).selectExpr("*", "0 AS spans", "'x' AS n_hit")
    result = with_benchmark_hits(
        docs, table(spark, items, "item_id"), 3, block_bytes=block_bytes
    )
    cleaned_text = remove_spans(F.col("text"), F.col("spans"))
    assert_rows_equal(
        result.select(
            "doc_id", "n_words", "n_hit", "item_ids", F.size("spans"), cleaned_text
        ),
        [
            (1, 9, 7, ["10", "2"], 2, "😀 ! seven ."),
            (2, 4, 0, [], 0, "ends with one two"),
            (3, 4, 0, [], 0, "three starts the next"),
            *[(None, 3, 3, ["10"], 1, "")] * 2,
            (5, 0, 0, [], 0, None),
        ],
    )


def test_flags_contamination_at_five_percent_without_shuffle(spark):
    passage = made_up.words(random.Random(1), 13)
    filler = made_up.words(random.Random(2), 248)
    texts = [filler[:247] + passage, filler + passage, passage[:12]]
    docs = spark.createDataFrame(
        enumerate(map(" ".join, texts)), "doc_id long, text string"
    )
    result = with_benchmark_hits(
        docs, table(spark, [(1, " ".join(passage))], "item_id")
    )
    expected = [(0, 13, True), (1, 13, False), (2, 0, False)]
    assert_rows_equal(result.select("doc_id", "n_hit", "contaminated"), expected)
    assert "Exchange" not in get_physical_plan(result)
