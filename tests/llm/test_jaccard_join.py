"""Tests for DivideSkip and the Jaccard join against brute-force all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard_join
from holdfast.llm.divide_skip import InvertedIndex, merge_skip
from holdfast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from holdfast.llm.shingles import SimilarityConfig
from tests.llm import made_up
from tests.llm.made_up import apply_random_edits, table, words
from tests.llm.support import find_component_roots
from tests.support import assert_rows_equal


@given(st.lists(st.sets(st.integers(0, 15)).map(sorted)), st.integers(1, 5))
def test_merge_skip_matches_naive_count(posting_lists, threshold):
    postings = sum(posting_lists, [])
    offsets = np.cumsum([0, *map(len, posting_lists)]).tolist()
    expected = sorted(
        pair for pair in Counter(postings).items() if pair[1] >= threshold
    )
    assert (
        list(merge_skip(postings, list(zip(offsets, offsets[1:])), threshold))
        == expected
    )


@given(
    st.integers(1, 600),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_threshold_share_signatures_and_match(
    n_common, percent, left_fraction, seed
):
    similarity = SimilarityConfig(percent=percent)
    n_differing = n_common * 100 // percent - n_common
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_differing + 1, np.uint64
    )
    n_left_only = round(left_fraction * n_differing)
    left, right, below_threshold = map(
        np.sort,
        (
            hashes[: n_left_only + n_common],
            hashes[n_left_only:-1],
            hashes[n_left_only:],
        ),
    )
    size_class = (max(len(left), len(right)) - 1).bit_length()
    signatures = [
        dict(similarity.signatures(hash_set))[size_class] for hash_set in (left, right)
    ]
    assert len(np.intersect1d(*signatures)) >= similarity.shared_signatures(size_class)
    assert list(
        InvertedIndex([below_threshold, right, left]).search(2, 2, similarity)
    ) == [1]


@pytest.fixture(scope="module")
def related_texts() -> list[str | None]:
    """Near-duplicates of many lengths, a chain of successive edits and texts sharing a passage."""
    rng, texts = random.Random(3), []
    for length, n_copies in [
        (1, 2),
        (4, 3),
        (12, 8),
        (30, 12),
        (64, 40),
        (130, 12),
        (9000, 3),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3))
            for _ in range(n_copies)
        ]
    texts.append(words(rng, 90))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = words(rng, 60)
    texts += [passage + words(rng, rng.randint(1, 25)) for _ in range(25)]
    texts = [*map(" ".join, texts), *made_up.EDGE_CASE_TEXTS]
    return rng.sample(texts, len(texts))


def find_similar_pairs_brute_force(
    texts: list, similarity: SimilarityConfig
) -> tuple[list[set], list[tuple]]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        starts = range(max(bool(tokens), len(tokens) - similarity.words + 1))
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    return shingle_sets, [
        (j, i)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


@pytest.mark.parametrize(
    "similarity, block_docs", [(SimilarityConfig(3, 90), 4), (SimilarityConfig(), 128)]
)
def test_groups_match_brute_force(spark, related_texts, similarity, block_docs):
    shingle_sets, edges = find_similar_pairs_brute_force(related_texts, similarity)
    roots = find_component_roots(range(len(shingle_sets)), edges)
    result = find_similar_groups(
        table(spark, enumerate(related_texts)), similarity, block_docs
    )
    assert_rows_equal(
        result,
        [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, related_texts):
    shingle_sets, edges = find_similar_pairs_brute_force(
        related_texts, SimilarityConfig()
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    result = find_similar_pairs(table(spark, enumerate(related_texts)), block_docs=7)
    assert_rows_equal(result.members.drop("n_shingles"), enumerate(canonical_ids))
    assert_rows_equal(
        result.pairs,
        [
            edge
            for edge in edges
            if all(canonical_ids[doc_id] == doc_id for doc_id in edge)
        ],
    )


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the input row count of each search: first within blocks, then across blocks."""
    row_counts = []
    original_search = jaccard_join._search

    def search_spy(blocked_df, *args):
        row_counts.append(blocked_df.count())
        return original_search(blocked_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    return row_counts


def test_large_near_duplicate_group_needs_no_cross_block_comparisons(spark, searched):
    original = words(random.Random(5), 200)
    docs = table(
        spark, [(doc_id, " ".join([*original, str(doc_id)])) for doc_id in range(400)]
    )
    assert_rows_equal(
        find_similar_groups(docs, block_docs=20).select("component_id").distinct(),
        [(0,)],
    )
    assert searched == [400 + 19, 0]


def test_templated_texts_below_threshold_are_not_compared(spark, searched):
    rng = random.Random(6)
    template = words(rng, 200)
    texts = [" ".join(template + words(rng, 26)) for _ in range(400)]
    docs = table(spark, enumerate([*texts, texts[7] + " again"]))
    duplicates = find_similar_groups(docs, block_docs=20).filter(
        "doc_id != component_id"
    )
    assert_rows_equal(duplicates.drop("n_shingles"), [(400, 7)])
    assert searched == [2, 0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    rows += [(7, "d"), (7, "c"), (8, "d")]
    docs = table(spark, rows).selectExpr("*", "1 AS component_id", "2 AS row")
    expected = [(2, "a b"), (None, "a b"), (4, None), (5, ""), (6, ""), (7, "c")]
    assert_rows_equal(drop_near_duplicates(docs), [(*row, 1, 2) for row in expected])
