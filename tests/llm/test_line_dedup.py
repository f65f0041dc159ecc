"""Tests for fingerprints and fuzzy line deduplication against brute-force all-pairs references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdfast.llm import line_dedup, rare_ngrams
from holdfast.llm.line_dedup import (
    LineMatchConfig,
    fingerprint_lines,
    drop_duplicate_lines,
)
from holdfast.llm.near_fingerprints import (
    find_hub_pairs,
    join_multi_group_buckets,
    find_cross_group_pairs,
    build_candidate_buckets,
)
from tests.llm.made_up import apply_random_edits, table, words
from tests.llm.support import find_component_roots
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("bucket_size", [12, 512])
def test_finds_all_fingerprint_pairs_within_hamming_radius(spark, bucket_size):
    rng = random.Random(2)
    flippable_bits = [0, 5, 9, 20, 31, 32, 40, 47, 55, 63]
    centres = [rng.getrandbits(64) for _ in range(3)]
    flipped_bits = [rng.sample(flippable_bits, rng.randint(0, 4)) for _ in range(60)]
    masks = [sum(1 << bit for bit in bits) for bits in flipped_bits]
    fingerprints = sorted(
        {(centre ^ mask) - 2**63 for centre in centres for mask in masks}
    )
    expected = [
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "print long"
    )
    buckets = build_candidate_buckets(fingerprints_df, 3, bucket_size)
    bucketed_df = join_multi_group_buckets(
        fingerprints_df.selectExpr("print", "print AS group"), buckets, 3
    )
    result = (
        find_cross_group_pairs(bucketed_df, bucketed_df, 3)
        .select("print", "other_print")
        .distinct()
    )
    assert_rows_equal(result, [*expected, *map(reversed, expected)])
    assert buckets.groupBy("bucket").count().filter(f"count > {bucket_size}").isEmpty()

    hub_pairs = find_hub_pairs(
        buckets, fingerprints_df.selectExpr("print", "1 AS count"), 3
    ).collect()
    assert {(max(pair), min(pair)) for pair in hub_pairs} < set(expected)
    assert {pair.print for pair in hub_pairs} == {
        fp for pair in expected for fp in pair
    }


def normalise_line(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def bits_and_weight(word: str, following: str) -> tuple[int, int]:
    bits = xxh64_intdigest(word.encode(), 42)
    weight = min(len(word.encode()), 8)
    if weight <= 3:
        seed = xxh64_intdigest(bits.to_bytes(8, "little"), 42)
        bits = xxh64_intdigest(
            xxh64_intdigest(following.encode(), 42).to_bytes(8, "little"), seed
        )
    return bits, weight


def simhash(line: tuple[str, ...]) -> int:
    features = list(map(bits_and_weight, line, [*line[1:], ""]))
    votes = [
        sum(w if bits >> bit & 1 else -w for bits, w in features) for bit in range(64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def test_fingerprints_match_simhash_and_are_computed_in_jvm(spark, capsys):
    lines = ["Hello, hello World_wide 42", " ".join(words(random.Random(0), 20_000))]
    result = fingerprint_lines(table(spark, [(1, "\n--\n".join(lines))]))
    fingerprints = {row.line_no: row.print % 2**64 for row in result.collect()}
    assert fingerprints == {
        0: simhash(normalise_line(lines[0])),
        2: simhash(normalise_line(lines[1])),
    }
    assert not re.search("Python|MapInArrow", get_physical_plan(result))
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    result.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "match, few_lines",
    [
        (LineMatchConfig(), 64),
        (LineMatchConfig(), 1),
        (LineMatchConfig(6, 95, min_words=3), 2),
    ],
)
def test_keeps_first_line_of_each_connected_component(
    spark, monkeypatch, match, few_lines
):
    monkeypatch.setattr(line_dedup, "_FEW_LINES", few_lines)
    rng, line_pool = random.Random(4), [[], ["--"], ["Yes."], ["yes"]]
    for length in (3, 10, 40, 60, 80):
        original = words(rng, length)
        # Reordering the words gives the same fingerprint but not a near-duplicate.
        for source in (original, rng.sample(original, length), original[::-1]):
            line_pool += [
                apply_random_edits(rng, source, rng.randint(0, 3)) for _ in range(9)
            ]
            line_pool.append([source[1].upper() + ",", source[0], *source[2:]])
    docs = [[" ".join(line) for line in rng.choices(line_pool, k=6)] for _ in range(50)]

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        max_edits = (100 - match.percent) * max(len(left), len(right)) // 100
        within_radius = (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= match.radius
        return within_radius and edit_distance(left, right) <= max_edits

    first_seen = {}
    for position in np.ndindex(50, 6):
        first_seen.setdefault(normalise_line(docs[position[0]][position[1]]), position)
    fingerprints = {
        line: simhash(line) for line in first_seen if len(line) >= match.min_words
    }
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(a, b)
    ]
    retained_positions = set(find_component_roots(first_seen.values(), edges).values())
    retained_positions |= {
        pos
        for pos in np.ndindex(50, 6)
        if normalise_line(docs[pos[0]][pos[1]]) not in fingerprints
    }
    expected_docs = [
        [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) in retained_positions
        ]
        for doc_id, lines in enumerate(docs)
    ]
    assert len(edges) > 20
    assert_rows_equal(
        drop_duplicate_lines(table(spark, enumerate(map("\n".join, docs))), match),
        [
            (doc_id, "\n".join(lines), 6 - len(lines))
            for doc_id, lines in enumerate(expected_docs)
        ],
    )


@pytest.mark.parametrize("match", [LineMatchConfig(), LineMatchConfig(percent=40)])
def test_deduplication_depends_only_on_edit_similarity(spark, match):
    rng, lines = random.Random(5), []
    for length in (2, 4, 5, 9, 10, 16, 25, 40):
        original, max_edits = words(rng, length), (100 - match.percent) * length // 100
        lines += [
            apply_random_edits(rng, original, rng.randint(1, max_edits + 3))
            for _ in range(8)
        ]
        # Widely spaced edits break the most bigrams, and the new bigrams are the rarest.
        for n_edits, replace_len in [
            (max_edits, 1),
            (max_edits + 1, 1),
            (max_edits + 1, 0),
        ]:
            lines += [source := words(rng, length), edited := list(source)]
            for edit_index in reversed(range(n_edits)):
                start = edit_index * length // n_edits
                edited[start : start + replace_len] = words(rng, 1)
    lines += [rng.choices(["la", "di", "da"], k=rng.randint(3, 12)) for _ in range(40)]
    lines += [["ho"] * 30, ["ho"] * 36, ["hey", *["ho"] * 22, "hey"]]
    lines = list(dict.fromkeys(tuple(line) for line in lines if line))
    rng.shuffle(lines)

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        max_edits = (100 - match.percent) * max(len(left), len(right)) // 100
        return edit_distance(left, right) <= max_edits

    ids = range(len(lines))
    texts = list(map(" ".join, lines))
    roots = find_component_roots(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if is_near_duplicate(lines[a], lines[b])
        ],
    )
    assert_rows_equal(
        drop_duplicate_lines(table(spark, enumerate(texts)), match),
        [
            (doc_id, texts[doc_id], 0) if roots[doc_id] == doc_id else (doc_id, "", 1)
            for doc_id in ids
        ],
    )


def test_positional_word_matches_skip_edit_distance(spark, monkeypatch):
    line = list(range(20))
    similar = [
        [*line[:9], 30, 31, 32, 33, *line[13:]],
        line[:16],
        [*line, *range(30, 35)],
    ]
    dissimilar = [
        [*line[:9], *range(30, 35), *line[14:]],
        line[:15],
        [*line, *[0] * 6],
        line[::-1],
    ]
    rows = list(enumerate([line, *similar, line[1:], *dissimilar]))
    lines = spark.createDataFrame(rows, "id long, words array<int>")
    pairs = spark.range(1, len(rows)).selectExpr("0 AS first", "id")

    def get_matched_ids():
        return line_dedup._verified(pairs, lines, ["id"], 80).select("other_id")

    assert_rows_equal(get_matched_ids(), [(1,), (2,), (3,), (4,)])
    monkeypatch.setattr(line_dedup, "is_within", lambda *_: F.lit(False))
    assert_rows_equal(get_matched_ids(), [(1,), (2,), (3,)])


def test_fingerprint_collisions_keep_dissimilar_lines_without_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    lines = [f"Customer reference number {number}" for number in range(3000)]
    docs = table(spark, enumerate([*lines, "Customer reference number 77 b"]))
    assert fingerprint_lines(docs).select("print").distinct().count() == 1
    assert_rows_equal(
        drop_duplicate_lines(docs).filter("n_removed_lines > 0"), [(3000, "", 1)]
    )
    assert pair_counts == [1, 0, 1]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate line pairs that each step verifies word by word."""
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return pair_counts


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, compared):
    rng = random.Random(6)
    passage = words(rng, 200)
    lines = [words(rng, 56) + passage for _ in range(400)]
    # Each near-duplicate is at the edit distance limit and shares no trigram of its source's prefix.
    for line in lines[100:110]:
        lines.append(near_duplicate := words(rng, 56) + passage)
        near_duplicate[10:60:10] = line[10:60:10]
    result = drop_duplicate_lines(table(spark, enumerate(map(" ".join, lines))))
    assert_rows_equal(
        result.filter("n_removed_lines > 0"),
        [(doc_id, "", 1) for doc_id in range(400, 410)],
    )
    assert sum(compared) < 3 * len(lines)


def test_duplicates_far_from_representative_are_not_compared_with_entire_group(
    spark, compared
):
    rng = random.Random(10)
    original = words(rng, 60)

    def replace_words(positions: list[int]) -> list[str]:
        return [
            words(rng, 1)[0] if pos in positions else word
            for pos, word in enumerate(original)
        ]

    lines = [replace_words([0]) for _ in range(100)]
    # Each of these is at the edit distance limit from the first 100 lines and rarely matches others.
    lines += [replace_words([0, *rng.sample(range(1, 60), 11)]) for _ in range(1000)]
    result = drop_duplicate_lines(table(spark, enumerate(map(" ".join, lines))))
    assert_rows_equal(
        result.filter("n_removed_lines = 0"), [(0, " ".join(lines[0]), 0)]
    )
    assert sum(compared) < 3 * len(lines)


def test_distinguishes_repeated_occurrences_of_shared_passage_words(spark, compared):
    rng = random.Random(11)
    passage = words(rng, 60)
    lines = [rng.sample(passage, 6) * 8 + passage for _ in range(100)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if len(set(lines[a][:6]) - set(lines[b][:6])) < 3
        and edit_distance(lines[a], lines[b]) <= len(lines[a]) // 5
    ]
    expected_ids = set(find_component_roots(range(len(lines)), edges).values())
    result = drop_duplicate_lines(table(spark, enumerate(map(" ".join, lines))))
    assert {
        row.doc_id for row in result.filter("n_removed_lines = 0").collect()
    } == expected_ids
    assert sum(compared) < 3 * len(lines)


@pytest.mark.parametrize("n_listed", [3, 960])
def test_oversized_bucket_emits_rows_only_for_rarest_words(
    spark, monkeypatch, n_listed
):
    monkeypatch.setattr(rare_ngrams, "_LISTED_WORDS", n_listed)
    rng = random.Random(7)
    passage = [*range(40), 0, 0]
    lines = [
        passage + rng.choices(range(30, 3000), k=5 + line_id % 12)
        for line_id in range(300)
    ]
    bags = [
        [(word, line[:pos].count(word)) for pos, word in enumerate(line)]
        for line in lines
    ]
    counts = Counter(word for bag in bags for word in bag)
    expected_postings = {}
    for line_id, bag in enumerate(bags):
        for rank, word in enumerate(
            sorted(bag, key=lambda word: (-counts[word], word)), 1
        ):
            if counts[word] > 1 and 100 * rank >= 80 * len(bag):
                expected_postings.setdefault(word, []).append((line_id, rank))

    rows = [(1, line_id, line) for line_id, line in enumerate(lines)]
    bucket_df = spark.createDataFrame(rows, "key long, id long, words array<int>")
    actual_postings = {}
    for row in (
        rare_ngrams._split_by_rarest_words(bucket_df, 80).orderBy("id").collect()
    ):
        actual_postings.setdefault(row.key, []).append((row.id, row.kept))
    assert sorted(actual_postings.values()) == sorted(expected_postings.values())


def test_shared_passage_is_not_joined_per_word(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    word_joins, original_join = [], dataframe_cls.join

    def join_spy(df, other, on=None, how=None):
        joined = original_join(df, other, on, how)
        if {"key", "word"} <= set(joined.columns):
            word_joins.append(joined)
        return joined

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    rng = random.Random(8)
    passage = words(rng, 60)
    lines = [" ".join(words(rng, 20) + passage) for _ in range(300)]
    assert line_dedup.find_first_occurrences(
        table(spark, enumerate(lines))
    ).count() == len(lines)
    assert word_joins and sum(joined.count() for joined in word_joins) < len(lines)


def test_common_phrase_causes_no_recount_or_missed_duplicates(spark, monkeypatch):
    row_counts = []
    original_recount = rare_ngrams._recounted

    def recount_spy(buckets, *args):
        row_counts.append(buckets.count())
        return original_recount(buckets, *args)

    monkeypatch.setattr(rare_ngrams, "_recounted", recount_spy)
    rng = random.Random(9)
    vocabulary = words(rng, 200)
    phrase = words(rng, 4)
    lines = [rng.sample(vocabulary, 100) for _ in range(600)]
    for line in lines[:30]:
        line[88:92] = phrase
    # Each near-duplicate is at the edit distance limit and needs the phrase to share enough keys.
    for line in lines[:15]:
        lines.append(near_duplicate := list(line))
        near_duplicate[2:82:4] = words(rng, 20)
    result = drop_duplicate_lines(table(spark, enumerate(map(" ".join, lines))))
    assert_rows_equal(
        result.filter("n_removed_lines > 0"),
        [(doc_id, "", 1) for doc_id in range(600, 615)],
    )
    assert row_counts == [0]


def test_word_frequencies_cover_all_lines(spark, monkeypatch):
    row_counts = []
    original_commonness = line_dedup.commonness

    def commonness_spy(words_df):
        row_counts.append(words_df.count())
        return original_commonness(words_df)

    monkeypatch.setattr(line_dedup, "commonness", commonness_spy)
    line_dedup.find_first_occurrences(
        table(spark, [(doc_id, f"{doc_id} no{doc_id}") for doc_id in range(40_000)])
    )
    assert row_counts == [80_000]


def test_drop_duplicate_lines_handles_edge_cases(spark):
    long_line = " ".join(words(random.Random(0), 20_000))
    cases = [
        (None, "No id", "No id"),
        (1, "no ID!\n\nTwice\n\ntwice\r\n", "\nTwice\n\n"),
        (1, "no ID!\n\nTwice\n\ntwice\r\n", "\nTwice\n\n"),
        (2, "TWICE", ""),
        *[(2, "Reference 1\nReference 2", "Reference 1\nReference 2")] * 2,
        (3, None, None),
        (4, "", ""),
        (5, f"École 漢字\n{long_line}", f"École 漢字\n{long_line}"),
        (6, f"«éCOLE» 漢字。\nnew {long_line}\nend", "end"),
    ]
    docs = table(spark, [case[:2] for case in cases]).selectExpr(
        "*", "7 AS text_hash", "8 AS _row"
    )
    result = drop_duplicate_lines(docs).drop("n_removed_lines")
    assert_rows_equal(result, [(doc_id, text, 7, 8) for doc_id, _, text in cases])
    assert drop_duplicate_lines(docs.limit(0)).collect() == []
