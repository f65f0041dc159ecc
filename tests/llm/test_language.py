"""Tests for language identification using n-gram profiles and out-of-place distance."""

import re
from collections import Counter

import pytest

from holdfast.llm import language
from holdfast.llm.language import learn_profiles, with_language
from holdfast.llm.queries import predicted_languages
from tests.llm.made_up import table
from tests.support import assert_rows_equal


def get_top_ngrams(text: str, profile_size: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def create_profiles_df(spark, profiles: dict[str, list[str]]):
    return spark.createDataFrame(
        profiles.items(), "lang string, grams array<string>"
    ).coalesce(1)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    predictions = (
        predicted_languages(spark, sample_dir)
        .toPandas()
        .merge(sample_docs, on="doc_id")
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(sample_docs)
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all() and predictions.accepted.all()


def test_profiles_and_scores_match_reference(spark, sample_docs):
    docs, profile_size = sample_docs[:60], 120
    profiles_df = learn_profiles(spark.createDataFrame(docs), profile_size)
    profiles = dict(profiles_df.collect())
    text_by_lang = docs.groupby("lang").text.agg(" ".join)
    assert profiles == {
        lang: get_top_ngrams(text, profile_size) for lang, text in text_by_lang.items()
    }

    def predict_language(text: str) -> tuple[str, float]:
        doc_ngrams = get_top_ngrams(text, profile_size)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - i) if g in profile else profile_size
                    for i, g in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (profile_size * len(doc_ngrams))

    predictions = with_language(spark.createDataFrame(docs), profiles_df, profile_size)
    expected = [(doc.doc_id, *predict_language(doc.text)) for doc in docs.itertuples()]
    assert_rows_equal(predictions.select("doc_id", "lang_pred", "score"), expected)


def test_chunked_ngram_counting_covers_entire_text(spark, monkeypatch):
    profiles = create_profiles_df(
        spark, {"aa": get_top_ngrams("aaa", 9), "bb": get_top_ngrams("bbb", 9)}
    )
    text = "aaa " * 200_000 + "bbb " * 300_000
    assert with_language(table(spark, [(1, text)]), profiles).first().lang_pred == "bb"
    unchunked = language._count_ngrams("the cat sat on the mat")
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 5)
    chunked = language._count_ngrams("the cat sat on the mat")
    assert [array.tolist() for array in chunked] == [
        array.tolist() for array in unchunked
    ]


@pytest.mark.parametrize("block_grams", [1, 1000])
def test_handles_edge_cases_ties_and_column_name_collisions(
    spark, monkeypatch, block_grams
):
    monkeypatch.setattr(language, "BLOCK_GRAMS", block_grams)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, "漢字"),
        (None, "ab"),
        (5, "AB"),
        (5, "AB"),
    ]
    docs = table(spark, rows).selectExpr("*", "'old' AS score", "7 AS `a.b`")
    identical_profiles = create_profiles_df(
        spark, dict.fromkeys(["yy", "xx", "zz"], get_top_ngrams("ab", 9))
    )
    assert_rows_equal(
        with_language(docs, identical_profiles).drop("text"),
        [(doc_id, 7, "und", 0.0, False) for doc_id in (1, 2, 3)]
        + [(4, 7, "xx", 0.0, False)]
        + [(doc_id, 7, "xx", 1.0, True) for doc_id in (None, 5, 5)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "words"), (2, None)]])
def test_language_is_undetermined_without_labels(spark, rows):
    docs = table(spark, rows).selectExpr("*", "string(NULL) AS lang")
    predictions = with_language(docs, learn_profiles(docs)).select(
        "lang_pred", "score", "accepted"
    )
    assert_rows_equal(predictions, [("und", 0.0, text is not None) for _, text in rows])


def test_training_sample_is_independent_of_partitioning(spark, sample_docs):
    docs = spark.createDataFrame(sample_docs[:200])

    def collect_profiles(df, **kwargs) -> dict:
        return dict(learn_profiles(df, **kwargs).collect())

    sampled = collect_profiles(docs.repartition(5), docs_per_language=20)
    assert (
        sampled
        == collect_profiles(docs.coalesce(1), docs_per_language=20)
        != collect_profiles(docs)
    )
