"""Test the exact queries against reference SQL on sample, edge-case and empty tables."""

import pytest

from holdfast.llm import queries, queries_sql
from tests.llm import made_up
from tests.support import assert_matches_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, varied_texts, tmp_path) -> str:
    if request.param == "sample":
        return sample_dir
    if request.param == "empty":
        return made_up.write_corpus(tmp_path, [])
    passage = varied_texts[-2][:900]
    benchmark_items = [
        *enumerate(made_up.EDGE_CASE_TEXTS),
        (None, "same"),
        (4, "line"),
        (99, passage),
    ]
    return made_up.write_corpus(
        tmp_path, enumerate(varied_texts[140:] * 2), benchmark_items
    )


def test_benchmark_overlap(spark, corpus_dir):
    result = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, corpus_dir)


def test_near_duplicate_groups(spark, corpus_dir):
    result = queries.near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, corpus_dir)


def test_text_metrics(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert_matches_sql(result.drop("kept"), queries_sql.TEXT_MEASURES, corpus_dir)
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_url_verdicts(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result, queries_sql.URL_VERDICTS, sample_dir)
