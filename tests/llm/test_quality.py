"""Tests for text metrics and the quality rule cascade."""

import random
import re
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from holdfast.llm import quality
from holdfast.llm.quality import RuleEstimate, QualityRule
from holdfast.llm.queries import quality_verdicts
from tests.llm.made_up import table, words
from tests.support import assert_rows_equal, get_physical_plan


def test_text_metrics_match_known_values(spark):
    cases = [
        ("a b c d e f g h x a b c d e f g h", 17, 17, 0, 0, 16, True),
        ("a b c d e f g x a b c d e f g", 15, 15, 0, 0, 0, True),
        ("z " * 8, 8, 8, 0, 0, 0, True),
        ("z " * 9, 9, 9, 0, 0, 9, True),
        ("<é😀>\n \n \n<é😀>\n<é😀>\r\n", 3, 12, 6, 1, 0, True),
        (" ".join("abcdefghijklmnopqrst"), 20, 20, 0, 0, 0, False),
        (None, 0, 0, 0, 0, 0, True),
    ]
    docs = table(spark, [(None, case[0]) for case in cases]).selectExpr(
        "text", "'x' AS n_words"
    )
    assert_rows_equal(quality.with_text_metrics(docs), cases)


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts))
    labelled = verdicts.toPandas().merge(
        pd.read_parquet(Path(sample_dir, "labels.parquet"))
    )
    assert labelled[(labelled.quality == 1) & ~labelled.base_failed].kept.mean() >= 0.99
    assert labelled[labelled.quality == 0].kept.mean() <= 0.02


def test_each_rule_rejects_text_that_violates_it(spark):
    prose = words(random.Random(0), 60)
    text_by_rule = {
        None: " ".join(prose),
        "too_short": None,
        "repeated_passages": " ".join(prose * 2),
        "symbols": "## ".join(prose),
        "word_length": " ".join(word * 5 for word in prose),
        "capitals": " ".join(prose).upper(),
        "numbers": " ".join(map(str, range(1000, 1060))),
        "repeated_lines": " ".join(prose) + "\nagain" * 5,
        "bullets": "\n".join(f"- {word}" for word in prose),
        "teasers": "...\n".join(prose),
    }
    rows = [(None, text) for text in text_by_rule.values()] * 2
    docs = table(spark, rows).selectExpr("text", "'x' AS kept", "1 AS words")
    expected = [
        (text, 1, name, name is None) for name, text in text_by_rule.items()
    ] * 2
    result = quality.with_quality_verdict(docs)
    assert_rows_equal(result.select("text", "words", "rejected_by", "kept"), expected)


def test_orders_rules_by_rejection_rate_per_unit_cost():
    strict, cheap, noop = (
        QualityRule(name, None) for name in ("strict", "cheap", "idle")
    )
    estimates = [
        RuleEstimate(noop, 0.0, 0.1),
        RuleEstimate(strict, 0.8, 10.0),
        RuleEstimate(cheap, 0.1, 1.0),
    ]
    assert quality.order_rules_by_efficiency(estimates) == [cheap, strict, noop]


def test_estimates_rule_cost_and_selectivity(spark):
    docs = table(spark, [(doc_id, "x" * (doc_id % 4)) for doc_id in range(200)])
    quick = QualityRule("quick", lambda text, _: text == "")
    slow = QualityRule(
        "slow", lambda text, _: F.sha2(F.repeat(text, 500_000), 512) != ""
    )
    estimates = quality.estimate_rules(docs, [slow, quick])
    assert [estimate.selectivity for estimate in estimates] == [1.0, 0.25]
    assert estimates[0].seconds > estimates[1].seconds


def test_rules_short_circuit_after_first_rejection(spark):
    short = QualityRule("short", lambda _, tokens: F.size(tokens) < 2)
    fragile = QualityRule(
        "fragile", lambda text, tokens: F.element_at(tokens, 2) == "no"
    )
    docs = table(spark, enumerate(["one", "oh no", "oh yes"]))
    verdicts = docs.select(
        "doc_id", quality.first_rejecting_rule(F.col("text"), [short, fragile])
    )
    assert_rows_equal(verdicts, [(0, "short"), (1, "fragile"), (2, None)])
