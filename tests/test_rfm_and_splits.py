"""Tests for RFM quintiles, checked against pandas, and for random split invariants."""

import math
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.operators import rfm, splits
from holdfast.operators.small_tables import create_local_df
from holdfast.plans import modelling
from holdfast.schemas import MEMBERS_SCHEMA
from tests import made_up


def assert_quintiles_match_pandas(members):
    actual = rfm.with_rfm_scores(members).toPandas().sort_values("member_no")
    for score_col, measure_col in (("f", "frequency_annual"), ("m", "monetary_annual")):
        expected = (
            pd.qcut(actual[measure_col].rank(method="first"), 5, labels=False) + 1
        )
        assert actual[score_col].tolist() == expected.tolist()
    scaled_ranks = (actual.recency_days.rank(method="min") - 1) * 5 / (len(actual) - 1)
    assert actual.r.tolist() == [6 - max(1, math.ceil(rank)) for rank in scaled_ranks]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 3), st.integers(-5, 5)), min_size=2
    )
)
def test_quintiles_match_pandas_on_small_tables_with_ties(spark, measures):
    rows = [
        made_up.member(
            member_no,
            recency_days=days,
            frequency_annual=visits,
            monetary_annual=spend / 2,
        )
        for member_no, (days, visits, spend) in enumerate(measures)
    ]
    assert_quintiles_match_pandas(create_local_df(spark, rows, MEMBERS_SCHEMA))


def test_quintiles_match_pandas_on_large_table_with_ties_across_quintiles(spark):
    assert_quintiles_match_pandas(
        spark.range(200_003).selectExpr(
            "xxhash64(id) AS member_no",
            "int(id % 365) AS recency_days",
            "int(if(id % 3 = 0, id % 40, 12)) AS frequency_annual",
            "round(exp(7 + randn(1)), 2) AS monetary_annual",
        )
    )


def test_single_member_is_in_first_quintile(spark):
    scored = rfm.with_rfm_scores(
        create_local_df(spark, [made_up.member(1)], MEMBERS_SCHEMA)
    ).first()
    assert (scored.r, scored.f, scored.m) == (5, 1, 1)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({0: 6, 1: 7}, {0: 1, 1: 2}),
        ({0: 99, 1: 1}, {0: 20, 1: 0}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_holdout_allocation_uses_largest_remainder_method(sizes, quotas):
    assert splits.allocate_holdout_sizes(sizes, Fraction(1, 5)) == quotas


def labelled(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS member_no", "int(id % 3 = 2) AS churned"
    )


@pytest.mark.parametrize("count", [0, 1, 4, 1_203, 150_001])
def test_holdout_and_folds_have_exact_sizes(spark, count):
    actual = splits.with_folds(
        splits.with_holdout(labelled(spark, count)), 3
    ).toPandas()
    assert len(actual) == count
    assert actual.is_holdout.sum() == math.ceil(count / 5)
    for _, stratum in actual.groupby("churned"):
        assert (
            abs(stratum.is_holdout.sum() - len(stratum) * math.ceil(count / 5) / count)
            < 1
        )
        fold_sizes = [(stratum.fold == fold).sum() for fold in (1, 2, 3)]
        assert (
            sum(fold_sizes) == len(stratum) and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_holdout_depends_on_seed_but_not_partitioning_or_row_order(spark):
    members = labelled(spark, 2_000)
    baseline = set(splits.with_holdout(members).collect())
    repartitioned = members.repartition(5).sortWithinPartitions(F.desc("member_no"))
    assert set(splits.with_holdout(repartitioned).collect()) == baseline
    assert set(splits.with_holdout(members, seed=1).collect()) != baseline


def test_holdout_is_uncorrelated_with_member_order(spark, sample_dir):
    actual = (
        modelling.stratified_split(spark, sample_dir)
        .toPandas()
        .sort_values("member_no")
    )
    assert actual.churned.notna().all()
    assert (
        0.35
        < actual.is_holdout.head(len(actual) // 2).sum() / actual.is_holdout.sum()
        < 0.65
    )
