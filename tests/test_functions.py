"""Tests for column expressions, using NumPy and Python string formatting as references."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from holdfast.functions import dates, formatting, members, numeric


def evaluate_expression(spark, expression, values, data_type="double"):
    df = spark.range(1).select(
        F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("x")
    )
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_rounding_and_formatting_match_python_on_every_thousandth(spark):
    x = F.col("id") / 1000
    result = spark.range(-2_000, 20_001).select(
        x.alias("x"),
        numeric.round_half_even(x, 2).alias("rounded"),
        formatting.format_whole_number(x * 500).alias("whole"),
        formatting.format_percent(x / 10, 1).alias("percent"),
    )
    result = result.toPandas()
    assert result.rounded.tolist() == np.round(result.x, 2).tolist()
    assert result.whole.tolist() == [f"{value * 500:,.0f}" for value in result.x]
    assert result.percent.tolist() == [f"{value / 10:.1%}" for value in result.x]


def test_non_finite_numbers_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, numeric.finite_or_null, values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_preserves_nulls(spark):
    clipped = evaluate_expression(
        spark, lambda x: numeric.clip(x, -2.0, 2.0), [-3.0, 1.0, 3.0, None]
    )
    assert clipped == [-2, 1, 2, None]


def test_ceil_div_is_exact_beyond_double_precision(spark):
    quotients = evaluate_expression(
        spark, lambda x: numeric.ceil_div(x, 2), [0, 1, 2**60 + 1], "bigint"
    )
    assert quotients == [0, 1, 2**59 + 1]


def test_visit_band_upper_bounds_are_inclusive(spark):
    bands = evaluate_expression(
        spark, members.visit_band, [0, 5, 6, 19, 20, None], "int"
    )
    assert bands == ["low", "low", "medium", "medium", "high", None]


def test_member_ids_support_more_than_six_digits(spark):
    ids = evaluate_expression(spark, members.member_id_of, [7, 1_250_000], "bigint")
    assert ids == ["M000007", "M1250000"]
    assert evaluate_expression(
        spark, members.member_no_of, [*ids, "none"], "string"
    ) == [7, 1_250_000, None]


def test_fee_revenue_multiplies_left_to_right(spark):
    assert evaluate_expression(
        spark, lambda x: members.fee_revenue(x, 0.30), [9, 0], "bigint"
    ) == [175, 0]


def test_store_times_ignore_daylight_saving(spark):
    start = dates.store_time_literal(datetime(2024, 3, 10, 1))
    timestamps = ["2024-03-10 02:30:00", "2024-03-10 04:00:00.9"]
    seconds = evaluate_expression(
        spark, lambda x: dates.seconds_between(start, x), timestamps, "timestamp_ntz"
    )
    assert seconds == [5_400, 10_800]
