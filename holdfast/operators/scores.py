"""Deduplicate the score log and join it to members."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ranking import get_latest_per_key
from holdfast.operators.validation import nullify_non_finite


def current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest score from each member's most recent run.

    Late-arriving rows from older runs are ignored.
    """
    sort_key = F.unix_date("run_date") * F.lit(Decimal(2**64)) + F.col("score_id")
    return get_latest_per_key(nullify_non_finite(score_log), ["member_no"], sort_key)


def run_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest score for each member and run."""
    keys = ["member_no", "run_date"]
    return get_latest_per_key(nullify_non_finite(score_log), keys, F.col("score_id"))


def get_adjacent_runs(score_log: DataFrame) -> DataFrame:
    """Return each run date with its ``previous_run`` and ``next_run``; at most one row per day."""
    run_window = Window.orderBy("run_date")
    return (
        score_log.select("run_date")
        .distinct()
        .withColumn("previous_run", F.lag("run_date").over(run_window))
        .withColumn("next_run", F.lead("run_date").over(run_window))
    )


def with_current_score(members: DataFrame, score_log: DataFrame) -> DataFrame:
    """Left-join members to their current score, replacing NaN and infinities with null."""
    scores = current_scores(score_log).select(
        "member_no", "run_date", "segment", "churn_probability"
    )
    return nullify_non_finite(members).join(scores, "member_no", "left")


def with_outcome(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Join the ``churned`` label to scores, dropping members whose outcome is unknown."""
    return scores.join(members.select("member_no", "churned").dropna(), "member_no")
