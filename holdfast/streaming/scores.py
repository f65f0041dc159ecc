"""Streaming jobs that consume the score log.

State is kept in the stored tables themselves, range-partitioned by member number. Each micro-batch
reads only the partitions that contain its members.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions.members import (
    is_at_risk,
    is_at_risk_high_value,
    recovery_revenue,
)
from holdfast.functions.numeric import int_div
from holdfast.operators.scores import current_scores, run_scores
from holdfast.runtime import cached
from holdfast.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from holdfast.streaming.job import (
    StreamJob,
    merge_by_latest,
    merge_by_sum,
    get_tiers_in_batch_range,
)

MEMBERS_PER_PARTITION = 2**17

_SCORE_SCHEMA = build_schema(
    member_no=BIGINT, run_date=DATE, score_id=BIGINT, churn_probability=DOUBLE
)


def _member_partition() -> Column:
    return int_div(F.col("member_no"), MEMBERS_PER_PARTITION)


class SegmentDashboard(StreamJob):
    """Track each segment's size, risk and recovery opportunity from members' current scores.

    Aggregates are updated incrementally: each batch subtracts the previous contributions of the
    affected members and adds their new ones.
    """

    _CURRENT = build_schema(_SCORE_SCHEMA, segment=STRING, member_tier=STRING)
    _FIGURES = build_schema(
        segment=STRING, members=BIGINT, at_risk=BIGINT, at_risk_high_value=BIGINT
    )

    def __init__(self, spark: SparkSession, base_dir: str, members: DataFrame) -> None:
        super().__init__(spark, base_dir)
        self._members = members
        self._current = self._table(
            "current_scores", self._CURRENT, current_scores, _member_partition()
        )
        self._figures = self._table(
            "segment_figures", self._FIGURES, merge_by_sum("segment")
        )

    def changes(self, score_log: DataFrame) -> DataFrame:
        return score_log.select(*_SCORE_SCHEMA.names, "segment")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_scores = self._current.read(before=batch_id, near=batch_df)
        tiers = get_tiers_in_batch_range(self._members, batch_df)
        with (
            cached(
                current_scores(batch_df).join(tiers, "member_no")
            ) as incoming_scores,
            cached(
                stored_scores.join(incoming_scores, "member_no", "semi")
            ) as old_scores,
        ):
            new_scores = current_scores(old_scores.unionByName(incoming_scores))
            deltas = self._counted(new_scores, +1).unionByName(
                self._counted(old_scores, -1)
            )
            self._figures.commit(deltas, batch_id)
            self._current.commit(incoming_scores, batch_id)

    @staticmethod
    def _counted(scores: DataFrame, sign: int) -> DataFrame:
        return (
            scores.filter(F.col("segment").isNotNull())
            .groupBy("segment")
            .agg(
                (sign * F.count("*")).alias("members"),
                (sign * F.count_if(is_at_risk())).alias("at_risk"),
                (sign * F.count_if(is_at_risk_high_value())).alias(
                    "at_risk_high_value"
                ),
            )
        )

    def result(self) -> DataFrame:
        return (
            self._figures.read()
            .filter(F.col("members") > 0)
            .withColumn(
                "revenue_opportunity", recovery_revenue(F.col("at_risk_high_value"))
            )
        )


class RiskAlerts(StreamJob):
    """Emit an alert for each run in which a member's churn probability enters the at-risk range.

    Alerts for every member in a batch are recomputed from their history (one score per run) and
    upserted, so a late-arriving score can correct or retract an alert.
    """

    _ALERT = build_schema(
        run_date=DATE, churn_probability=DOUBLE, previous_probability=DOUBLE
    )
    _MEMBERS = build_schema(member_no=BIGINT, alerts=ArrayType(_ALERT), batch_id=BIGINT)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._history = self._table(
            "run_scores", _SCORE_SCHEMA, run_scores, _member_partition()
        )
        self._alerts = self._table(
            "alerts", self._MEMBERS, merge_by_latest("member_no")
        )

    def changes(self, score_log: DataFrame) -> DataFrame:
        return score_log.select(*_SCORE_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.commit(batch_df, batch_id)
        affected_members = batch_df.select("member_no").distinct()
        prior_runs_window = (
            Window.partitionBy("member_no")
            .orderBy("run_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_probability = F.last("churn_probability", ignorenulls=True).over(
            prior_runs_window
        )
        became_at_risk = is_at_risk() & ~is_at_risk("previous_probability").eqNullSafe(
            True
        )
        alerts = (
            self._history.read(near=batch_df)
            .join(affected_members, "member_no", "semi")
            .withColumn("previous_probability", previous_probability)
            .groupBy("member_no")
            .agg(
                F.collect_list(
                    F.when(became_at_risk, F.struct(*self._ALERT.names))
                ).alias("alerts")
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        self._alerts.commit(alerts, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().select("member_no", F.inline("alerts"))
