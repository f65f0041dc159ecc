"""Temporal joins that avoid a per-member Cartesian product."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    EPOCH,
    day_bucket,
    seconds_between,
    store_time_literal,
)
from holdfast.functions.numeric import int_div

_SECONDS_PER_DAY = 86_400


def range_join_lookback(
    anchors: DataFrame,
    anchor_date_col: str,
    events: DataFrame,
    event_date_col: str,
    days: int,
) -> DataFrame:
    """Left-join each anchor row to the member's events in the preceding ``days`` days.

    The lookback spans at most two buckets of that length, so the join key is member and bucket.
    An anchor gets a row with null event columns for each bucket with no match. Aggregate both
    sides to daily grain first to keep buckets small even for the most active members.
    """
    start_date = F.date_sub(anchor_date_col, days)
    end_date = F.date_sub(anchor_date_col, 1)
    buckets = F.sequence(day_bucket(start_date, days), day_bucket(end_date, days))
    join_condition = [
        F.col("member_no") == F.col("_event_member"),
        F.col("_block") == day_bucket(event_date_col, days),
        F.col(event_date_col).between(start_date, end_date),
    ]
    return (
        anchors.withColumn("_block", F.explode(buckets))
        .join(
            events.withColumnRenamed("member_no", "_event_member"),
            join_condition,
            "left",
        )
        .drop("_block", "_event_member")
    )


def asof_join(
    anchors: DataFrame,
    anchor_date_col: str,
    events: DataFrame,
    event_date_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each anchor row the member's latest non-null ``value_col`` from an earlier date.

    Both sides are unioned into one timeline per member and forward-filled. Events must be unique
    per member and date, so the number of dates bounds each window partition.
    """
    timeline = anchors.withColumn("_is_event", F.lit(False)).unionByName(
        events.select(
            "member_no",
            F.col(event_date_col).alias(anchor_date_col),
            value_col,
            F.lit(True).alias("_is_event"),
        ),
        allowMissingColumns=True,
    )
    member_window = Window.partitionBy("member_no").orderBy(
        anchor_date_col, "_is_event"
    )
    return (
        timeline.withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(member_window)
        )
        .filter(~F.col("_is_event"))
        .drop("_is_event")
    )


def sum_prior_events(
    probes: DataFrame, events: DataFrame, amount_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the member's strictly earlier event amounts for each probe row, then total per group.

    Both inputs need ``member_no`` and ``moment``, a timestamp in store time. A prior event falls
    on an earlier day, in an earlier second of the same day, or earlier in the same second. Each
    case is a running total over pre-aggregated rows, so window partitions are bounded by the
    number of time steps at that grain, even when both inputs are heavily skewed to one member.
    """
    epoch_seconds = seconds_between(store_time_literal(EPOCH), "moment")
    time_buckets = {
        "day": int_div(epoch_seconds, _SECONDS_PER_DAY),
        "second": epoch_seconds,
    }
    probes, events = probes.withColumns(time_buckets), events.withColumns(time_buckets)
    same_day_events = events.join(
        probes.select("member_no", "day"), ["member_no", "day"], "semi"
    )

    def sum_prior_buckets(
        df: DataFrame, partition_cols: list[str], time_col: str
    ) -> DataFrame:
        event_totals = df.groupBy(*partition_cols, time_col).agg(
            *[F.sum(name).alias(name) for name in amount_cols]
        )
        probe_counts = probes.groupBy(*partition_cols, time_col, *by).agg(
            F.count("*").alias("probes")
        )
        # Probes sort first within a time bucket, so their running total excludes its events.
        running_window = Window.partitionBy(*partition_cols).orderBy(
            time_col, F.col("probes").isNull()
        )
        weight = F.col("probes").cast("decimal(18, 0)")
        return (
            probe_counts.unionByName(event_totals, allowMissingColumns=True)
            .withColumns(
                {
                    name: weight * F.sum(name).over(running_window)
                    for name in amount_cols
                }
            )
            .filter(F.col("probes").isNotNull())
            .select(*by, *amount_cols)
        )

    partial_sums = [
        sum_prior_buckets(events, ["member_no"], "day"),
        sum_prior_buckets(same_day_events, ["member_no", "day"], "second"),
        sum_prior_buckets(same_day_events, ["member_no", "second"], "moment"),
    ]
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amount_cols]
    return reduce(DataFrame.unionByName, partial_sums).groupBy(*by).agg(*totals)
