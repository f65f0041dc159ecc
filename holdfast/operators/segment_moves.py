"""Member segment transitions between consecutive scoring runs.

Member windows run over one row per member and run date, so partition size is bounded by the
number of run dates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import total
from holdfast.operators.scores import run_scores, get_adjacent_runs
from holdfast.operators.small_tables import join_group_stats, broadcast_if_small
from holdfast.runtime import materialize

UNSCORED = "Unscored"


def build_segment_history(score_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in a segment per member.

    Missed runs do not end a period.
    """
    member_window = Window.partitionBy("member_no").orderBy("run_date")
    scores = run_scores(score_log).filter(F.col("segment").isNotNull())
    changes = scores.select(
        "member_no",
        "run_date",
        "segment",
        F.lag("segment").over(member_window).alias("previous_segment"),
        F.row_number().over(member_window).alias("place"),
        F.count("*").over(Window.partitionBy("member_no")).alias("all_runs"),
    ).filter(~F.col("segment").eqNullSafe(F.col("previous_segment")))
    next_position = F.coalesce(
        F.lead("place").over(member_window), F.col("all_runs") + 1
    )
    return changes.select(
        "member_no",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(member_window).alias("valid_to"),
        "segment",
        (next_position - F.col("place")).alias("runs"),
    )


def _count_transitions(score_log: DataFrame) -> DataFrame:
    """Count members per segment transition between consecutive runs.

    The segment is null for a run in which the member has none. Members in the latest run appear
    with a null ``to_run``.
    """
    member_window = Window.partitionBy("member_no").orderBy("run_date")
    scores = join_group_stats(
        run_scores(score_log), get_adjacent_runs(score_log), ["run_date"]
    ).withColumns(
        {
            "next_segment": F.when(
                F.lead("run_date").over(member_window) == F.col("next_run"),
                F.lead("segment").over(member_window),
            ),
            "is_arrival": ~F.lag("run_date")
            .over(member_window)
            .eqNullSafe(F.col("previous_run")),
        }
    )
    fields = ("from_run", "to_run", "from_segment", "to_segment")

    def build_transition(*values: Column) -> Column:
        return F.struct(
            *[value.alias(name) for value, name in zip(values, fields, strict=True)]
        )

    run, segment = F.col("run_date"), F.col("segment")
    outgoing = build_transition(run, F.col("next_run"), segment, F.col("next_segment"))
    incoming = build_transition(
        F.col("previous_run"), run, F.lit(None).cast("string"), segment
    )
    transitions = F.when(F.col("is_arrival"), F.array(incoming, outgoing)).otherwise(
        F.array(outgoing)
    )
    return (
        scores.select(F.inline(transitions))
        .groupBy(*fields)
        .agg(F.count("*").alias("members"))
    )


def compute_segment_migration(score_log: DataFrame) -> DataFrame:
    """Count members per transition between consecutive runs, with their source segment share."""
    transitions = (
        _count_transitions(score_log)
        .filter(F.col("to_run").isNotNull())
        .fillna(UNSCORED, ["from_segment", "to_segment"])
        .groupBy("from_run", "to_run", "from_segment", "to_segment")
        .agg(F.sum("members").alias("members"))
    )
    source_window = Window.partitionBy("from_run", "from_segment")
    return transitions.withColumn(
        "share", F.col("members") / F.sum("members").over(source_window)
    )


def forecast_segment_sizes(score_log: DataFrame, steps: int = 6) -> DataFrame:
    """Forecast segment sizes for the next runs with a Markov chain fitted to past transitions."""
    transitions = materialize(
        _count_transitions(score_log).filter(F.col("from_segment").isNotNull())
    )
    is_observed = F.col("to_segment").isNotNull()
    segments = transitions.groupBy(F.col("from_segment").alias("segment")).agg(
        total("members", where=F.col("to_run").isNull())
        .cast("double")
        .alias("expected_members"),
        total("members", where=is_observed).alias("departures"),
    )
    pooled_counts = (
        transitions.filter(is_observed)
        .groupBy(F.col("from_segment").alias("segment"), "to_segment")
        .agg(F.sum("members").alias("members"))
    )
    # A segment with no observed transitions, even to itself, is treated as an absorbing state.
    probabilities = segments.join(pooled_counts, "segment", "left").select(
        "segment",
        F.coalesce("to_segment", "segment").alias("to_segment"),
        F.coalesce(F.try_divide("members", "departures"), F.lit(1.0)).alias("chance"),
    )
    # Zero-probability self-transitions keep segments with no inflow in the forecast.
    self_transitions = segments.select(
        "segment", F.col("segment").alias("to_segment"), F.lit(0.0)
    )
    transition_matrix = broadcast_if_small(probabilities.union(self_transitions))

    forecasts = [segments.select("segment", "expected_members")]
    for _ in range(steps):
        forecasts.append(
            forecasts[-1]
            .join(transition_matrix, "segment")
            .groupBy(F.col("to_segment").alias("segment"))
            .agg(
                F.sum(F.col("expected_members") * F.col("chance")).alias(
                    "expected_members"
                )
            )
        )
    step_forecasts = [
        df.select(F.lit(step).alias("step"), "*") for step, df in enumerate(forecasts)
    ]
    return reduce(DataFrame.unionByName, step_forecasts)
