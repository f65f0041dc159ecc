"""Recency, frequency and monetary (RFM) scores from 1 to 5, where 5 is best.

A quintile score depends only on how a value compares with four bin edges. The edges are computed
once, so scoring is a projection that needs no sort or shuffle. All functions expect the three
measures to be non-null and finite.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_indicator, total
from holdfast.operators.order_statistics import (
    SKETCH_ACCURACY,
    RankTarget,
    at_or_below,
    find_values_at_ranks,
)
from holdfast.operators.ranking import with_rank
from holdfast.schemas import RFM_COLUMNS

_QUINTILES = [Fraction(i, 5) for i in range(1, 5)]
# Ties in these measures are broken by member number, which gives equal-sized quintiles.
_TIE_BREAK_MEASURES = ("frequency_annual", "monetary_annual")


class QuintileEdge(NamedTuple):
    """A quintile's inclusive upper bound and, if it splits a tie, the last member included."""

    value: float
    last_member: int | None = None


QuintileEdges = dict[str, list[QuintileEdge]]


def compute_exact_edges(members: DataFrame) -> QuintileEdges:
    """Compute the four exact quintile edges of each measure."""
    unpivoted = members.unpivot("member_no", list(RFM_COLUMNS), "measure", "amount")
    targets = [at_or_below(quintile) for quintile in _QUINTILES]
    edge_rows = find_values_at_ranks(
        unpivoted, F.col("amount"), targets, ["measure"]
    ).collect()
    edge_rows.sort(key=lambda edge: edge.target)
    tied_edges = [
        edge
        for edge in edge_rows
        if edge.measure in _TIE_BREAK_MEASURES and edge.rank < edge.smaller + edge.equal
    ]
    tie_breakers = _find_tie_breakers(unpivoted, tied_edges) if tied_edges else {}
    return {
        measure: [
            QuintileEdge(edge.value, tie_breakers.get(edge))
            for edge in edge_rows
            if edge.measure == measure
        ]
        for measure in RFM_COLUMNS
    }


def _find_tie_breakers(unpivoted: DataFrame, edges: list[Row]) -> dict[Row, int]:
    """Map each edge that falls inside a tie to the member number at which the tie is split."""
    targets = []
    in_any_tie = F.lit(False)
    for edge in edges:
        in_tie = (F.col("measure") == edge.measure) & (F.col("amount") == edge.value)
        rank_in_tie = edge.rank - edge.smaller
        targets.append(
            RankTarget(rank_in_tie / edge.equal, F.when(in_tie, rank_in_tie))
        )
        in_any_tie |= in_tie
    tied = unpivoted.filter(in_any_tie)
    tie_breakers = find_values_at_ranks(
        tied, F.col("member_no"), targets, ["measure", "amount"]
    )
    return {edges[row.target]: row.value for row in tie_breakers.collect()}


def compute_approx_edges(
    members: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> QuintileEdges:
    """Approximate the quintile edges in one scan, without splitting ties.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = [float(quintile) for quintile in _QUINTILES]
    estimates = members.agg(
        *[
            F.percentile_approx(measure, quantiles, accuracy).alias(measure)
            for measure in RFM_COLUMNS
        ]
    ).first()
    return {
        measure: [QuintileEdge(value) for value in estimates[measure] or []]
        for measure in RFM_COLUMNS
    }


def drop_tie_breakers(edges: QuintileEdges) -> QuintileEdges:
    """Remove tie-breakers for scoring out-of-sample records, whose IDs must not break ties."""
    return {
        measure: [QuintileEdge(edge.value) for edge in bounds]
        for measure, bounds in edges.items()
    }


def _quintile_score(measure: str, edges: QuintileEdges) -> Column:
    value = F.col(measure)
    score = F.lit(1)
    for edge in edges[measure]:
        above_edge = value > edge.value
        if edge.last_member is not None:
            above_edge |= (value == edge.value) & (
                F.col("member_no") > edge.last_member
            )
        score += as_indicator(above_edge)
    return score


def with_rfm_scores(
    members: DataFrame, edges: QuintileEdges | None = None
) -> DataFrame:
    """Add ``r``, ``f``, ``m`` and their sum ``rfm_score``, using exact edges by default."""
    edges = edges or compute_exact_edges(members)
    scores = {
        "r": 6 - _quintile_score("recency_days", edges),
        "f": _quintile_score("frequency_annual", edges),
        "m": _quintile_score("monetary_annual", edges),
    }
    return members.withColumns(scores).withColumn(
        "rfm_score", F.col("r") + F.col("f") + F.col("m")
    )


def rank_measures(members: DataFrame) -> DataFrame:
    """Compute exact ascending ranks for frequency and spend, breaking ties by member number."""
    unpivoted = members.unpivot(
        "member_no", list(_TIE_BREAK_MEASURES), "measure", "amount"
    )
    ranked = with_rank(unpivoted, ["amount", "member_no"], by=["measure"])
    return ranked.withColumnRenamed("n", "members")


def compute_churn_by_cell(scored: DataFrame) -> DataFrame:
    """Aggregate member count, churn and spend for each non-empty cell of the 5 x 5 x 5 RFM grid."""
    return scored.groupBy("r", "f", "m").agg(
        F.count("*").alias("members"),
        F.avg("churned").alias("churn_rate"),
        F.avg("monetary_annual").alias("avg_monetary"),
        total("monetary_annual", where=F.col("churned") == 1).alias("churned_spend"),
    )
