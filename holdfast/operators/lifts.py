"""Retention lift and churn breakdowns across member segments."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.numeric import finite_or_null, total
from holdfast.operators.small_tables import create_local_df
from holdfast.schemas import DOUBLE, STRING, build_schema

_INTERVAL_SCHEMA = build_schema(
    comparison=STRING, lift=DOUBLE, lift_low=DOUBLE, lift_high=DOUBLE
)


def _comparison_aggregates(in_group: Column, in_baseline: Column) -> list[Column]:
    """Return aggregates for the size and retained count of a group and its baseline."""
    is_retained = F.col("churned") == 0
    return [
        F.count_if(in_group).alias("group_size"),
        F.count_if(in_group & is_retained).alias("group_kept"),
        F.count_if(in_baseline).alias("base_size"),
        F.count_if(in_baseline & is_retained).alias("base_kept"),
        F.count("*").alias("members"),
    ]


def _count_comparison_groups(members: DataFrame) -> DataFrame:
    """Return counts per comparison: card holders vs. non-holders, and high vs. low visit band."""
    has_card = F.col("has_credit_card")
    visit_band = F.col("visit_frequency")
    comparisons = {
        "card": (has_card == 1, has_card == 0),
        "visit": (visit_band == "high", visit_band == "low"),
    }
    count_structs = [
        F.struct(
            F.lit(name).alias("comparison"),
            *_comparison_aggregates(in_group, in_baseline),
        )
        for name, (in_group, in_baseline) in comparisons.items()
    ]
    labelled_df = members.filter(F.col("churned").isNotNull())
    return labelled_df.agg(F.array(count_structs).alias("rows")).select(
        F.inline("rows")
    )


def compute_retention_lifts(members: DataFrame) -> DataFrame:
    """Compute the relative retention lift for card holders and for frequent visitors."""

    def churn_rate(prefix: str, empty_band_default: float) -> Column:
        size = F.col(f"{prefix}_size")
        fallback = F.when(F.col("comparison") == "visit", empty_band_default)
        return F.coalesce(F.try_divide(size - F.col(f"{prefix}_kept"), size), fallback)

    churn_rates = _count_comparison_groups(members).select(
        "comparison",
        churn_rate("group", empty_band_default=0.0).alias("group_churn"),
        churn_rate("base", empty_band_default=1.0).alias("base_churn"),
    )
    lift = F.try_divide(1 - F.col("group_churn"), 1 - F.col("base_churn")) - 1
    return churn_rates.withColumn("lift", lift)


def compute_bootstrap_intervals(
    members: DataFrame, resamples: int = 20_000, seed: int = policy.SEED
) -> DataFrame:
    """Compute the card and visit lifts with 95% bootstrap confidence intervals.

    A lift depends only on the member counts per group and outcome. Resampling members with
    replacement is therefore a multinomial draw on those counts, so the data is scanned only once.
    """
    rows = [
        (counts.comparison, *_bootstrap_lift(counts, resamples, seed))
        for counts in _count_comparison_groups(members).collect()
    ]
    return create_local_df(members.sparkSession, rows, _INTERVAL_SCHEMA)


def _bootstrap_lift(counts: Row, resamples: int, seed: int) -> list[float | None]:
    if not counts.group_size or not counts.base_kept:
        return [None, None, None]
    observed = np.array(
        [
            counts.members - counts.group_size - counts.base_size,
            counts.group_kept,
            counts.group_size - counts.group_kept,
            counts.base_size - counts.base_kept,
            counts.base_kept,
        ]
    )
    draws = np.random.default_rng(seed).multinomial(
        counts.members, observed / observed.sum(), resamples
    )
    # Prepend the observed counts so one expression computes the point estimate and the resamples.
    _, group_retained, group_churned, base_churned, base_retained = np.vstack(
        [observed, draws]
    ).T
    with np.errstate(divide="ignore", invalid="ignore"):
        lifts = (
            group_retained
            / (group_retained + group_churned)
            / (base_retained / (base_retained + base_churned))
            - 1
        )
    resampled_lifts = lifts[1:][np.isfinite(lifts[1:])]
    return [float(lifts[0]), *np.percentile(resampled_lifts, [2.5, 97.5]).tolist()]


def compute_stratified_card_lift(members: DataFrame) -> DataFrame:
    """Compute the card lift stratified by visit band and tier, along with the pooled lift."""
    has_card = F.col("has_credit_card")
    strata = (
        members.dropna(
            subset=["has_credit_card", "visit_frequency", "member_tier", "churned"]
        )
        .groupBy("visit_frequency", "member_tier")
        .agg(*_comparison_aggregates(has_card == 1, has_card == 0))
        .filter((F.col("group_size") > 0) & (F.col("base_size") > 0))
    )

    def standardized_retention(prefix: str) -> Column:
        retention = F.col(f"{prefix}_kept") / F.col(f"{prefix}_size")
        return F.sum(retention * F.col("members")) / F.sum("members")

    def pooled_retention(prefix: str) -> Column:
        return F.sum(f"{prefix}_kept") / F.sum(f"{prefix}_size")

    return strata.agg(
        F.count("*").alias("strata"),
        total("members").alias("members"),
        standardized_retention("group").alias("holder_retention"),
        standardized_retention("base").alias("other_retention"),
        (
            F.try_divide(
                standardized_retention("group"), standardized_retention("base")
            )
            - 1
        ).alias("adjusted_lift"),
        (F.try_divide(pooled_retention("group"), pooled_retention("base")) - 1).alias(
            "raw_lift"
        ),
    )


def build_churn_cube(members: DataFrame) -> DataFrame:
    """Build a cube of churn and spend by card, visit band and tier, including all subtotals.

    The ``by_*`` flags distinguish subtotal rows from null dimension values. Members are
    pre-aggregated to the finest grain so their rows are not replicated for the eight grouping sets.
    """
    dimensions = {
        "by_card": "has_credit_card",
        "by_visit": "visit_frequency",
        "by_tier": "member_tier",
    }
    spend = finite_or_null("monetary_annual")
    preaggregated_df = members.groupBy(*dimensions.values()).agg(
        F.count("*").alias("members"),
        F.count("churned").alias("labelled"),
        F.sum("churned").alias("lost"),
        F.count(spend).alias("spenders"),
        F.sum(spend).alias("spend"),
    )
    metrics = {
        "members": F.sum("members"),
        "labelled": F.sum("labelled"),
        "churn_rate": F.try_divide(F.sum("lost"), F.sum("labelled")),
        "avg_monetary": F.try_divide(F.sum("spend"), F.sum("spenders")),
    }
    return (
        preaggregated_df.cube(*dimensions.values())
        .agg(
            *[
                (1 - F.grouping(column)).alias(name)
                for name, column in dimensions.items()
            ],
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(*dimensions, *dimensions.values(), *metrics)
    )
