"""Spend distribution across members, years, cohorts and stores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import month_index, month_start, store_time_literal
from holdfast.functions.members import spend_tier
from holdfast.functions.numeric import ceil_div, total
from holdfast.operators.order_statistics import (
    SKETCH_ACCURACY,
    RankTarget,
    compute_cut_points,
)
from holdfast.operators.receipts import (
    aggregate_activity,
    get_distinct_member_receipts,
    aggregate_monthly_activity,
)
from holdfast.operators.small_tables import join_group_stats
from holdfast.operators.tiers import compute_tier_cutoffs
from holdfast.runtime import materialize

INACTIVE = "Inactive"
# Sketches of 2 ** 13 registers take about 4 kB and have a standard error near 1%.
_HLL_PRECISION = 13


def compute_spend_concentration(
    purchases: DataFrame, top_percents: Sequence[int] = (1, 5, 15, 50, 100)
) -> DataFrame:
    """Compute the spend and spend share of the top N% of buyers in each year.

    Each top group has all buyers above its cutoff, plus enough buyers tied at the cutoff to reach
    the target size. This needs one exact cut point per percentage and no sort.
    """
    year = F.year("purchase_date").alias("spend_year")
    member_spend = materialize(
        aggregate_activity(
            get_distinct_member_receipts(purchases), "member_no", year
        ).select("spend_year", "spend_cents")
    )
    spend, n = F.col("spend_cents"), F.col("n")
    targets = {
        f"cut_{pct}": RankTarget(1 - pct / 100, n - ceil_div(n * pct, 100) + 1)
        for pct in top_percents
    }
    cutoffs = compute_cut_points(member_spend, spend, targets, ["spend_year"])

    top_aggregates = []
    for pct in top_percents:
        cutoff = F.col(f"cut_{pct}")
        member_count = ceil_div(F.max(n) * pct, 100)
        included_ties = member_count - F.count_if(spend > cutoff)
        top_aggregates.append(
            F.struct(
                F.lit(pct).alias("top_pct"),
                member_count.alias("members"),
                (
                    total(spend, where=spend > cutoff) + included_ties * F.max(cutoff)
                ).alias("spend_cents"),
                F.max(cutoff).alias("min_spend_cents"),
            )
        )
    return (
        join_group_stats(member_spend, cutoffs, ["spend_year"])
        .groupBy("spend_year")
        .agg(F.array(top_aggregates).alias("tops"), F.sum(spend).alias("year_cents"))
        .select("spend_year", F.inline("tops"), "year_cents")
        .withColumn("spend_share", F.try_divide("spend_cents", "year_cents"))
        .drop("year_cents")
    )


def compute_tier_migration(
    accounts: DataFrame, purchases: DataFrame, from_year: int
) -> DataFrame:
    """Aggregate account counts and spend by tier transition from ``from_year`` to the next year."""
    years = {"from": from_year, "to": from_year + 1}
    bought_at = F.col("bought_at")
    in_date_range = (bought_at >= store_time_literal(date(from_year, 1, 1))) & (
        bought_at < store_time_literal(date(from_year + 2, 1, 1))
    )
    yearly_totals = [
        F.sum(F.when(F.year("purchase_date") == year, F.col("spend_cents"))).alias(
            period
        )
        for period, year in years.items()
    ]
    buyers = (
        get_distinct_member_receipts(purchases.filter(in_date_range))
        .groupBy("member_no")
        .agg(*yearly_totals)
    )
    member_spend = materialize(
        accounts.join(buyers, "member_no", "left").select(*years)
    )

    unpivoted = member_spend.unpivot([], list(years), "side", "cents")
    tiers = dict.fromkeys(years, F.lit(INACTIVE))
    for period, silver_above, gold_above in compute_tier_cutoffs(
        unpivoted, F.col("cents"), ["side"]
    ).collect():
        earned_tier = spend_tier(F.col(period), F.lit(silver_above), F.lit(gold_above))
        tiers[period] = F.coalesce(earned_tier, F.lit(INACTIVE))
    return member_spend.groupBy(
        *[tier.alias(f"{period}_tier") for period, tier in tiers.items()]
    ).agg(
        F.count("*").alias("members"),
        *[total(period).alias(f"{period}_cents") for period in years],
    )


def compute_cohort_activity(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute active members and spend by cohort month and months since joining."""
    cohort_members = accounts.filter(F.col("join_date").isNotNull()).select(
        "member_no", "join_date", month_start("join_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since_join = month_index("purchase_date") - month_index("join_date")
    monthly_activity = (
        aggregate_activity(
            get_distinct_member_receipts(purchases), "member_no", "purchase_date"
        )
        .join(cohort_members, "member_no")
        .filter(F.col("purchase_date") >= F.col("join_date"))
        .groupBy("cohort_month", months_since_join.alias("months_since_join"))
        .agg(
            F.count_distinct("member_no").alias("active_members"),
            F.sum("spend_cents").alias("spend_cents"),
        )
    )
    return monthly_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_join",
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("active_share"),
        "spend_cents",
    )


def estimate_monthly_percentiles(
    purchases: DataFrame, percents: Sequence[int] = (20, 40, 50, 60, 80, 85)
) -> DataFrame:
    """Estimate percentiles of monthly member spend, using one quantile sketch per month."""
    quantiles = [pct / 100 for pct in percents]
    monthly_stats = (
        aggregate_monthly_activity(get_distinct_member_receipts(purchases))
        .groupBy(F.col("activity_month").alias("spend_month"))
        .agg(
            F.lit(list(percents)).alias("pct"),
            F.count("*").alias("members"),
            F.percentile_approx("spend_cents", quantiles, SKETCH_ACCURACY).alias(
                "cut_cents"
            ),
        )
    )
    cutoffs = monthly_stats.select(
        "spend_month", "members", F.inline(F.arrays_zip("pct", "cut_cents"))
    )
    return cutoffs.select("spend_month", "pct", "members", "cut_cents")


def estimate_distinct_shoppers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct members per store for each month and its trailing 12-month window.

    Only HyperLogLog sketches are shuffled. They ignore duplicates, and the 12-month estimate is
    the union of the monthly sketches, so receipts are scanned once.
    """
    not_null = [
        F.col(name).isNotNull() for name in ("member_no", "store_no", "bought_at")
    ]
    monthly_sketches = (
        purchases.filter(not_null[0] & not_null[1] & not_null[2])
        .groupBy("store_no", month_start("bought_at").alias("activity_month"))
        .agg(F.hll_sketch_agg("member_no", _HLL_PRECISION).alias("shoppers"))
    )
    store_window = Window.partitionBy("store_no").orderBy(month_index("activity_month"))
    rolling_sketch = F.hll_union_agg("shoppers").over(
        store_window.rangeBetween(-11, Window.currentRow)
    )
    return monthly_sketches.select(
        "store_no",
        "activity_month",
        F.hll_sketch_estimate("shoppers").alias("active_month"),
        F.hll_sketch_estimate(rolling_sketch).alias("active_year"),
    )
