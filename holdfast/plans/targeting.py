"""Jobs that build campaign audiences from the scores produced by this pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.members import is_at_risk, is_at_risk_high_value
from holdfast.functions.numeric import as_indicator
from holdfast.models.churn import FULL_BOOSTING, Boosting
from holdfast.models.clustering import TEN_STARTS, RestartConfig
from holdfast.operators import audiences, dashboard, revenue
from holdfast.operators.small_tables import join_group_stats
from holdfast.plans import inputs
from holdfast.plans.campaigns import write_audiences
from holdfast.plans.scoring import SCORED_FOLDER, score_members
from holdfast.runtime import run_concurrently, resolve_output_dir
from holdfast.sources import files
from holdfast.sources.csv_tables import store_report, write_csv

_COPIED = (
    "member_no",
    "member_id",
    "churned",
    "rfm_score",
    "segment",
    "is_holdout",
    "churn_probability",
    "churn_predicted",
)


def target_campaigns(
    spark: SparkSession, data_dir: str, scored_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Build campaign audiences and revenue estimates from the output of ``score_members``.

    Writes the contact lists ``at_risk_high_value`` and ``audiences``, and the reports
    ``dash_recommendations`` and ``revenue_recovery``. Returns each member with a flag per list.
    """
    candidates = inputs.load_candidates(spark, data_dir, scored_csv)
    folder = resolve_output_dir(spark, output_dir)
    opportunities = revenue.estimate_revenue_opportunities(candidates)
    reports = {
        "dash_recommendations": dashboard.build_recommendations_page(candidates),
        "revenue_recovery": opportunities,
    }
    high_value = audiences.filter_at_risk_high_value(candidates)
    write_tasks = [
        partial(write_csv, high_value, files.join(folder, "at_risk_high_value")),
        partial(write_audiences, candidates, folder),
        *[
            partial(store_report, df, folder, name, log=True)
            for name, df in reports.items()
        ],
    ]
    run_concurrently(spark, write_tasks)

    flags = {"at_risk_high_value": is_at_risk_high_value()}
    flags |= {
        f"in_{campaign.key}": is_at_risk() & F.col(f"in_{campaign.key}")
        for campaign in policy.CAMPAIGNS
    }
    flagged = candidates.select(
        *[name for name in _COPIED if name in candidates.columns],
        *[
            as_indicator(condition.eqNullSafe(True)).alias(name)
            for name, condition in flags.items()
        ],
    )
    return join_group_stats(flagged, opportunities.drop("at_risk_high_value"))


def score_to_campaigns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members_csv: str | None = None,
    boosting: Boosting = FULL_BOOSTING,
    restarts: RestartConfig = TEN_STARTS,
) -> DataFrame:
    """Train the churn model and score members, then write the audience for each campaign.

    Runs ``score_members`` followed by ``target_campaigns`` with the same output directory.
    """
    folder = resolve_output_dir(spark, output_dir)
    score_members(spark, data_dir, folder, members_csv, boosting, restarts)
    return target_campaigns(spark, data_dir, files.join(folder, SCORED_FOLDER), folder)
