"""Jobs that build the four dashboard pages individually or export them all for a reporting tool.

Jobs read scores from the score log, or from the ``score_members`` output if ``scored_csv`` is set.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import total
from holdfast.operators import dashboard
from holdfast.operators.audiences import with_eligibility
from holdfast.operators.validation import nullify_non_finite
from holdfast.plans import inputs
from holdfast.runtime import run_concurrently, materialize, resolve_output_dir
from holdfast.schemas import RFM_COLUMNS, STRING
from holdfast.sources import files
from holdfast.sources.csv_tables import read_scored_csv, store_report
from holdfast.sources.tables import get_table_path

_PAGE_INPUTS = {
    *RFM_COLUMNS,
    "has_credit_card",
    "visit_frequency",
    "member_tier",
    "churned",
    "segment",
    "churn_probability",
    "is_holdout",
}


def overview_kpis(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Return the overview KPIs as numeric values, for alerts and trend lines."""
    return dashboard.compute_kpis(inputs.scored(spark, data_dir, scored_csv))


def dash_overview(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Build page 1: six formatted KPIs covering members, churn, risk, spend and accuracy."""
    return dashboard.build_overview_page(inputs.scored(spark, data_dir, scored_csv))


def dash_segments(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Build page 2: each segment's profile and fee revenue at risk."""
    return dashboard.build_segments_page(inputs.scored(spark, data_dir, scored_csv))


def dash_churn_drivers(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Build page 3: churn rates by credit card, visit band and tier."""
    members = (
        read_scored_csv(spark, scored_csv)
        if scored_csv
        else inputs.members(spark, data_dir)
    )
    return dashboard.build_churn_drivers_page(members)


def dash_recommendations(
    spark: SparkSession, data_dir: str, scored_csv: str | None = None
) -> DataFrame:
    """Build page 4: retention campaigns with audience size and estimated revenue."""
    return dashboard.build_recommendations_page(
        inputs.load_candidates(spark, data_dir, scored_csv)
    )


def write_dashboard(scored: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four pages and the ``total_opportunity`` report, and return the written pages.

    The input is materialized once, so the pages stay consistent even if the source changes mid-run.
    """
    input_cols = [name for name in scored.columns if name in _PAGE_INPUTS]
    members = materialize(nullify_non_finite(scored.select(*input_cols)))
    pages = {
        "dash_overview": dashboard.build_overview_page(members),
        "dash_segments": dashboard.build_segments_page(members),
        "dash_churn_drivers": dashboard.build_churn_drivers_page(members),
        "dash_recommendations": dashboard.build_recommendations_page(
            with_eligibility(members)
        ),
    }
    write_tasks = [
        partial(store_report, page, folder, name) for name, page in pages.items()
    ]
    written_pages = dict(
        zip(pages, run_concurrently(scored.sparkSession, write_tasks), strict=True)
    )
    opportunity = total("est_revenue_impact").alias("campaign_opportunity")
    total_opportunity = written_pages["dash_recommendations"].agg(opportunity)
    store_report(total_opportunity, folder, "total_opportunity", log=True)
    return written_pages


def export_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scored_csv: str | None = None,
) -> DataFrame:
    """Write the four dashboard pages as CSV and return their contents, one row per cell.

    Scores come from the score log, or from the ``score_members`` output if ``scored_csv``
    is set.
    """
    if scored_csv:
        scored = read_scored_csv(spark, scored_csv)
    else:
        files.require_exists(
            spark, get_table_path(data_dir, "score_log"), made_by="score_members"
        )
        scored = inputs.scored(spark, data_dir)
    pages = write_dashboard(scored, resolve_output_dir(spark, output_dir))
    return reduce(
        DataFrame.unionByName, [_cells(name, page) for name, page in pages.items()]
    )


def _cells(name: str, page: DataFrame) -> DataFrame:
    cells = []
    for field in page.drop("row_no").schema:
        value, null_value = F.col(field.name), F.lit(None)
        text, number = (
            (value, null_value) if field.dataType == STRING else (null_value, value)
        )
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                text.cast("string").alias("text_value"),
                number.cast("double").alias("number_value"),
            )
        )
    return page.select(F.lit(name).alias("page"), "row_no", F.inline(F.array(cells)))
