"""End-to-end tests for the scoring job and the staged pipeline from receipts to dashboard files."""

import math
from functools import partial

import pytest

from holdfast import policy
from holdfast.errors import HoldfastError, MissingInputError
from holdfast.models.churn import Boosting
from holdfast.models.clustering import RestartConfig
from holdfast.plans import modelling, retention_run, scoring
from holdfast.plans.members_sql import BUILD_MEMBERS
from holdfast.plans.modelling_sql import FEATURE_MATRIX
from holdfast.schemas import MEMBERS_SCHEMA, SCORED_MEMBERS_SCHEMA, STRING, build_schema
from holdfast.sources.csv_tables import read_csv, read_scored_csv
from tests import made_up
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    compute_pairwise_auc,
    read_report,
)

# For pipeline integration tests, where model quality does not matter.
FAST_TRAINING_OPTIONS = {
    "boosting": Boosting(trees=3, depth=3),
    "restarts": RestartConfig(count=1),
}


def test_scoring_writes_all_reporting_inputs(spark, messy_dir, tmp_path):
    scored_df = scoring.score_members(
        spark, messy_dir, str(tmp_path), **FAST_TRAINING_OPTIONS
    )
    features = run_duckdb_query(FEATURE_MATRIX, messy_dir)
    assert scored_df.schema.simpleString() == SCORED_MEMBERS_SCHEMA.simpleString()
    assert_rows_equal(scored_df.select(*features.columns), features.fetchall())
    assert_rows_equal(
        read_scored_csv(spark, str(tmp_path / "members_scored")), scored_df.collect()
    )

    model_dir = str(tmp_path / "model")
    scored_dir = str(tmp_path / "members_scored")
    rescored_df = modelling.score_with_saved_model(
        spark, messy_dir, model_dir, scored_dir
    )
    assert_rows_equal(rescored_df, scored_df.select(*rescored_df.columns).collect())

    scored_pdf = scored_df.toPandas()
    excluded_schema = build_schema(MEMBERS_SCHEMA, reason=STRING)
    excluded_rows = read_csv(
        spark, str(tmp_path / "set_aside"), excluded_schema
    ).collect()
    assert len(excluded_rows) + len(scored_pdf) == len(
        made_up.generate_messy_tables()["members_raw"]
    )
    assert all(
        ("churned" in row.reason) == (row.churned is None) for row in excluded_rows
    )

    report = (
        read_report(tmp_path, "model_report").set_index(["section", "metric"]).value
    )
    high_value_at_risk = scored_pdf.churn_predicted[
        scored_pdf.member_tier.isin(["Gold", "Silver"])
    ].sum()
    assert report["model", "roc_auc"] == pytest.approx(
        compute_pairwise_auc(scored_pdf[scored_pdf.is_holdout == 1])
    )
    assert report["revenue"].tolist() == [high_value_at_risk, high_value_at_risk * 65]
    summary = read_report(tmp_path, "segment_summary").set_index("segment")["count"]
    assert list(summary.items()) == sorted(scored_pdf.segment.value_counts().items())
    assert read_report(tmp_path, "retention_lifts").comparison.tolist() == [
        "card",
        "visit",
    ]


@pytest.mark.slow
def test_end_to_end_pipeline_with_full_size_models(spark, sample_dir, tmp_path):
    result = retention_run.full_retention_run(spark, sample_dir, str(tmp_path))
    expected_sql = f"""SELECT member_no, member_tier, churned, (has_credit_card + churned NOTNULL)::INT
                FROM ({BUILD_MEMBERS})"""
    assert_rows_equal(
        result.select(result.columns[:4]),
        run_duckdb_query(expected_sql, sample_dir).fetchall(),
    )

    result_pdf = result.toPandas()
    scored_pdf = result_pdf[result_pdf.is_scored == 1]
    holdout_pdf = result_pdf[result_pdf.is_holdout == 1]
    assert result_pdf[result_pdf.is_scored == 0].iloc[:, 4:].isna().all(axis=None)
    mean_rfm_scores = scored_pdf.groupby("segment").rfm_score.mean()
    assert mean_rfm_scores[list(policy.SEGMENT_NAMES)].is_monotonic_increasing
    assert len(holdout_pdf) == math.ceil(len(scored_pdf) / 5)
    assert compute_pairwise_auc(holdout_pdf) >= 0.63

    overview = read_report(tmp_path, "dash_overview").set_index("metric").value
    assert overview["Total Members"] == f"{len(scored_pdf):,}"
    accuracy = (holdout_pdf.churn_predicted == holdout_pdf.churned).mean()
    assert overview["Model Accuracy"] == f"{accuracy:.0%}"
    segment_sizes = (
        read_report(tmp_path, "dash_segments").set_index("segment").member_count
    )
    assert segment_sizes.to_dict() == scored_pdf.segment.value_counts().to_dict()


class TestResuming:
    @pytest.fixture
    def run(self, spark, messy_dir, tmp_path):
        return partial(
            retention_run.full_retention_run,
            spark,
            messy_dir,
            str(tmp_path),
            **FAST_TRAINING_OPTIONS,
        )

    @staticmethod
    def rewritten(output_dir, run_pipeline):
        """Run the pipeline and return the names of the main outputs that received new CSV files."""
        existing_files = set(output_dir.rglob("*.csv"))
        run_pipeline()
        written = {
            path.parent.name for path in set(output_dir.rglob("*.csv")) - existing_files
        }
        return [
            name
            for name in ("members", "members_scored", "dash_overview")
            if name in written
        ]

    def test_skips_completed_stages_and_reruns_stale_stages(self, run, tmp_path):
        def raise_interrupt(*_args, **_kwargs):
            raise KeyboardInterrupt

        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(scoring, "with_prediction", raise_interrupt)
            run()
        assert self.rewritten(tmp_path, run) == ["members_scored", "dash_overview"]
        assert self.rewritten(tmp_path, run) == []
        assert self.rewritten(tmp_path, partial(run, stage="score_members")) == [
            "members_scored"
        ]
        assert self.rewritten(tmp_path, run) == ["dash_overview"]
        run_with_new_params = partial(run, boosting=Boosting(trees=2, depth=2))
        assert self.rewritten(tmp_path, run_with_new_params) == [
            "members_scored",
            "dash_overview",
        ]

    def test_changed_input_reruns_all_stages(self, spark, tmp_path):
        tables = made_up.generate_messy_tables()
        data_dir = made_up.write_tables(tmp_path, **tables)
        run = partial(
            retention_run.full_retention_run,
            spark,
            data_dir,
            data_dir,
            **FAST_TRAINING_OPTIONS,
        )
        run(stage="build_members")
        made_up.write_tables(tmp_path, renewal_bills=tables["renewal_bills"][1:])
        assert self.rewritten(tmp_path, run) == [
            "members",
            "members_scored",
            "dash_overview",
        ]

    def test_missing_input_error_names_upstream_stage(self, run):
        with pytest.raises(MissingInputError, match="run build_members first"):
            run(stage="score_members")
        assert {row.is_scored for row in run(stage="build_members").collect()} == {0}
        with pytest.raises(MissingInputError, match="run score_members first"):
            run(stage="export_dashboard")
        with pytest.raises(HoldfastError, match="Unknown stage"):
            run(stage="publish")
