"""Tests for score calibration, spend forecasting, model promotion and score-based targeting."""

import json
import logging
import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import MissingInputError
from holdfast.models import spend_forecast
from holdfast.models.churn import Boosting, ChurnModel
from holdfast.models.clustering import RestartConfig
from holdfast.models.registry import ModelRegistry
from holdfast.plans import (
    campaigns,
    dashboard,
    inputs,
    modelling,
    segmentation,
    targeting,
)
from holdfast.plans.members_sql import BUILD_MEMBERS
from holdfast.sources.csv_tables import write_csv
from holdfast.sources.tables import read_table
from tests import made_up
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    run_duckdb_query,
    compute_pairwise_auc,
    read_report,
    settings,
)

SMALL_BOOSTING_CONFIG = Boosting(trees=3, depth=3)


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def compute_isotonic_values(df):
    """Return the distinct probabilities and their isotonic fit, using the min-max formula."""
    counts = df.groupby("churn_probability").churned.agg(["sum", "count"])
    cum_churned, cum_count = (
        np.append(0, counts[name].cumsum()) for name in ("sum", "count")
    )
    interval_means = [
        (cum_churned[i:] - cum_churned[:i, None])
        / (cum_count[i:] - cum_count[:i, None])
        for i in range(1, len(cum_churned))
    ]
    return counts.index, [means.min(axis=1).max() for means in interval_means]


def test_calibration_matches_out_of_fold_isotonic_fit(spark, messy_dir, tmp_path):
    with settings(spark, CLUSTER_LIKE_CONF):
        result = modelling.calibrated_scores(spark, messy_dir, str(tmp_path)).toPandas()
    assert (
        len(result)
        == inputs.scored(spark, messy_dir).dropna(subset="churn_probability").count()
    )
    assert (result.fold == result.member_no % 5).all()
    for fold, fold_rows in result.groupby("fold"):
        training_rows = result[(result.fold != fold) & result.churned.notna()]
        expected = np.interp(
            fold_rows.churn_probability, *compute_isotonic_values(training_rows)
        )
        assert fold_rows.calibrated_probability.tolist() == pytest.approx(
            expected, abs=1e-12
        )
    report = read_report(tmp_path, "calibration_effect").iloc[0]
    assert report.expected_fee_loss_after == pytest.approx(
        65 * result.calibrated_probability.sum()
    )
    assert len(read_csv_folder(tmp_path / "calibrated_scores")) == len(result)


def test_calibration_excludes_labels_from_same_fold(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        members_raw=[made_up.member(1, churned=1), made_up.member(2, churned=None)],
        score_log=[(no, no, date(2024, 1, 1), "v1", no / 4, None) for no in (1, 2)],
    )
    expected = [(1, 1, 1, 0.25, None, None), (2, 2, None, 0.5, 1.0, 65.0)]
    assert_rows_equal(modelling.calibrated_scores(spark, data_dir), expected)


def test_forecast_outperforms_prior_year_baseline(spark, sample_dir, tmp_path):
    result = modelling.member_value_forecast(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    members = run_duckdb_query(BUILD_MEMBERS, sample_dir).df()
    assert (
        len(result)
        == len(members)
        == len(result.merge(members, on=["member_no", "monetary_annual"]))
    )
    assert (
        result.is_holdout.sum() == math.ceil(len(result) / 5)
        and (result.expected_spend >= 0).all()
    )
    eval_rows = result[(result.is_holdout == 1) & (result.monetary_annual <= 10_000)]
    predictions = eval_rows[["expected_spend", "monetary_annual"]]
    mae = predictions.sub(eval_rows.next_spend, axis=0).abs().mean()
    assert eval_rows.expected_spend.rank().corr(eval_rows.next_spend.rank()) >= 0.73
    assert mae.expected_spend <= 0.95 * mae.monetary_annual
    assert eval_rows.expected_spend.sum() == pytest.approx(
        eval_rows.next_spend.sum(), rel=0.25
    )
    assert (
        read_report(tmp_path, "forecast_errors").members[0] == result.is_holdout.sum()
    )


def test_forecast_features_do_not_leak_future_data(spark, tmp_path):
    purchased_at = datetime(2024, 12, 31)
    due_date = date(2024, 12, 20)
    cutoff = date(2025, 1, 1)
    purchases = [
        (1, purchased_at),
        (2, purchased_at),
        (2, datetime(2025, 1, 1)),
        (2, datetime(2026, 1, 1)),
    ]
    tables = {
        "member_accounts": [(no, date(2020, 1, 1), None, 1) for no in (1, 2)],
        "purchases": [(i, no, 1, ts, 500, ts) for i, (no, ts) in enumerate(purchases)],
        "renewal_bills": [
            (1, 1, due_date, None),
            (2, 2, due_date, cutoff),
            (3, 2, cutoff, cutoff),
        ],
    }
    data_dir = made_up.write_tables(tmp_path, **tables)
    sources = [read_table(spark, data_dir, name) for name in tables]
    first, second = sorted(
        spend_forecast.build_spend_history(*sources, cutoff).collect()
    )
    assert (first.next_spend, second.next_spend) == (0, 5) and first[2:] == second[2:]


def test_challenger_is_promoted_only_if_holdout_auc_improves(
    spark, sample_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    stump = Boosting(trees=1, depth=1)
    for run, boosting in enumerate([stump, modelling.LIGHT_BOOSTING, stump]):
        incumbent_version = registry.version_in_use() or 1
        scored_df = modelling.retrain_and_promote(
            spark, sample_dir, str(tmp_path), boosting=boosting
        )
        result = scored_df.toPandas()
        holdout = result[result.is_holdout == 1]
        roles = ("incumbent", "challenger")
        aucs = {
            role: compute_pairwise_auc(holdout, f"{role}_probability") for role in roles
        }
        should_promote = aucs["challenger"] > aucs["incumbent"]
        decision = json.loads(
            (tmp_path / "models" / "decisions" / f"{run + 2}.json").read_text()
        )
        assert decision["holdout_auc"] == pytest.approx(aucs) and set(
            result.promoted
        ) == {should_promote}
        assert registry.version_in_use() == (
            run + 2 if should_promote else incumbent_version
        )
        active_scores = (
            result.challenger_probability
            if should_promote
            else result.incumbent_probability
        )
        assert (result.churn_probability == active_scores).all()
    assert registry.version_in_use() == 3 and aucs["incumbent"] >= 0.63
    assert read_csv_folder(tmp_path / "current_scores").model_version.tolist() == [
        3
    ] * len(result)

    # A partially written decision file is ignored, and superseded versions can still be loaded.
    (tmp_path / "models" / "decisions" / "5.json").write_text('{"version_in_use": 4')
    assert registry.version_in_use() == 3
    assert ChurnModel.load(spark, registry.folder_of(1)).settings["trees"] == 1


def test_builds_campaign_lists_from_member_csv_without_source_tables(
    spark, messy_dir, tmp_path, caplog
):
    members_csv = str(tmp_path / "members")
    output_dir = tmp_path / "out"
    missing_dir = str(tmp_path / "none")
    write_csv(inputs.members(spark, messy_dir), members_csv)
    with caplog.at_level(logging.INFO, "holdfast"):
        options = (
            str(output_dir),
            members_csv,
            SMALL_BOOSTING_CONFIG,
            RestartConfig(1),
        )
        result = targeting.score_to_campaigns(spark, missing_dir, *options).toPandas()
    assert all(str(path) in caplog.text for path in output_dir.iterdir())

    rows = result.merge(inputs.members(spark, messy_dir).toPandas())
    is_high_value = rows.member_tier.isin(["Gold", "Silver"])
    spend = rows.monetary_annual
    conditions = {
        "at_risk_high_value": is_high_value,
        "in_card": is_high_value & (rows.has_credit_card == 0),
        "in_engagement": rows.visit_frequency == "low",
        "in_vip": spend >= spend.quantile(0.85),
    }
    for name, condition in conditions.items():
        assert (rows[name] == (condition & (rows.churn_predicted == 1))).all() and rows[
            name
        ].any()
        exported = read_csv_folder(output_dir / name.replace("in_", "audiences/"))
        assert sorted(exported.member_no) == sorted(rows.member_no[rows[name] == 1])
    rates = {"in_card": 0.3, "in_engagement": 0.2, "in_vip": 0.4}
    impact = sum(round(rows[name].sum() * rate * 65) for name, rate in rates.items())
    at_risk_count = int(rows.at_risk_high_value.sum())
    expected_metrics = (at_risk_count, 65.0 * at_risk_count, float(impact))
    assert {*zip(rows.revenue_opportunity, rows.campaign_opportunity)} == {
        expected_metrics[1:]
    }

    csv_kwargs = {"scored_csv": str(output_dir / "members_scored")}
    assert_rows_equal(
        campaigns.revenue_recovery(spark, missing_dir, **csv_kwargs), [expected_metrics]
    )
    offers = campaigns.campaign_audiences(spark, missing_dir, **csv_kwargs)
    assert offers.count() == rows[[*rates]].sum().sum()
    assert (
        dashboard.dash_segments(spark, missing_dir, **csv_kwargs).count()
        == rows.segment.nunique()
    )
    assert not dashboard.dash_churn_drivers(spark, missing_dir, **csv_kwargs).isEmpty()
    from_csv = segmentation.rfm_score(spark, missing_dir, members_csv)
    assert_rows_equal(from_csv, segmentation.rfm_score(spark, messy_dir).collect())


def test_targeting_without_scores_reports_required_upstream_job(spark, tmp_path):
    with pytest.raises(MissingInputError, match="run score_members first"):
        targeting.target_campaigns(spark, str(tmp_path), str(tmp_path / "absent"))


def test_campaign_plan_respects_budget_and_date(spark, messy_dir, tmp_path):
    plan = campaigns.campaign_budget_plan(
        spark, messy_dir, str(tmp_path), 650, date(2024, 2, 1)
    )
    expected = [("engagement", rank, 200 * rank) for rank in (1, 2, 3)]
    assert_rows_equal(plan.select("campaign", "place", "spent_cents"), expected)
    assert read_report(tmp_path, "budget_left").iloc[0].tolist() == [650, 50]
    assert read_report(tmp_path, "plan_by_campaign").contacts.tolist() == [3]
