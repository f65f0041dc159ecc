"""Tests for fitted models, evaluated on holdout data and against reference computations."""

import json
import math
import random
from dataclasses import asdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from holdfast.errors import MissingInputError, SchemaError, UnusableDataError
from holdfast.models import explain
from holdfast.models.churn import Boosting, ChurnModel, TrainingSet
from holdfast.operators.features import FEATURES
from holdfast.operators.small_tables import create_local_df
from holdfast.operators.validation import filter_complete_members
from holdfast.plans import campaigns, inputs, modelling
from holdfast.plans.inputs_sql import rfm_scores_sql
from holdfast.plans.members_sql import BUILD_MEMBERS
from holdfast.plans.modelling_sql import FEATURE_MATRIX
from holdfast.schemas import MEMBERS_SCHEMA
from tests import made_up
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    compute_pairwise_auc,
    read_report,
)

# For pipeline tests where model quality does not matter.
SMALL_BOOSTING_CONFIG = Boosting(trees=3, depth=3)


def validate_and_get_holdout(scored, data_dir):
    """Assert the invariants shared by all scored tables and return the holdout rows."""
    assert sorted(scored.member_no) == sorted(
        run_duckdb_query(FEATURE_MATRIX, data_dir).df().member_no
    )
    assert scored.churn_probability.between(0, 1).all()
    assert (scored.churn_predicted == (scored.churn_probability > 0.5)).all()
    assert scored.is_holdout.sum() == math.ceil(len(scored) / 5)
    return scored[scored.is_holdout == 1]


@pytest.mark.slow
def test_full_model_meets_holdout_auc_and_calibration_targets(spark, sample_dir):
    holdout = validate_and_get_holdout(
        modelling.churn_model(spark, sample_dir).toPandas(), sample_dir
    )
    assert compute_pairwise_auc(holdout) >= 0.73
    assert abs(holdout.churn_probability.mean() - holdout.churned.mean()) < 0.08


def test_threshold_and_report_are_computed_on_holdout(spark, messy_dir, tmp_path):
    result = modelling.churn_model(
        spark, messy_dir, str(tmp_path), SMALL_BOOSTING_CONFIG
    ).toPandas()
    holdout = validate_and_get_holdout(result, messy_dir)
    accuracies = {
        pct / 100: ((holdout.churn_probability >= pct / 100) == holdout.churned).mean()
        for pct in range(30, 70)
    }
    best_threshold = max(accuracies, key=accuracies.get)
    assert set(result.best_threshold) == {best_threshold}
    assert (
        holdout.tuned_predicted == (holdout.churn_probability >= best_threshold)
    ).all()
    assert result.tuned_predicted.count() == len(holdout)

    report = (
        read_report(tmp_path, "model_report").set_index(["section", "metric"]).value
    )
    assert report["model"].to_dict() == pytest.approx(
        {
            "threshold": best_threshold,
            "accuracy": accuracies[best_threshold],
            "untuned_accuracy": (holdout.churn_predicted == holdout.churned).mean(),
            "roc_auc": compute_pairwise_auc(holdout),
        }
    )
    assert report["macro_avg", "support"] == len(holdout)
    assert ChurnModel.is_saved(spark, str(tmp_path / "model"))


def test_model_is_independent_of_holdout_labels_and_partitioning(spark, sample_dir):
    training = TrainingSet.of(inputs.members(spark, sample_dir))
    flipped = training.rows.withColumn(
        "churned", F.abs(F.col("churned") - F.col("is_holdout"))
    )
    trees = [
        dataset.fit(SMALL_BOOSTING_CONFIG)
        .classifier.stages[-1]
        .toDebugString.partition("\n")[2]
        for dataset in (training, TrainingSet(training.encoder, flipped.repartition(7)))
    ]
    assert trees[0] == trees[1]


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        made_up.member(no, recency_days=rng.randrange(300), churned=rng.randrange(2))
        for no in range(9_000)
    ]
    members = create_local_df(spark, rows, MEMBERS_SCHEMA)
    scores = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scored = ChurnModel.fit(members, SMALL_BOOSTING_CONFIG).score_records(members)
        scores.append(dict(scored.select("member_no", "churn_probability").collect()))
    assert scores[0] == scores[1]


@pytest.mark.parametrize("bands", [10_001, 100_001])
def test_encodes_high_cardinality_visit_bands(spark, tmp_path, bands):
    rows = [
        made_up.member(member_no, visit_frequency=f"{member_no:06d}")
        for member_no in range(bands)
    ]
    encoded = modelling.feature_matrix(
        spark, made_up.write_tables(tmp_path, members_raw=rows)
    )
    assert encoded.where("visit_freq_enc = member_no").count() == bands


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(UnusableDataError, match="no complete members"):
        modelling.churn_model(spark, empty_dir)


def test_random_forest_meets_auc_and_per_class_recall_targets(spark, sample_dir):
    result = modelling.forest_churn_model(spark, sample_dir).toPandas()
    holdout = validate_and_get_holdout(result, sample_dir)
    assert compute_pairwise_auc(holdout) >= 0.73
    assert (holdout.churn_predicted == holdout.churned).groupby(
        holdout.churned
    ).mean().min() >= 0.5


def test_saved_model_scores_match_fitted_model(spark, sample_dir):
    result = modelling.saved_model_scoring(spark, sample_dir).toPandas()
    assert (result.fitted_probability == result.churn_probability).all()
    assert result.churned.isna().any()
    assert compute_pairwise_auc(result) >= 0.78


@pytest.fixture(scope="module")
def model(spark, messy_dir):
    return ChurnModel.fit(
        filter_complete_members(inputs.members(spark, messy_dir)), SMALL_BOOSTING_CONFIG
    )


class TestSavedModel:
    def test_save_overwrites_existing_model(self, spark, model, tmp_path):
        members = create_local_df(
            spark, [made_up.member(n, churned=n % 2) for n in range(9)], MEMBERS_SCHEMA
        )
        ChurnModel.fit(members, SMALL_BOOSTING_CONFIG).save(spark, str(tmp_path))
        model.save(spark, str(tmp_path))
        loaded = ChurnModel.load(spark, str(tmp_path))
        assert (loaded.encoder.edges, loaded.settings) == (
            model.encoder.edges,
            asdict(SMALL_BOOSTING_CONFIG),
        )
        assert_rows_equal(loaded.encoder.band_codes, model.encoder.band_codes.collect())

    def test_load_rejects_missing_or_partially_overwritten_model(
        self, spark, model, tmp_path
    ):
        with pytest.raises(MissingInputError, match="run churn_model first"):
            ChurnModel.load(spark, str(tmp_path))
        model.save(spark, str(tmp_path))
        assert json.loads((tmp_path / "model.json").read_text())["features"] == list(
            FEATURES
        )
        other_classifier = type(model.classifier)(model.classifier.stages)
        other_classifier.write().overwrite().save(str(tmp_path / "classifier"))
        with pytest.raises(MissingInputError, match="no complete model"):
            ChurnModel.load(spark, str(tmp_path))

    def test_schema_error_names_missing_feature_column(self, spark, model, messy_dir):
        with pytest.raises(SchemaError, match="recency_days is absent"):
            model.score_table(inputs.members(spark, messy_dir).drop("recency_days"))

    def test_record_scores_depend_only_on_feature_values(self, spark, model):
        tied_features = {"frequency_annual": 5, "monetary_annual": 500.0}
        rows = [
            made_up.member(0, **tied_features, churned=0),
            made_up.member(2**62, **tied_features, churned=1),
            made_up.member(5, visit_frequency="weekly"),
        ]
        first, second, unseen = model.score_records(
            create_local_df(spark, rows, MEMBERS_SCHEMA)
        ).collect()
        assert first[len(MEMBERS_SCHEMA) :] == second[len(MEMBERS_SCHEMA) :]
        assert unseen.churn_probability is unseen.churn_predicted is None


def test_tuning_selects_depth_with_best_cross_validated_auc(spark, sample_dir):
    result = modelling.tune_churn_model(spark, sample_dir).toPandas()
    assert (
        result.groupby("member_no")
        .tree_depth.agg(frozenset)
        .eq(frozenset({3, 5, 7}))
        .all()
    )
    assert result.groupby("member_no").fold.nunique().eq(1).all()
    mean_aucs = {}
    for depth, rows in result.groupby("tree_depth"):
        mean_aucs[depth] = np.mean(
            [compute_pairwise_auc(fold) for _, fold in rows.groupby("fold")]
        )
        assert np.allclose(rows.mean_auc, mean_aucs[depth])
    assert (
        result.is_best == (result.tree_depth == max(mean_aucs, key=mean_aucs.get))
    ).all()
    assert max(mean_aucs.values()) >= 0.75


def test_model_passes_out_of_time_validation(spark, sample_dir, tmp_path):
    result = modelling.next_year_validation(spark, sample_dir, str(tmp_path))
    next_year_sql = rfm_scores_sql(
        f"SELECT * FROM ({BUILD_MEMBERS}) WHERE has_credit_card IS NOT NULL"
    )
    expected = run_duckdb_query(
        f"SELECT member_no, rfm_score, churned FROM ({next_year_sql})", sample_dir
    )
    assert_rows_equal(result.select(*expected.columns), expected.fetchall())
    auc = compute_pairwise_auc(result.toPandas())
    assert auc >= 0.70
    assert read_report(tmp_path, "next_year_quality").roc_auc[0] == pytest.approx(auc)


def test_feature_importance(spark, sample_dir):
    result = (
        modelling.churn_feature_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(result.index) == sorted(FEATURES)
    ranked = result.sort_values(["importance", "feature"], ascending=[False, True])
    assert ranked.importance_rank.tolist() == list(range(1, 14))
    assert result.base_auc.nunique() == 1 and result.base_auc.min() >= 0.73
    card_feature = result.loc["has_credit_card"]
    assert card_feature.importance_rank <= 3 and card_feature.importance > 0.02


def test_feature_permutation_is_independent_of_holdout_split(
    spark, sample_dir, monkeypatch
):
    ranked_dfs, with_rank = [], explain.with_rank

    def spy_with_rank(*args):
        ranked_dfs.append(with_rank(*args))
        return ranked_dfs[-1]

    monkeypatch.setattr(explain, "with_rank", spy_with_rank)
    modelling.churn_feature_importance(spark, sample_dir, SMALL_BOOSTING_CONFIG)
    assert ranked_dfs[0].toPandas().nlargest(30, "rank").churned.nunique() == 2


@pytest.fixture(scope="module")
def two_causes_dir(tmp_path_factory):
    """Write members who churn iff they have no card (every fifth) or are inactive (every seventh)."""
    rows = [
        made_up.member(
            member_no,
            has_credit_card=int(member_no % 5 > 0),
            recency_days=10 if member_no % 7 else 300,
            churned=int(member_no % 5 == 0 or member_no % 7 == 0),
        )
        for member_no in range(700)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("two_causes"), members_raw=rows)


def test_constant_features_have_zero_importance(spark, two_causes_dir):
    result = modelling.churn_feature_importance(
        spark, two_causes_dir, SMALL_BOOSTING_CONFIG
    ).toPandas()
    importance = result.set_index("feature").importance
    assert importance["has_credit_card"] > 0.1
    assert importance["avg_transaction_value"] == importance["is_high_value"] == 0


def test_top_churn_reason_matches_known_cause(spark, two_causes_dir):
    reasons = modelling.member_churn_reasons(
        spark, two_causes_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    top_reasons = {
        row.member_no: row for row in reasons.where("reason_rank = 1").collect()
    }
    assert set(top_reasons) == {no for no in range(700) if no % 5 == 0 or no % 7 == 0}
    for member_no, row in top_reasons.items():
        if member_no % 35:
            expected = (
                ("recency_days", 300, 10)
                if member_no % 5
                else ("has_credit_card", 0, 1)
            )
            assert (row.feature, row.member_value, row.typical_value) == expected
            assert row.added_probability > 0.5


def test_churn_reasons_are_ranked_by_added_probability(spark, any_dir):
    result = modelling.member_churn_reasons(
        spark, any_dir, boosting=SMALL_BOOSTING_CONFIG
    ).toPandas()
    assert (result.churn_probability > 0.5).all() and result.reason_rank.max() <= 3
    for _, rows in result.dropna().sort_values("reason_rank").groupby("member_no"):
        assert rows.reason_rank.tolist() == list(range(1, len(rows) + 1))
        assert (
            rows.added_probability.is_monotonic_decreasing
            and rows.added_probability.min() > 0
        )


def test_odds_ratios_match_newton_raphson_solution(spark, any_dir):
    query = """SELECT * FROM members_raw WHERE isfinite(monetary_annual)
                AND COLUMNS('churned|has_credit_card|visit_frequency') IS NOT NULL"""
    rows = run_duckdb_query(query, any_dir).df()
    spend = rows.monetary_annual
    terms = {
        "intercept": np.ones(len(rows)),
        "card": rows.has_credit_card,
        "low": rows.visit_frequency == "low",
        "high": rows.visit_frequency == "high",
        "spend_z": ((spend - spend.mean()) / spend.std(ddof=0)).clip(-2, 2),
    }
    design = np.column_stack(list(terms.values())).astype(float)
    weights = np.zeros(len(terms))
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design
        weights += np.linalg.solve(
            hessian, design.T @ (rows.churned.to_numpy() - probability)
        )

    result = modelling.churn_odds_ratios(spark, any_dir).toPandas()
    assert result.term.tolist() == list(terms) and set(result.members) == {len(rows)}
    assert result.odds_ratio.tolist() == pytest.approx(
        np.exp(weights).tolist(), rel=1e-8
    )


def test_odds_ratios_handle_inputs_without_unique_solution(
    spark, empty_dir, two_causes_dir
):
    for data_dir in (empty_dir, two_causes_dir):
        assert modelling.churn_odds_ratios(spark, data_dir).count() == 5


def test_uplift_model_recovers_treatment_effect(spark, tmp_path):
    rng = random.Random(0)
    members, contacts, bills = [], [], []
    for member_no in range(8_000):
        has_card = member_no % 2
        is_control = rng.randrange(2)
        campaign = rng.choice(["card", "vip"])
        has_uplift = campaign == "card" and not has_card and not is_control
        churned = rng.random() < (0.2 if has_uplift else 0.6)
        members.append(made_up.member(member_no, has_credit_card=has_card))
        contacts.append(
            (member_no, member_no, campaign, datetime(2024, 5, 1), is_control)
        )
        bills.append(
            (
                member_no,
                member_no,
                date(2024, 6, 1),
                None if churned else date(2024, 6, 1),
            )
        )
    members.append(made_up.member(8_000, has_credit_card=0, member_tier="Bronze"))
    data_dir = made_up.write_tables(
        tmp_path, members_raw=members, campaign_contacts=contacts, renewal_bills=bills
    )

    result = campaigns.campaign_uplift_model(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()
    untested = result[result.member_no == 8_000]
    result = result[result.member_no < 8_000]
    has_uplift = (result.campaign == "card") & (result.member_no % 2 == 0)
    assert result.uplift[has_uplift].mean() == pytest.approx(0.4, abs=0.07)
    assert result.uplift[~has_uplift].abs().mean() < 0.07
    assert result.is_recommended[has_uplift].all()
    assert untested.evidence.sum() == untested.is_recommended.sum() == 0

    report = read_report(tmp_path / "out", "uplift_check").set_index(
        ["campaign", "is_promising"]
    )
    assert report.observed_uplift["card", 1] > report.observed_uplift["card", 0] + 0.2


def test_uplift_model_recommends_at_most_one_campaign_per_member(spark, any_dir):
    result = campaigns.campaign_uplift_model(spark, any_dir).toPandas()
    assert not result.duplicated(["campaign", "member_no"]).any()
    assert result.uplift.between(-1, 1).all()
    assert result.groupby("member_no").is_recommended.sum().max() == 1
