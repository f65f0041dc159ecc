"""Streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.errors import HoldfastError
from holdfast.models.churn import Boosting, ChurnModel
from holdfast.plans import intake_sql, modelling, streams, streams_sql
from holdfast.plans.modelling_sql import FEATURE_MATRIX
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.tables import stream_table
from holdfast.streaming.member_lines import CsvIngestJob, RecordScoring
from holdfast.streaming.receipts import DailyTierSpend, MemberProfileStream
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    run_duckdb_query,
    compute_pairwise_auc,
)

STREAMED_TABLES = {
    "stream_member_profile": ["purchases"],
    "stream_daily_tier_spend": ["purchases"],
    "stream_lapse_alerts": ["purchases"],
    "stream_campaign_conversions": ["campaign_contacts", "purchases"],
    "stream_segment_dashboard": ["score_log"],
    "stream_risk_alerts": ["score_log"],
    "stream_csv_intake": ["member_csv_lines"],
}


class StreamingInputDir:
    """A source directory whose input tables receive one Parquet file at a time."""

    def __init__(self, base_dir: Path):
        self.tables = made_up.generate_messy_tables()
        self.path = made_up.write_tables(
            base_dir / "in", members_raw=self.tables["members_raw"]
        )
        self.output = str(base_dir / "out")

    def deliver(self, table_name, rows):
        table_dir = Path(self.path) / f"{table_name}.parquet"
        made_up.write_rows(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
        )

    def deliver_third(self, table_name, batch_index):
        rows = self.tables[table_name]
        self.deliver(
            table_name, random.Random(5).sample(rows, len(rows))[batch_index::3]
        )


@pytest.fixture
def inbox(tmp_path):
    return StreamingInputDir(tmp_path)


def crash_after_first_commit(run_job):
    """Run a job and fail it after the first table commit, before Spark checkpoints the batch."""
    original_commit = BatchTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job()


def run_three_batches_with_crash(inbox, table_names, run_job):
    for batch_index in range(3):
        for table_name in table_names:
            inbox.deliver_third(table_name, batch_index)
        result = crash_after_first_commit(run_job) if batch_index == 1 else run_job()
    return result


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_after_out_of_order_input_and_crash(spark, inbox, name):
    job = getattr(streams, name)
    result = run_three_batches_with_crash(
        inbox, STREAMED_TABLES[name], lambda: job(spark, inbox.path, inbox.output)
    )
    assert_matches_sql(result, getattr(streams_sql, name.upper()), inbox.path)


def test_csv_ingest_writes_each_line_exactly_once(spark, inbox):
    job = CsvIngestJob(spark, inbox.output)
    run_three_batches_with_crash(
        inbox,
        ["member_csv_lines"],
        lambda: job.catch_up(stream_table(spark, inbox.path, "member_csv_lines")),
    )
    accepted_df = job.accepted.read().drop("file_name")
    assert_matches_sql(accepted_df, intake_sql.INGEST_MEMBER_CSV, inbox.path)
    assert_matches_sql(
        job.quarantine.read(), intake_sql.QUARANTINE_MEMBER_CSV, inbox.path
    )


def test_running_job_picks_up_new_files(spark, inbox):
    inbox.deliver_third("purchases", 0)
    job = MemberProfileStream(spark, inbox.output, date(2026, 1, 1))
    query = job.start(
        stream_table(spark, inbox.path, "purchases", batch_bytes=1), every="1 second"
    )
    try:
        query.processAllAvailable()
        inbox.deliver_third("purchases", 1)
        inbox.deliver_third("purchases", 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams_sql.STREAM_MEMBER_PROFILE, inbox.path)


def make_input_row(table_name, index):
    """Build an input table row; each index maps to a distinct member, month and file."""
    member_no = index * 10**6
    event_time = datetime(2025, index, 10)
    return {
        "purchases": (index, member_no, 1, event_time, 100, event_time),
        "campaign_contacts": (index, member_no, "vip", event_time, 0),
        "score_log": (index, member_no, event_time.date(), "v1", 0.9, "Loyal"),
        "member_csv_lines": (
            index,
            f"{index}.csv",
            event_time.date(),
            made_up.VALID_LINE,
        ),
    }[table_name]


@pytest.mark.parametrize(
    "name", sorted(STREAMED_TABLES.keys() - {"stream_lapse_alerts"})
)
def test_small_batch_reads_only_affected_partitions(spark, inbox, name, monkeypatch):
    members = [made_up.member(index * 10**6) for index in range(9)]
    made_up.write_tables(Path(inbox.path), members_raw=members)
    job = getattr(streams, name)
    original_scan = BatchTable._scan
    files_per_scan = []
    for table in STREAMED_TABLES[name]:
        inbox.deliver(table, [make_input_row(table, index) for index in range(1, 9)])
    job(spark, inbox.path, inbox.output)

    def recording_scan(*args):
        df = original_scan(*args)
        files_per_scan.append(
            [path for path in df.inputFiles() if "batch_0/part=" in path]
        )
        return df

    monkeypatch.setattr(BatchTable, "_scan", recording_scan)
    for table in STREAMED_TABLES[name]:
        inbox.deliver(table, [(99, *make_input_row(table, 4)[1:])])
    result = job(spark, inbox.path, inbox.output)
    assert max(map(len, files_per_scan)) == 1
    assert_matches_sql(result, getattr(streams_sql, name.upper()), inbox.path)


def test_resuming_with_different_year_raises(spark, inbox):
    inbox.deliver_third("purchases", 0)
    streams.stream_member_profile(spark, inbox.path, inbox.output, date(2026, 1, 1))
    with pytest.raises(HoldfastError, match="use a new folder"):
        streams.stream_member_profile(spark, inbox.path, inbox.output, date(2025, 1, 1))


def test_daily_spend_handles_edge_case_and_duplicate_receipts(spark, inbox):
    noon = datetime(2025, 3, 1, 12)
    day = date(2025, 3, 1)
    members = [
        made_up.member(1, member_tier="Gold"),
        made_up.member(2, member_tier=None),
    ]
    made_up.write_tables(Path(inbox.path), members_raw=members)

    def run_batch(*receipts):
        rows = [
            (receipt_id, member_no, 1, ts, cents, noon)
            for receipt_id, member_no, ts, cents in receipts
        ]
        inbox.deliver("purchases", rows)
        return streams.stream_daily_tier_spend(spark, inbox.path, inbox.output)

    assert_rows_equal(run_batch(), [])
    assert_rows_equal(run_batch((1, None, noon, None)), [(day, "Unknown", 1, 0, 0)])
    assert_rows_equal(
        run_batch(
            (2, 1, noon, 500), (2, 1, noon, 500), (3, 2, noon, None), (4, 1, None, 900)
        ),
        [(day, "Gold", 1, 1, 500), (day, "Unknown", 2, 1, 0)],
    )
    assert_rows_equal(
        run_batch((2, 1, noon, 500), (5, 1, noon, -200), (6, 3, noon, 70)),
        [(day, "Gold", 2, 1, 300), (day, "Unknown", 3, 2, 70)],
    )


def test_daily_spend_uses_small_partitions_and_restores_session_conf(
    spark, inbox, monkeypatch
):
    conf_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    session, batch_confs = spark.newSession(), []

    def record_conf(job, batch_df, batch_id):
        batch_confs.append([int(session.conf.get(key)) for key in conf_keys])
        assert [
            int(batch_df.sparkSession.conf.get(key)) for key in conf_keys
        ] == batch_confs[-1]

    monkeypatch.setattr(DailyTierSpend, "store", record_conf)
    inbox.deliver_third("purchases", 0)
    streams.stream_daily_tier_spend(session, inbox.path, inbox.output)
    assert batch_confs[0] == [8 * 2**20, 8 * 2**20]
    assert [session.conf.get(key, None) for key in conf_keys] == [None, None]

    session.conf.set(conf_keys[0], 2**30)
    inbox.deliver_third("purchases", 1)
    streams.stream_daily_tier_spend(session, inbox.path, inbox.output)
    assert batch_confs[1] == [2**30, 8 * 2**20]


def test_conversions_scan_new_sales_once_with_partition_pruning(
    spark, inbox, monkeypatch
):
    original_scan = BatchTable._scan
    scanned_files = []

    def recording_scan(table, folders, near=None):
        df = original_scan(table, folders, near)
        if near is not None:
            scanned_files.extend(
                path for path in df.inputFiles() if "sales/batch_1" in path
            )
        return df

    monkeypatch.setattr(BatchTable, "_scan", recording_scan)
    for batch_no in (1, 2):
        inbox.deliver(
            "campaign_contacts",
            [(batch_no, *make_input_row("campaign_contacts", 4)[1:])],
        )
        sales = [
            (batch_no * index, *make_input_row("purchases", index)[1:])
            for index in (4, 9)
        ]
        inbox.deliver("purchases", sales)
        with executed_plans(spark) as plans:
            result = streams.stream_campaign_conversions(
                spark, inbox.path, inbox.output
            )
    assert sum("InMemoryTableScan" in plan for plan in plans) == 3
    assert plans[-1].count("sales/batch_1") == len(scanned_files) == 1
    assert_rows_equal(
        result[["contact_id", "receipt_id"]], [(1, 4), (1, 8), (2, 4), (2, 8)]
    )


def test_conversions_join_handles_edge_cases_and_duplicates_in_either_arrival_order(
    spark, inbox
):
    # Time bucket IDs are negative in 1960, and the bucket spanning the Unix epoch is twice as wide.
    sent_at = dict(
        enumerate([datetime(1960, 5, 1), datetime(1969, 12, 18), datetime(1970, 1, 14)])
    )
    window = timedelta(days=14)
    epsilon = timedelta(microseconds=1)

    def make_contacts(first_id):
        return [(first_id + i, i, "vip", ts, 0) for i, ts in sent_at.items()]

    def make_sales(first_id, delay, cents=100):
        return [
            (first_id + i, i, 1, ts + delay, cents, ts) for i, ts in sent_at.items()
        ]

    def run_batch(contacts, purchases):
        inbox.deliver("campaign_contacts", contacts)
        inbox.deliver("purchases", purchases)
        conversions_df = streams.stream_campaign_conversions(
            spark, inbox.path, inbox.output
        )
        return conversions_df[["contact_id", "receipt_id", "amount_cents"]]

    invalid_sales = [
        (40, None, 1, sent_at[0], 100, sent_at[0]),
        (41, 0, 1, None, 100, sent_at[0]),
    ]
    first_sales = (
        make_sales(10, window - epsilon) * 2
        + make_sales(20, window)
        + make_sales(30, epsilon, None)
    )
    assert_rows_equal(run_batch([], first_sales + invalid_sales), [])
    invalid_contacts = [(None, 0, "vip", sent_at[0], 0), (9, 0, "vip", None, 0)]
    expected = [(i, 10 + i, 100) for i in sent_at]
    assert_rows_equal(
        run_batch(
            make_contacts(0) * 2 + invalid_contacts,
            make_sales(10, window - epsilon, 999),
        ),
        expected,
    )
    expected += [(i, 50 + i, 100) for i in sent_at]
    assert_rows_equal(
        run_batch(make_contacts(0), make_sales(50, window - epsilon)), expected
    )


def test_late_receipts_split_and_retract_lapse_alerts(spark, inbox):
    def run_batch(*months):
        purchase_times = [datetime(2025, month, 1) for month in months]
        inbox.deliver(
            "purchases", [(ts.month, 1, 1, ts, 100, ts) for ts in purchase_times]
        )
        alerts = streams.stream_lapse_alerts(spark, inbox.path, inbox.output).collect()
        return sorted((row.last_purchase_date.month, row.days_away) for row in alerts)

    assert run_batch(2, 12) == [(2, 303)]
    assert run_batch(7) == [(2, 150), (7, 153)]
    assert run_batch(4, 6, 9, 10) == []


def test_late_score_retracts_risk_alert(spark, inbox):
    march, may = date(2024, 3, 1), date(2024, 5, 1)

    def run_batch(score_id, run_date, probability):
        inbox.deliver("score_log", [(score_id, 1, run_date, "v1", probability, None)])
        return streams.stream_risk_alerts(spark, inbox.path, inbox.output)

    assert_rows_equal(run_batch(1, may, 0.8), [(1, may, 0.8, None)])
    assert_rows_equal(run_batch(2, march, 0.7), [(1, march, 0.7, None)])
    assert_rows_equal(run_batch(3, march, 0.5), [(1, may, 0.8, 0.5)])
    assert_rows_equal(run_batch(4, may, None), [])


def assert_scored_against_training_rows(scored_pdf, data_dir):
    training_pdf = run_duckdb_query(FEATURE_MATRIX, data_dir).df()
    ingested_pdf = run_duckdb_query(intake_sql.INGEST_MEMBER_CSV, data_dir).df()
    assert sorted(scored_pdf.line_id) == sorted(ingested_pdf.line_id)
    scored_pdf = scored_pdf.merge(ingested_pdf)
    quintiles = {
        "recency_days": 6 - scored_pdf.r,
        "frequency_annual": scored_pdf.f,
        "monetary_annual": scored_pdf.m,
    }
    for feature, quintile in quintiles.items():
        ranks = np.searchsorted(np.sort(training_pdf[feature]), scored_pdf[feature])
        assert (
            quintile == np.ceil(5 * ranks / (len(training_pdf) - 1)).clip(1, 5)
        ).all()
    assert (scored_pdf.churn_predicted == (scored_pdf.churn_probability > 0.5)).all()
    return scored_pdf


def test_streaming_scores_meet_minimum_auc(spark, sample_dir):
    scored_pdf = streams.stream_churn_scoring(spark, sample_dir).toPandas()
    assert (
        compute_pairwise_auc(
            assert_scored_against_training_rows(scored_pdf, sample_dir)
        )
        >= 0.73
    )


def test_scoring_resumes_with_original_model(spark, inbox):
    scoring_dir = f"{inbox.output}/churn_scoring"
    model_uids = set()

    def run_job():
        boosting = Boosting(trees=3, depth=3)
        result = streams.stream_churn_scoring(
            spark, inbox.path, inbox.output, boosting=boosting
        )
        model_uids.add(ChurnModel.load(spark, f"{scoring_dir}/model").classifier.uid)
        return result

    scored_pdf = run_three_batches_with_crash(
        inbox, ["member_csv_lines"], run_job
    ).toPandas()
    assert len(model_uids) == 1
    assert_scored_against_training_rows(scored_pdf, inbox.path)
    quarantine_df = RecordScoring(
        spark, scoring_dir, f"{scoring_dir}/model"
    ).quarantine.read()
    assert_matches_sql(quarantine_df, intake_sql.QUARANTINE_MEMBER_CSV, inbox.path)

    modelling.saved_model_scoring(
        spark, inbox.path, scoring_dir, Boosting(trees=1, depth=1)
    )
    with pytest.raises(HoldfastError, match="use a new folder"):
        streams.stream_churn_scoring(
            spark, inbox.path, inbox.output, f"{scoring_dir}/model"
        )
