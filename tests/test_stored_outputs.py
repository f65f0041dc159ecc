"""Tests for persisted job outputs, idempotent reruns and incremental loads."""

import itertools
import os
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.errors import HoldfastError, MissingInputError
from holdfast.plans import (
    campaigns,
    dashboard,
    evaluation,
    inputs,
    intake,
    intake_sql,
    members,
    members_sql,
    scoring,
    segmentation,
)
from holdfast.sources.batch_table import BatchTable
from holdfast.sources.tables import read_table
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    run_duckdb_query,
    read_report,
)


def count_rows_by_table(root_dir):
    """Return the row count of each table under a directory."""
    counts = {}
    for suffix, reader in ((".csv", pd.read_csv), (".parquet", pd.read_parquet)):
        for path in root_dir.rglob(f"part-*{suffix}"):
            name = str(path.parent.relative_to(root_dir))
            counts[name] = counts.get(name, 0) + len(reader(path))
    return counts


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (members.build_members, {"members", "member_counts"}),
        (intake.ingest_member_csv, {"accepted", "quarantine", "line_counts"}),
        (intake.quarantine_member_csv, {"quarantine"}),
        (segmentation.segment_summary, {"segment_summary"}),
        (segmentation.segment_history, {"segment_history"}),
        (evaluation.model_report, {"model_report"}),
        (scoring.publish_scored_members, {"members_published"}),
        (
            campaigns.campaign_audiences,
            {"audiences/card", "audiences/engagement", "audiences/vip"},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_overwrites_only_its_own_output(spark, messy_dir, tmp_path, job, tables):
    (tmp_path / "notes.txt").write_text("keep me")
    job(spark, messy_dir, str(tmp_path))
    initial_counts = count_rows_by_table(tmp_path)
    job(spark, messy_dir, str(tmp_path))
    assert set(initial_counts) == tables and all(initial_counts.values())
    assert count_rows_by_table(tmp_path) == initial_counts
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("own_file", ["segment_summary", "segment_summary/notes.txt"])
def test_job_refuses_to_overwrite_unrelated_files(spark, messy_dir, tmp_path, own_file):
    (tmp_path / own_file).parent.mkdir(exist_ok=True)
    (tmp_path / own_file).write_text("keep me")
    with pytest.raises(HoldfastError, match="choose another folder"):
        segmentation.segment_summary(spark, messy_dir, str(tmp_path))
    assert (tmp_path / own_file).read_text() == "keep me"


def test_member_and_violation_counts_are_reported(spark, messy_dir, tmp_path):
    members_pdf = members.build_members(spark, messy_dir, str(tmp_path)).toPandas()
    counts = read_report(tmp_path, "member_counts").iloc[0].tolist()
    assert counts == pytest.approx([len(members_pdf), members_pdf.churned.mean()])

    violations = members.validate_members(spark, messy_dir, str(tmp_path)).toPandas()
    report = read_report(tmp_path, "fault_counts").set_index(["column_name", "problem"])
    assert (
        report.members.to_dict()
        == violations.value_counts(["column_name", "problem"]).to_dict()
    )


def test_build_members_supports_custom_as_of_date(spark, messy_dir):
    sql = members_sql.BUILD_MEMBERS.replace("2025-01-01", "2024-07-01").replace(
        "year(due_date) = 2025", "due_date BETWEEN '2024-07-01' AND '2025-06-30'"
    )
    members_df = members.build_members(spark, messy_dir, as_of=date(2024, 7, 1))
    assert_matches_sql(members_df, sql, messy_dir)


@pytest.mark.parametrize("source", ["sample_dir", "empty_dir"])
def test_snapshot_backfill_preserves_other_partitions(
    spark, request, messy_dir, tmp_path, source
):
    march = date(2025, 3, 1)
    backfill_dir = request.getfixturevalue(source)
    members.monthly_member_snapshots(spark, messy_dir, str(tmp_path))
    backfilled = members.monthly_member_snapshots(
        spark, backfill_dir, str(tmp_path), [march]
    )
    sql = f"SELECT * FROM ({members_sql.MONTHLY_MEMBER_SNAPSHOTS}) WHERE as_of"
    expected = [
        *run_duckdb_query(f"{sql} <> '{march}'", messy_dir).fetchall(),
        *run_duckdb_query(f"{sql} = '{march}'", backfill_dir).fetchall(),
    ]
    snapshots = spark.read.parquet(str(tmp_path / "member_snapshots"))
    assert_rows_equal(snapshots.select(*backfilled.columns), expected)


def test_ingests_export_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic export whose last line is intentionally malformed.
    lines = [
        "\ufeff" + made_up.CSV_HEADER,
        made_up.VALID_LINE,
        "",
        made_up.VALID_LINE + ",",
    ]
    (tmp_path / "in" / "members_2025-02-03.csv").write_bytes(
        "\r\n".join(lines).encode()
    )
    out_dir = tmp_path / "out"
    accepted = intake.ingest_member_csv(
        spark, str(tmp_path), str(out_dir), str(tmp_path / "in")
    )
    assert_rows_equal(accepted, [(2, date(2025, 2, 3), *made_up.member(123))])
    assert pd.read_parquet(out_dir / "quarantine").reason.tolist() == ["field_count"]
    assert read_report(out_dir, "line_counts").iloc[0].to_dict() == {
        "line_count": 4,
        "accepted": 1,
        "skipped": 2,
        "rejected": 1,
    }


def test_export_merge_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    store = intake.MemberStore(spark, str(tmp_path))
    lines = read_table(spark, messy_dir, "member_csv_lines")
    for month in (9, 1, 7, 9, 3, 5, 1):
        store.seed(inputs.members(spark, messy_dir))
        store.merge(lines.where(F.month("export_date") == month))
    assert_matches_sql(store.members.read(), intake_sql.UPSERT_MEMBERS, messy_dir)
    assert_matches_sql(
        store.quarantine.read(), intake_sql.QUARANTINE_MEMBER_CSV, messy_dir
    )


def crash_after_commits(n_commits, run_job):
    """Run a job and inject a failure immediately after `n_commits` batch commits."""
    commit = BatchTable.commit
    commit_counter = itertools.count(1)

    def commit_then_fail(*args, **kwargs):
        commit(*args, **kwargs)
        if next(commit_counter) == n_commits:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(BatchTable, "commit", commit_then_fail)
        run_job()


def test_late_arriving_export_preserves_existing_line_ids(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, members_raw=[])
    landing_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    landing_dir.mkdir()

    def write_export(name, mtime, *lines):
        (landing_dir / name).write_text("\n".join(lines))
        os.utime(landing_dir / name, (mtime, mtime))

    def run_job():
        return intake.upsert_members(
            spark, data_dir, str(out_dir), str(landing_dir), batches=1
        )

    # The "bad" lines are intentionally malformed.
    write_export("new [2025-03-01].csv", 3_000, "bad a", made_up.VALID_LINE)
    run_job()
    write_export(
        "old 100% 2025-02-01.csv",
        2_000,
        made_up.VALID_LINE.replace("Silver", "Gold"),
        "bad b",
    )
    crash_after_commits(3, run_job)
    write_export("older_2025-01-01.csv", 1_000, "bad c")
    for _ in range(2):
        assert_rows_equal(run_job(), [(*made_up.member(123), date(2025, 3, 1), 2)])
    quarantine = intake.MemberStore(spark, str(out_dir)).quarantine.read()
    assert_rows_equal(
        quarantine[["line_id", "line_text"]], [(1, "bad a"), (4, "bad b"), (5, "bad c")]
    )


@pytest.mark.parametrize("commits", [1, 2])
def test_activity_load_counts_late_arriving_receipts(spark, tmp_path, commits):
    def write_receipts(name, *receipts):
        timestamped = [
            (receipt_id, datetime(2024, 3, day)) for receipt_id, day in receipts
        ]
        rows = [(receipt_id, 1, 1, ts, 100, ts) for receipt_id, ts in timestamped]
        made_up.write_rows(
            tmp_path / "purchases.parquet" / f"{name}.parquet", "purchases", rows
        )

    def run_job():
        return intake.incremental_member_activity(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    write_receipts("a", (1, 1), (2, 5))
    run_job()
    write_receipts("b", (3, 4), (4, 5), (5, 6), (2, 5))
    crash_after_commits(commits, run_job)
    write_receipts("c", (6, 2), (3, 4), (1, 1))
    assert_rows_equal(run_job(), [(1, date(2024, 3, 1), 6, 600, date(2024, 3, 6))])


def test_activity_load_persists_high_watermark(spark, messy_dir, tmp_path):
    purchases = read_table(spark, messy_dir, "purchases")
    cutoffs = [
        datetime(2024, 9, 2),
        datetime(2024, 9, 2),
        datetime(2025, 1, 1),
        datetime(2024, 2, 1),
    ]
    for cutoff, high_watermark in zip(
        cutoffs, itertools.accumulate(cutoffs, max), strict=True
    ):
        intake.ActivityStore(spark, str(tmp_path)).load(purchases, until=cutoff)
        assert (
            intake.ActivityStore(spark, str(tmp_path)).loaded_until() == high_watermark
        )
    for _ in range(2):
        activity = intake.incremental_member_activity(spark, messy_dir, str(tmp_path))
        assert_matches_sql(activity, intake_sql.INCREMENTAL_MEMBER_ACTIVITY, messy_dir)


def test_activity_load_skips_processed_files(spark, messy_dir, tmp_path):
    rows = made_up.generate_messy_tables()["purchases"]
    old_rows = [row for row in rows if row[-1] < datetime(2025, 1, 1)]
    old_file = tmp_path / "purchases.parquet" / "old.parquet"
    out_dir = str(tmp_path / "out")
    made_up.write_rows(old_file, "purchases", old_rows)
    intake.incremental_member_activity(spark, str(tmp_path), out_dir)

    # Corrupt the processed file, preserving its size and mtime, so that rereading it would fail.
    stat = old_file.stat()
    old_file.write_bytes(bytes(stat.st_size))
    os.utime(old_file, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    new_rows = [row for row in rows if row[-1] >= datetime(2025, 1, 1)]
    made_up.write_rows(
        old_file.with_name("new.parquet"), "purchases", new_rows + old_rows[:50]
    )
    activity = intake.incremental_member_activity(spark, str(tmp_path), out_dir)
    assert_matches_sql(activity, intake_sql.INCREMENTAL_MEMBER_ACTIVITY, messy_dir)


def test_activity_load_scans_cached_input_once_plus_once_per_batch(spark, messy_dir):
    with executed_plans(spark) as plans:
        activity = intake.incremental_member_activity(spark, messy_dir, batches=4)
    assert sum("InMemoryTableScan" in plan for plan in plans) == 1 + 4
    assert_matches_sql(activity, intake_sql.INCREMENTAL_MEMBER_ACTIVITY, messy_dir)


def test_activity_load_handles_nulls_duplicates_and_extreme_timestamps(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    march = datetime(2024, 3, 1)
    far_past = datetime(1960, 1, 1)
    far_future = datetime(2200, 1, 1)

    def load_receipts(name, *receipts):
        rows = [
            (receipt_id, member_no, 1, ts, None, received)
            for receipt_id, member_no, ts, received in receipts
        ]
        made_up.write_rows(
            tmp_path / "purchases.parquet" / f"{name}.parquet", "purchases", rows
        )
        activity = intake.incremental_member_activity(spark, str(tmp_path), out_dir)
        return [
            (row.member_no, row.visits, row.spend_cents) for row in activity.collect()
        ]

    assert (
        load_receipts("empty")
        == load_receipts("never received", (1, 1, march, None))
        == []
    )
    duplicates = [(2, 1, march, march), (2, 1, march, march.replace(hour=9))]
    assert load_receipts("resent", *duplicates, (3, None, march, march)) == [(1, 1, 0)]
    outliers = [
        (4, 1, march, far_past),
        (5, 1, march, far_future),
        (6, 1, None, datetime(2201, 1, 1)),
    ]
    assert (
        load_receipts("odd", *outliers, *outliers)
        == load_receipts("again", *outliers, *duplicates)
        == [(1, 3, 0)]
    )
    assert intake.ActivityStore(spark, out_dir).loaded_until() == datetime(2201, 1, 1)


def test_dashboard_exports_are_sorted_and_omit_row_numbers(spark, messy_dir, tmp_path):
    for _ in range(2):
        dashboard.export_dashboard(spark, messy_dir, str(tmp_path))
    overview = read_report(tmp_path, "dash_overview")
    assert list(overview.columns) == ["metric", "value"] and len(overview) == 6
    assert overview.metric.iloc[[0, -1]].tolist() == ["Total Members", "Model Accuracy"]
    recommendations = read_report(tmp_path, "dash_recommendations")
    assert recommendations.priority.tolist() == [1, 2, 3]
    total = read_report(tmp_path, "total_opportunity").campaign_opportunity[0]
    assert total == recommendations.est_revenue_impact.sum()


def test_missing_scores_report_upstream_job_and_write_no_output(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "in", members_raw=[made_up.member(1)])
    for scored_csv in (None, str(tmp_path / "absent")):
        with pytest.raises(MissingInputError, match="run score_members first"):
            dashboard.export_dashboard(
                spark, data_dir, str(tmp_path / "out"), scored_csv
            )
    with pytest.raises(MissingInputError, match="run publish_scored_members first"):
        scoring.read_published_members(spark, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
