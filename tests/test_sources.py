"""Tests for table I/O: schema validation, lossless CSV round trips and exactly-once commits."""

import math
import os
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.errors import MissingInputError, SchemaError
from holdfast.operators.small_tables import create_local_df
from holdfast.schemas import BIGINT, DATE, DOUBLE, MEMBERS_SCHEMA, STRING, build_schema
from holdfast.sources import csv_tables, tables
from holdfast.sources.batch_table import BatchTable
from holdfast.streaming.job import merge_by_sum
from tests import made_up, support
from tests.support import assert_rows_equal

MIXED_TYPES_SCHEMA = build_schema(first=STRING, number=DOUBLE, day=DATE, last=STRING)
CSV_EDGE_CASES = [
    None,
    *made_up.EDGE_CASE_TEXTS,
    "\r",
    "a\r\nb",
    "\\",
    '\\"',
    "#x",
    "\\N",
    "null",
    "\ufeffx",
]
TEXTS = st.none() | st.text(st.sampled_from("ab ,\"\\\n\r\t#'é\x00"))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(TEXTS, st.none() | st.floats(), st.none() | st.dates(), TEXTS))
)
@example(
    [
        (first, 0.1 + 0.2, None, last)
        for first in CSV_EDGE_CASES
        for last in CSV_EDGE_CASES
    ]
)
@example(
    [(None, number, None, None) for number in (None, math.nan, -math.inf, 5e-324, 1e22)]
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    csv_tables.write_csv(create_local_df(spark, rows, MIXED_TYPES_SCHEMA), path)
    actual = csv_tables.read_csv(spark, path, MIXED_TYPES_SCHEMA).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ten_column_export_parses_to_members_schema(spark, tmp_path, line_end):
    path = tmp_path / "members.csv"
    path.write_bytes(
        f"{made_up.CSV_HEADER}{line_end}{made_up.VALID_LINE}{line_end}".encode()
    )
    members = csv_tables.read_members_csv(spark, str(path))
    assert members.schema == MEMBERS_SCHEMA
    assert_rows_equal(members, [made_up.member(123)])


def test_multiline_csv_parses_when_file_exceeds_split_size(spark, tmp_path):
    rows = [
        made_up.member(member_no, member_tier="two\nlines") for member_no in range(300)
    ]
    csv_tables.write_csv(
        create_local_df(spark, rows, MEMBERS_SCHEMA).coalesce(1), str(tmp_path)
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        members = csv_tables.read_members_csv(spark, str(tmp_path))
        assert members.count() == 300
        assert_rows_equal(members.select("member_tier"), [("two\nlines",)] * 300)


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    (tmp_path / "members.csv").write_text(
        "\n".join([made_up.CSV_HEADER, *[made_up.VALID_LINE] * 500])
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        members = csv_tables.read_members_csv(spark, str(tmp_path), line_breaks=False)
        rows_per_partition = dict(
            members.groupBy(F.spark_partition_id()).count().collect()
        )
    assert len(rows_per_partition) > 1 and sum(rows_per_partition.values()) == 500


def test_scored_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "scored.csv"
    header = f"note,churn_probability,RFM_Score,segment,{made_up.CSV_HEADER}"
    path.write_text(f"{header}\nignored,0.75,9,Loyal,{made_up.VALID_LINE}\n")
    scored = csv_tables.read_scored_csv(spark, str(path))
    assert_rows_equal(scored, [(*made_up.member(123), 9, "Loyal", 0.75)])


def test_read_members_csv_raises_on_missing_or_malformed_files(spark, tmp_path):
    # Both files are intentionally malformed.
    (tmp_path / "short.csv").write_text("member_id,join_date\n")
    (tmp_path / "bad.csv").write_text(f"{made_up.CSV_HEADER}\n{made_up.VALID_LINE}x\n")
    with pytest.raises(MissingInputError, match="run build_members first"):
        csv_tables.read_members_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(SchemaError, match="has_credit_card"):
        csv_tables.read_members_csv(spark, str(tmp_path / "short.csv"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_tables.read_members_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_export_line_ids_follow_file_arrival_order(spark, tmp_path):
    for mtime, name in (
        (1_750_000_000, "z_2025-02-03.csv"),
        (1_750_000_001, "a+b 100%.csv"),
    ):
        (tmp_path / name).write_bytes(b"first\r\n\nlast")
        os.utime(tmp_path / name, (mtime, mtime))
    actual = sorted(csv_tables.read_export_lines(spark, str(tmp_path)).collect())
    assert [row.line_id for row in actual] == [1, 2, 3, 4, 5, 6]
    assert [row.line_text for row in actual] == ["first\r", "", "last"] * 2
    assert actual[-1].file_name == "a+b 100%.csv"
    assert [row.export_date for row in actual[::3]] == [
        date(2025, 2, 3),
        date(2025, 6, 15),
    ]


def test_read_table_validates_path_and_schema(spark, tmp_path):
    with pytest.raises(MissingInputError, match="stores.parquet"):
        tables.read_table(spark, str(tmp_path), "stores")
    invalid_df = spark.range(1).selectExpr("'1' AS store_no", "'Quay' AS store_name")
    invalid_df.write.parquet(str(tmp_path / "stores.parquet"))
    with pytest.raises(
        SchemaError, match="store_no is string, not bigint; region_name is absent"
    ):
        tables.read_table(spark, str(tmp_path), "stores")


class TestBatchTable:
    SCHEMA = build_schema(key=BIGINT, amount=BIGINT)

    @pytest.fixture
    def table(self, spark, tmp_path):
        return BatchTable(spark, str(tmp_path), self.SCHEMA, merge_by_sum("key"))

    @staticmethod
    def ones(spark, n_keys):
        return spark.range(n_keys).selectExpr("id AS key", "1L AS amount")

    def test_commit_is_idempotent(self, spark, table):
        assert table.last_batch_id() is None and table.read().isEmpty()
        for batch_id in (2, 10, 10, 2):
            table.commit(self.ones(spark, 1), batch_id)
        assert table.last_batch_id() == 10
        assert_rows_equal(table.read(), [(0, 2)])
        assert_rows_equal(table.read(before=10), [(0, 1)])

    def test_failed_write_leaves_table_readable(self, spark, table):
        table.commit(self.ones(spark, 2))
        failing_expr = F.when(F.col("key") == 1, F.raise_error("disk lost")).otherwise(
            F.col("amount")
        )
        with pytest.raises(Exception, match="disk lost"):
            table.commit(self.ones(spark, 2).withColumn("amount", failing_expr))
        assert_rows_equal(table.read(), [(0, 1), (1, 1)])
        table.commit(self.ones(spark, 1))
        assert_rows_equal(table.read(), [(0, 2), (1, 1)])

    def test_read_ignores_files_without_commit_marker(self, spark, table, tmp_path):
        table.commit(self.ones(spark, 1), 0)
        self.ones(spark, 5).write.parquet(str(tmp_path / "batch_1"))
        assert_rows_equal(table.read(), [(0, 1)])

    @staticmethod
    def live_folders(table):
        return {path.split("/")[-2] for path in table.read().inputFiles()}

    def test_only_large_changes_trigger_full_compaction(self, spark, table):
        for n_keys in (50_000, 1, 1, 1, 1, 1):
            table.commit(self.ones(spark, n_keys))
        assert self.live_folders(table) == {"batch_0", "batch_4", "batch_5"}
        for n_keys in (120_000, 1, 1):
            table.commit(self.ones(spark, n_keys))
        assert self.live_folders(table) == {"batch_7", "batch_8"}
        assert_rows_equal(
            table.read().groupBy("amount").count(), [(9, 1), (2, 49_999), (1, 70_000)]
        )
        superseded = [os.path.basename(path) for path in table.superseded_folders()]
        assert superseded == [f"batch_{batch_id}" for batch_id in range(7)]

    def test_compaction_bounds_file_count_after_many_appends(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA)
        for _ in range(100):
            table.commit(self.ones(spark, 1).coalesce(1))
        assert table.read().count() == 100 and len(table.read().inputFiles()) <= 12
