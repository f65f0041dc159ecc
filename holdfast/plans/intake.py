"""Ingestion of member exports and point-of-sale receipts."""

from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import store_time_literal
from holdfast.operators import member_lines, receipts
from holdfast.operators.ranking import get_latest_per_key
from holdfast.plans import inputs
from holdfast.runtime import cached, resolve_output_dir
from holdfast.schemas import BIGINT, DATE, MEMBERS_SCHEMA, build_schema
from holdfast.sources import files
from holdfast.sources.batch_table import BatchTable, Ledger
from holdfast.sources.csv_tables import read_export_lines, store_report
from holdfast.sources.receipt_ledger import ReceiptLedger, arrival_partition
from holdfast.sources.tables import (
    FILE_LISTING_SCHEMA,
    list_files,
    get_escaped_paths,
    read_files,
    read_table,
    overwrite_table,
    list_table_files,
    get_table_path,
)

_MICROSECOND = timedelta(microseconds=1)


class MemberStore:
    """Persistent member table, maintained by upserting member exports.

    Each row stores its source export date and line ID, and the latest row per member is kept.
    Merges are therefore idempotent and independent of batch order.
    """

    _SCHEMA = build_schema(MEMBERS_SCHEMA, export_date=DATE, line_id=BIGINT)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._progress_path = files.join(folder, "merge_progress.json")
        self._files = Ledger(
            spark,
            files.join(folder, "merged_files"),
            FILE_LISTING_SCHEMA,
            FILE_LISTING_SCHEMA.names,
        )
        self.members = BatchTable(
            spark,
            files.join(folder, "merged_members"),
            self._SCHEMA,
            lambda df: get_latest_per_key(
                df, ["member_no"], ["export_date", "line_id"]
            ),
        )
        self.quarantine = BatchTable(
            spark,
            files.join(folder, "merge_quarantine"),
            member_lines.REJECTED_LINES_SCHEMA,
            DataFrame.distinct,
        )

    def seed(self, members: DataFrame) -> None:
        """Initialize the table from a member snapshot. No-op if it is already initialized."""
        lineage = {
            "export_date": F.lit(None).cast("date"),
            "line_id": F.lit(None).cast("bigint"),
        }
        self.members.commit(members.withColumns(lineage), batch_id=0)

    def merge(self, lines: DataFrame) -> None:
        """Validate a batch of raw lines, upsert the valid ones and quarantine the rejected ones."""
        with cached(member_lines.validate_lines(lines)) as validated:
            self.quarantine.commit(member_lines.get_rejected_lines(validated))
            self.members.commit(member_lines.parse_accepted_lines(validated))

    def catch_up(
        self,
        listing: DataFrame,
        read: Callable[[DataFrame, int], DataFrame],
        batches: int,
    ) -> None:
        """Merge the new files in ``listing``. ``read`` takes those files and the next line ID.

        A delivery's files are recorded before it is merged. An interrupted delivery is replayed
        first, with the same files and therefore the same line IDs.
        """
        initial_checkpoint = {"deliveries": 0, "last_line_id": 0}
        checkpoint = (
            files.read_json(self._spark, self._progress_path) or initial_checkpoint
        )
        delivery_id = checkpoint["deliveries"]
        last_line_id = checkpoint["last_line_id"]
        was_interrupted = self._files.last_batch_id() == delivery_id
        new_files = self._files.admit(listing, delivery_id)
        if not new_files.isEmpty():
            with cached(read(new_files, last_line_id + 1)) as lines:
                last_line_id = max(last_line_id, self._merge_in_batches(lines, batches))
        checkpoint = {"deliveries": delivery_id + 1, "last_line_id": last_line_id}
        files.write_json(self._spark, self._progress_path, checkpoint)
        if was_interrupted:
            self.catch_up(listing, read, batches)

    def _merge_in_batches(self, lines: DataFrame, batches: int) -> int:
        """Merge lines in equal-width ID ranges and return the maximum line ID, or 0 if empty."""
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        if min_id is None:
            return 0
        step = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, step):
            self.merge(
                lines.filter(
                    F.col("line_id").between(start, min(start + step - 1, max_id))
                )
            )
        return max_id


class ActivityStore:
    """Monthly visits and spend per member, updated incrementally from new receipts.

    Receipts are first deduplicated into a ledger. The monthly table then aggregates all ledger
    entries added since its own last batch, so a failure between the two writes causes no data loss
    or double counting.
    """

    _KEYS = build_schema(member_no=BIGINT, activity_month=DATE)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._progress_path = files.join(folder, "activity_progress.json")
        self._ledger = ReceiptLedger(spark, folder)
        self._done_files = BatchTable(
            spark, files.join(folder, "loaded_files"), FILE_LISTING_SCHEMA
        )
        self.months = BatchTable(
            spark,
            files.join(folder, "member_activity"),
            build_schema(self._KEYS, receipts.ACTIVITY_SCHEMA),
            lambda df: receipts.merge_activity(df, *self._KEYS.names),
        )

    def loaded_until(self) -> datetime | None:
        """Return the arrival-time high-water mark. Earlier receipts may still be loaded later."""
        checkpoint = files.read_json(self._spark, self._progress_path)
        return checkpoint and datetime.fromisoformat(checkpoint["loaded_until"])

    def load(
        self,
        purchases: DataFrame,
        until: datetime,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Load the unprocessed receipts received at or before ``until``.

        Passing all of their two-week arrival ``partitions`` avoids an extra scan.
        """
        batch_id = self._ledger.next_batch_id()
        eligible = purchases.filter(F.col("received_at") <= store_time_literal(until))
        self._ledger.new_receipts(eligible, batch_id, partitions)
        new_receipts = self._ledger.admitted_since(self.months.next_batch_id())
        self.months.commit(receipts.aggregate_monthly_activity(new_receipts), batch_id)
        watermark = max(until, self.loaded_until() or until)
        files.write_json(
            self._spark, self._progress_path, {"loaded_until": watermark.isoformat()}
        )

    def catch_up(self, purchase_files: DataFrame, batches: int) -> None:
        """Load the new files in ``purchase_files``, batched into equal arrival-time intervals.

        Each new file is read once and marked as processed. It is only reread if it changes.
        """
        new_files = purchase_files.join(
            self._done_files.read(), FILE_LISTING_SCHEMA.names, "anti"
        )
        with cached(read_files(new_files, "purchases").drop("store_no")) as purchases:
            ranges = _collect_arrival_ranges(purchases)
            if not ranges:
                return
            start = min(row.first for row in ranges)
            end = max(row.last for row in ranges)
            cutoffs = [
                start + (end - start) * batch // batches
                for batch in range(1, batches + 1)
            ]
            for since, until in pairwise([start - _MICROSECOND, *cutoffs]):
                partitions = {
                    row.fortnight
                    for row in ranges
                    if row.is_dated and row.last > since and row.first <= until
                }
                pending = purchases.filter(
                    F.col("received_at") > store_time_literal(since)
                )
                self.load(pending, until, partitions)
        self._done_files.commit(new_files)


def _collect_arrival_ranges(purchases: DataFrame) -> list[Row]:
    """Collect the minimum and maximum arrival time for each two-week partition.

    Receipts with a null ``bought_at`` are grouped separately because the ledger excludes them.
    """
    is_dated = F.col("bought_at").isNotNull()
    return (
        purchases.filter(F.col("received_at").isNotNull())
        .groupBy(arrival_partition().alias("fortnight"), is_dated.alias("is_dated"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .collect()
    )


def _read_csv_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        files.require_exists(spark, csv_dir)
        return read_export_lines(spark, csv_dir)
    return read_table(spark, data_dir, "member_csv_lines")


def ingest_member_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse raw member export lines, or the files in ``csv_dir``, into typed rows.

    Writes the ``accepted`` and ``quarantine`` tables and the ``line_counts`` report, which accounts
    for every input line. Malformed lines never fail the job.
    """
    folder = resolve_output_dir(spark, output_dir)
    with cached(
        member_lines.validate_lines(_read_csv_lines(spark, data_dir, csv_dir))
    ) as lines:
        accepted = overwrite_table(
            member_lines.parse_accepted_lines(lines), folder, "accepted"
        )
        overwrite_table(member_lines.get_rejected_lines(lines), folder, "quarantine")
        store_report(member_lines.line_counts(lines), folder, "line_counts", log=True)
    return accepted.drop("file_name")


def quarantine_member_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Return rejected export lines with their rejection reasons, for correction upstream.

    Writes the ``quarantine`` table.
    """
    validated = member_lines.validate_lines(_read_csv_lines(spark, data_dir, csv_dir))
    folder = resolve_output_dir(spark, output_dir)
    return overwrite_table(
        member_lines.get_rejected_lines(validated), folder, "quarantine"
    )


def upsert_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert new and updated members from the exports into the persistent member table.

    The table is seeded from the member snapshot. Only new files in ``member_csv_lines`` or
    ``csv_dir`` are read; a modified file is treated as a redelivery. Lines are merged in
    ``batches`` in arrival order, and a late-arriving older export never overwrites a newer one.
    """
    store = MemberStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(inputs.members(spark, data_dir))

    def read_lines(new_files: DataFrame, first_line_id: int) -> DataFrame:
        if csv_dir:
            return read_export_lines(
                spark, *get_escaped_paths(new_files), first_line_id=first_line_id
            )
        return read_files(new_files, "member_csv_lines")

    listing = list_files(spark, csv_dir or get_table_path(data_dir, "member_csv_lines"))
    store.catch_up(listing, read_lines, batches)
    return store.members.read()


def incremental_member_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the monthly member activity table with new receipts.

    Only new files are read. Receipts are loaded in ``batches`` by arrival time, so a failure loses
    at most one batch of work. A late-arriving receipt updates the month of its purchase date.
    """
    store = ActivityStore(spark, resolve_output_dir(spark, output_dir))
    store.catch_up(list_table_files(spark, data_dir, "purchases"), batches)
    return store.months.read()


def purchase_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily receipt loads for duplicates, late arrivals, missing values and unknown IDs."""
    return receipts.audit_deliveries(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "member_accounts"),
        read_table(spark, data_dir, "stores"),
    )
