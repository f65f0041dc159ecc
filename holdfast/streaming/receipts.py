"""Streaming jobs that process point-of-sale receipts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast import policy
from holdfast.functions.dates import day_bucket, days, in_days_before, seconds_between
from holdfast.operators.profiles import profile_columns
from holdfast.operators.receipts import (
    ACTIVITY_SCHEMA,
    aggregate_activity,
    merge_activity,
    get_dated_receipts,
)
from holdfast.schemas import (
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    TIMESTAMP_NTZ,
    STRING,
    build_schema,
)
from holdfast.sources.receipt_ledger import PARTITION_DAYS, ReceiptLedger
from holdfast.streaming.job import (
    StreamJob,
    merge_by_latest,
    merge_by_sum,
    get_tiers_in_batch_range,
)

UNKNOWN_TIER = "Unknown"

# Receipt and shopper rows take five to ten times their compressed size in task memory.
_BYTES_PER_TASK = 8 * 2**20


class MemberProfileStream(StreamJob):
    """Tracks each member's recency, frequency, spend and visit band over the year before ``as_of``.

    A batch upserts only the members with new receipts: it inserts them or adds to their totals.
    """

    def __init__(self, spark: SparkSession, state_dir: str, as_of: date) -> None:
        super().__init__(spark, state_dir, as_of=as_of)
        self._as_of = as_of
        self._receipts = ReceiptLedger(spark, state_dir)
        self._totals = self._table(
            "member_totals",
            build_schema(build_schema(member_no=BIGINT), ACTIVITY_SCHEMA),
            lambda df: merge_activity(df, "member_no"),
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        in_lookback = in_days_before("bought_at", self._as_of, policy.LOOKBACK_DAYS)
        return purchases.filter(in_lookback & F.col("member_no").isNotNull()).drop(
            "store_no"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        receipts = self._receipts.new_receipts(batch, batch_id)
        self._totals.commit(aggregate_activity(receipts, "member_no"), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read().select(
            "member_no", *profile_columns(F.lit(self._as_of))
        )


class DailyTierSpend(StreamJob):
    """Aggregates visits, distinct shoppers and spend per day and tier.

    Late receipts update earlier days. Each (date, member) pair is inserted into a ledger on its
    first receipt, which makes the distinct shopper count additive.

    Few members shop twice a day, so pre-aggregating by member and day would hold nearly every
    receipt in memory. Rows stream through a shuffle hash join instead, which holds only one
    partition of the tiers per task. Adaptive query execution (AQE) splits skewed member keys
    across several tasks.
    """

    _SHOPPER = build_schema(purchase_date=DATE, member_no=BIGINT)
    _DAYS = build_schema(
        purchase_date=DATE,
        member_tier=STRING,
        visits=BIGINT,
        shoppers=BIGINT,
        spend_cents=BIGINT,
    )

    def __init__(self, spark: SparkSession, state_dir: str, members: DataFrame) -> None:
        super().__init__(spark, state_dir)
        self._members = members
        self._receipts = ReceiptLedger(spark, state_dir)
        date_bucket = day_bucket("purchase_date", PARTITION_DAYS)
        self._shoppers = self._ledger(
            "shoppers", self._SHOPPER, self._SHOPPER.names, date_bucket
        )
        self._days = self._table(
            "days", self._DAYS, merge_by_sum("purchase_date", "member_tier")
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        return purchases.filter(F.col("bought_at").isNotNull()).drop("store_no")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        receipts = self._receipts.new_receipts(batch, batch_id)
        shoppers = self._shoppers.admit(
            receipts.filter(F.col("member_no").isNotNull()), batch_id
        )
        tiers = get_tiers_in_batch_range(self._members, batch).hint("shuffle_hash")
        # spend_cents is never null for a receipt, so a null identifies a shopper row in the union.
        is_visit = F.col("spend_cents").isNotNull()
        increments = (
            receipts.unionByName(shoppers, allowMissingColumns=True)
            .join(tiers, "member_no", "left")
            .withColumn("visits", is_visit.cast("bigint"))
            .withColumn("shoppers", (~is_visit).cast("bigint"))
        )
        self._days.commit(increments.fillna(UNKNOWN_TIER, ["member_tier"]), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    def _task_options(self) -> dict[str, str]:
        """Limit the input size per task, since both ledgers hold all of a task's rows in memory."""
        return {
            "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_TASK),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_TASK),
        }


class LapseAlerts(StreamJob):
    """Detects purchase gaps longer than ``lapse_days`` before ``as_of``, with any return date.

    The state per member is a set of purchase dates, at most one entry per calendar day regardless
    of purchase volume. Each state update recomputes and replaces all of the member's lapses, so a
    late receipt can shorten, split or retract a lapse.
    """

    _LAPSE = build_schema(last_purchase_date=DATE, returned_on=DATE, days_away=INT)
    _MEMBERS = build_schema(member_no=BIGINT, lapses=ArrayType(_LAPSE), batch_id=BIGINT)

    def __init__(
        self, spark: SparkSession, state_dir: str, as_of: date, lapse_days: int = 90
    ) -> None:
        super().__init__(spark, state_dir, as_of=as_of, lapse_days=lapse_days)
        self._as_of = as_of
        self._lapse_days = lapse_days
        self._lapses = self._table(
            "lapses", self._MEMBERS, merge_by_latest("member_no")
        )

    def changes(self, purchases: DataFrame) -> DataFrame:
        return (
            get_dated_receipts(purchases)
            .filter(
                F.col("member_no").isNotNull() & (F.col("purchase_date") < self._as_of)
            )
            .groupBy("member_no")
            .agg(F.sort_array(F.collect_set("purchase_date")).alias("dates"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        gaps = F.zip_with(
            "dates",
            F.slice("dates", 2, F.size("dates")),
            lambda purchase_date, next_date: F.struct(
                purchase_date.alias("last_purchase_date"),
                next_date.alias("returned_on"),
                F.datediff(
                    F.coalesce(next_date, F.lit(self._as_of)), purchase_date
                ).alias("days_away"),
            ),
        )
        lapses = F.filter(gaps, lambda gap: gap.days_away > self._lapse_days)
        updates = batch.withColumns(
            {"lapses": lapses, "batch_id": F.lit(batch_id).cast("bigint")}
        )
        self._lapses.commit(updates, batch_id)

    def result(self) -> DataFrame:
        return self._lapses.read().select("member_no", F.inline("lapses"))


class CampaignConversions(StreamJob):
    """Joins each contact to the purchases in the next ``window_days``, regardless of arrival order.

    Both sides are stored in ledgers, partitioned into time buckets as long as the window. New rows
    on either side are joined only to the buckets that can contain a match. These are batch joins,
    so adaptive query execution (AQE) splits skewed member keys across as many tasks as needed.
    """

    _KEEPS_STATE = False
    _SALE = build_schema(
        receipt_id=BIGINT,
        member_no=BIGINT,
        bought_at=TIMESTAMP_NTZ,
        amount_cents=BIGINT,
    )
    _PAIRS = build_schema(
        contact_id=BIGINT,
        receipt_id=BIGINT,
        member_no=BIGINT,
        campaign=STRING,
        is_control=INT,
        amount_cents=BIGINT,
        delay_seconds=BIGINT,
    )

    def __init__(
        self, spark: SparkSession, state_dir: str, window_days: int = 14
    ) -> None:
        super().__init__(spark, state_dir, window_days=window_days)
        self._window_days = window_days
        contact_bucket, sale_bucket = (
            day_bucket(time_col, window_days) for time_col in ("sent_at", "bought_at")
        )
        contact_schema = INPUT_SCHEMAS["campaign_contacts"]
        self._contacts = self._ledger(
            "contacts", contact_schema, ["contact_id"], contact_bucket
        )
        self._sales = self._ledger("sales", self._SALE, ["receipt_id"], sale_bucket)
        self._pairs = self._table("conversions", self._PAIRS)

    def changes(self, contacts: DataFrame, purchases: DataFrame) -> DataFrame:
        sales = purchases.filter(F.col("amount_cents") > 0).select(*self._SALE.names)
        return contacts.dropna(subset=["member_no", "sent_at"]).unionByName(
            sales.dropna(), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        contacts, sales = (
            batch.dropna(subset=key) for key in ("contact_id", "receipt_id")
        )
        contact_buckets, sale_buckets = self._blocks_of(batch)
        new_contacts = self._contacts.admit(contacts, batch_id, contact_buckets)
        self._sales.admit(sales, batch_id, sale_buckets)
        # Sales far outnumber contacts, so each sale is included in only one of the two joins.
        all_contacts = self._contacts.read(near=_with_adjacent_blocks(sale_buckets, -1))
        new_sales = self._sales.admitted_since(
            batch_id, _with_adjacent_blocks(self._contacts.partitions(), +1)
        )
        old_sales = self._sales.read(
            before=batch_id, near=_with_adjacent_blocks(contact_buckets, +1)
        )
        conversions = self.matches(all_contacts, new_sales).union(
            self.matches(new_contacts, old_sales)
        )
        self._pairs.commit(conversions, batch_id)

    def _blocks_of(self, batch: DataFrame) -> tuple[set[int], set[int]]:
        """Collect the time buckets of a batch's contacts and of its sales in a single pass."""
        bucket_cols = [
            day_bucket(time_col, self._window_days)
            for time_col in ("sent_at", "bought_at")
        ]
        rows_with_id = batch.dropna(how="all", subset=["contact_id", "receipt_id"])
        bucket_pairs = rows_with_id.select(*bucket_cols).distinct().collect()
        return {bucket for bucket, _ in bucket_pairs} - {None}, {
            bucket for _, bucket in bucket_pairs
        } - {None}

    def matches(self, contacts: DataFrame, sales: DataFrame) -> DataFrame:
        """Join contacts to sales in their attribution windows. Both inputs must be deduplicated."""
        window_days = self._window_days
        window_end = F.col("sent_at") + days(window_days)
        buckets = F.sequence(
            day_bucket("sent_at", window_days), day_bucket(window_end, window_days)
        )
        return (
            contacts.withColumn("block", F.explode(buckets))
            .join(
                sales.withColumn("block", day_bucket("bought_at", window_days)),
                ["member_no", "block"],
            )
            .filter(
                (F.col("bought_at") >= F.col("sent_at"))
                & (F.col("bought_at") < window_end)
            )
            .withColumn("delay_seconds", seconds_between("sent_at", "bought_at"))
            .select(*self._PAIRS.names)
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


def _with_adjacent_blocks(buckets: set[int], offset: int) -> set[int]:
    """Return the buckets plus their neighbours at ``offset``; a window spans at most two buckets."""
    return buckets | {bucket + offset for bucket in buckets}
