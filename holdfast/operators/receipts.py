"""Point-of-sale receipts: deduplication, aggregation and delivery audits.

Receipts are the largest table and can be heavily skewed by a single company account. They are
therefore deduplicated by receipt and aggregated before any join or window on the member key. Only
the audit joins individual receipts; it avoids sorting and relies on adaptive query execution to
split the skewed partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import to_store_date, days, month_start
from holdfast.functions.numeric import ColumnOrName
from holdfast.operators.small_tables import broadcast_if_small
from holdfast.schemas import BIGINT, DATE, build_schema

ACTIVITY_SCHEMA = build_schema(
    visits=BIGINT, spend_cents=BIGINT, last_purchase_date=DATE
)

# Each audit task holds all of its receipts in memory, so larger tables need more partitions.
_RECEIPTS_PER_TASK = 500_000


def get_dated_receipts(purchases: DataFrame, *extra_columns: str) -> DataFrame:
    """Return timestamped purchases with ``purchase_date`` and ``spend_cents``; keeps duplicates."""
    return purchases.filter(F.col("bought_at").isNotNull()).select(
        "receipt_id",
        "member_no",
        to_store_date("bought_at").alias("purchase_date"),
        F.coalesce("amount_cents", F.lit(0)).alias("spend_cents"),
        *extra_columns,
    )


def get_distinct_member_receipts(purchases: DataFrame) -> DataFrame:
    """Return deduplicated, dated receipts with a non-null ``member_no``."""
    return (
        get_dated_receipts(purchases).filter(F.col("member_no").isNotNull()).distinct()
    )


def aggregate_activity(receipts: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate receipts into visits, spend net of refunds and last purchase date per group."""
    return receipts.groupBy(*by).agg(
        F.count("*").alias("visits"),
        F.sum("spend_cents").alias("spend_cents"),
        F.max("purchase_date").alias("last_purchase_date"),
    )


def merge_activity(partial_aggregates: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Merge results of ``aggregate_activity`` computed over disjoint sets of receipts."""
    return partial_aggregates.groupBy(*by).agg(
        F.sum("visits").alias("visits"),
        F.sum("spend_cents").alias("spend_cents"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def aggregate_monthly_activity(receipts: DataFrame) -> DataFrame:
    """Aggregate deduplicated, dated receipts by member and purchase month (``activity_month``)."""
    month = month_start("purchase_date").alias("activity_month")
    return aggregate_activity(
        receipts.filter(F.col("member_no").isNotNull()), "member_no", month
    )


def audit_deliveries(
    purchases: DataFrame, accounts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count duplicate, late, incomplete and unmatched receipts per delivery date."""
    quality_checks = {
        "late": F.col("received_at") - F.col("bought_at") > days(1),
        "no_member": F.col("member_no").isNull(),
        "no_time": F.col("bought_at").isNull(),
        "no_amount": F.col("amount_cents").isNull(),
    }
    flagged_df = purchases.select(
        "receipt_id",
        "member_no",
        "store_no",
        to_store_date("received_at").alias("received_date"),
        (F.col("amount_cents") < 0).alias("refunds"),
        *[condition.alias(name) for name, condition in quality_checks.items()],
    )
    shuffle_partitions = int(
        purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = flagged_df.repartition(
        max(shuffle_partitions, purchases.count() // _RECEIPTS_PER_TASK), "receipt_id"
    )
    receipts = repartitioned_df.groupBy(*flagged_df.columns).agg(
        F.count("*").alias("copies")
    )

    known_stores = broadcast_if_small(
        stores.select("store_no", F.lit(True).alias("is_listed"))
    )
    is_unknown_store = F.col("store_no").isNotNull() & F.col("is_listed").isNull()
    # A shuffle hash join streams the receipts and holds only the task's partition of accounts.
    known_members = accounts.select("member_no", F.lit(True).alias("is_enrolled")).hint(
        "shuffle_hash"
    )
    is_unknown_member = F.col("member_no").isNotNull() & F.col("is_enrolled").isNull()
    return (
        receipts.join(known_stores, "store_no", "left")
        .join(known_members, "member_no", "left")
        .groupBy("received_date")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("receipts"),
            *[F.count_if(name).alias(name) for name in quality_checks],
            F.count_if(is_unknown_member).alias("unknown_member"),
            F.count_if(is_unknown_store).alias("unknown_store"),
            F.count_if("refunds").alias("refunds"),
        )
    )
