"""A ledger of processed receipts, used to drop duplicates no matter how late they arrive."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession

from holdfast.functions.dates import day_bucket
from holdfast.operators.receipts import get_dated_receipts
from holdfast.schemas import BIGINT, DATE, TIMESTAMP_NTZ, build_schema
from holdfast.sources import files
from holdfast.sources.batch_table import Ledger

PARTITION_DAYS = 14

_RECEIPT_SCHEMA = build_schema(
    receipt_id=BIGINT,
    member_no=BIGINT,
    purchase_date=DATE,
    spend_cents=BIGINT,
    received_at=TIMESTAMP_NTZ,
)


def arrival_partition() -> Column:
    """Return the ledger's partition expression: the 14-day bucket of ``received_at``."""
    return day_bucket("received_at", PARTITION_DAYS)


class ReceiptLedger(Ledger):
    """Deduplicates receipts. Duplicates share ``received_at``, so lookups prune partitions by it."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        partition = arrival_partition()
        super().__init__(
            spark,
            files.join(state_dir, "receipts"),
            _RECEIPT_SCHEMA,
            ["receipt_id"],
            partition,
        )

    def new_receipts(
        self,
        purchases: DataFrame,
        batch_id: int,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Insert and return the batch's dated receipts that were not seen in an earlier batch."""
        return self.admit(
            get_dated_receipts(purchases, "received_at"), batch_id, partitions
        )
