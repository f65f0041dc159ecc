"""Base class and helpers for running and resuming streaming jobs and managing their tables.

No job sets a watermark. Receipts can arrive weeks late and must still be counted, so results must
not depend on arrival order or batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.errors import HoldfastError
from holdfast.operators.ranking import get_latest_per_key
from holdfast.runtime import cached
from holdfast.sources import files
from holdfast.sources.batch_table import BatchTable, Ledger, MergeFn

# State without a watermark outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one state directory.

    On restart, Spark replays the unfinished micro-batch with the same id. Tables that have already
    committed that batch skip it, which gives exactly-once results.
    """

    # Set to False if ``changes`` is stateless, to avoid an extra pass over each batch.
    _KEEPS_STATE = True

    def __init__(self, spark: SparkSession, state_dir: str, **settings: object) -> None:
        """``settings`` affect the stored state and cannot change for a given ``state_dir``."""
        self._spark = spark
        self._folder = state_dir
        self._settings = {name: str(value) for name, value in settings.items()}

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table. Safe to call while the job runs."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, at an interval such as ``"5 minutes"`` or until caught up."""
        self._pin_settings()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .option("checkpointLocation", files.join(self._folder, "checkpoint"))
            .trigger(**trigger)
        )
        with _session_defaults(self._spark, _STATE_STORE_OPTIONS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        with _session_defaults(self._spark, self._task_options()):
            self.start(*streams).awaitTermination()
        return self.result()

    def _task_options(self) -> dict[str, str]:
        """Return task sizing defaults for ``catch_up``. Session settings take precedence."""
        return {}

    def _table(
        self,
        name: str,
        schema: StructType,
        merge: MergeFn | None = None,
        partition: Column | None = None,
    ) -> BatchTable:
        return BatchTable(
            self._spark, files.join(self._folder, name), schema, merge, partition
        )

    def _ledger(
        self, name: str, schema: StructType, keys: Sequence[str], partition: Column
    ) -> Ledger:
        return Ledger(
            self._spark, files.join(self._folder, name), schema, keys, partition
        )

    def _pin_settings(self) -> None:
        path = files.join(self._folder, "settings.json")
        saved_settings = files.read_json(self._spark, path)
        if saved_settings is None:
            files.write_json(self._spark, path, self._settings)
        elif saved_settings != self._settings:
            raise HoldfastError(
                f"{self._folder} was started with {saved_settings}; use a new folder"
            )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Evaluating the batch commits the state store, so force it even if all tables skip it.
            if self._KEEPS_STATE:
                batch.count()
            self.store(batch, batch_id)


@contextmanager
def _session_defaults(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset options. A query keeps the options it started with."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_tiers_in_batch_range(members: DataFrame, batch: DataFrame) -> DataFrame:
    """Return tiers within the batch's ``member_no`` range, enabling Parquet predicate pushdown."""
    min_member_no, max_member_no = batch.agg(
        F.min("member_no"), F.max("member_no")
    ).first()
    return members.filter(
        F.col("member_no").between(min_member_no, max_member_no)
    ).select("member_no", "member_tier")


def merge_by_sum(*keys: str) -> MergeFn:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return merge


def merge_by_latest(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``batch_id`` per key."""
    return lambda df: get_latest_per_key(df, keys, ["batch_id"])
