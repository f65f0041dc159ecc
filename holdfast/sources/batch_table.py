"""Parquet tables with exactly-once writes, keyed by batch id.

Each batch is written to its own directory and becomes visible only once its commit marker exists.
The marker lists all directories in the new snapshot. A failed write therefore leaves the previous
snapshot readable, and a replayed batch is skipped. Committed directories are immutable.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import HoldfastError
from holdfast.operators.small_tables import create_local_df
from holdfast.schemas import BIGINT, enforce_schema, build_schema
from holdfast.sources import files

# Partition values are taken modulo this limit to bound subdirectories per batch and marker size.
MAX_PARTITIONS = 4096

_COMMIT_MARKER = "_COMMITTED"
_BATCH_PREFIX = "batch_"
_PARTITION_COLUMN = "part"
# A directory is compacted into a new batch once newer directories total this many times its size.
_COMPACTION_RATIO = 2

MergeFn = Callable[[DataFrame], DataFrame]
PartitionFilter = DataFrame | Collection[int]


class _BatchDir(NamedTuple):
    batch_id: int
    size: int
    partitions: list[int]


class BatchTable:
    """An append-only table, or a keyed merge-on-read table if ``merge`` is given.

    ``merge`` reduces rows to one per key, for example the latest or the sum. Its result must not
    depend on how the rows were batched. Each batch is stored as a delta and merged on read. Small
    directories are compacted as they accumulate, and a large one only once twice as much data has
    been written after it. The number of active directories and the write amplification therefore
    grow logarithmically with table size.

    ``partition`` is an integer expression derived from the row key. It enables partition pruning
    when a batch looks up its keys. Only one job may write at a time, with increasing batch ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: MergeFn | None = None,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._partition = (
            None if partition is None else F.pmod(partition, F.lit(MAX_PARTITIONS))
        )

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch id, or ``None`` if nothing has been committed."""
        active_dirs = self._live()
        return active_dirs[-1].batch_id if active_dirs else None

    def next_batch_id(self) -> int:
        """Return the id after the latest committed batch, or 0 for a new table."""
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def partitions(self) -> set[int]:
        """Return the ids of non-empty partitions, using only commit metadata."""
        return {
            partition_id
            for batch_dir in self._live()
            for partition_id in batch_dir.partitions
        }

    def read(
        self, before: int | None = None, near: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``near`` prunes the scan to the partitions that its rows map to. Pass ``partition`` values
        instead of a DataFrame to avoid the extra pass needed to compute them.
        """
        active_dirs = self._live(before)
        df = self._scan(active_dirs, near)
        return self._merge(df) if self._merge and len(active_dirs) > 1 else df

    def commit(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch, by default with the next id. No-op if this or a later id is committed."""
        active_dirs = self._live()
        if batch_id is None:
            batch_id = self.next_batch_id()
        elif active_dirs and batch_id <= active_dirs[-1].batch_id:
            return
        df = enforce_schema(df, self._schema, f"A batch for {self._path}")
        retained_dirs = _get_dirs_to_keep(active_dirs)
        if dirs_to_compact := active_dirs[len(retained_dirs) :]:
            df = self._scan(dirs_to_compact).unionByName(df)
            if not self._merge and self._partition is None:
                # Without a merge or partitioning, no other shuffle would coalesce the small files.
                df = df.hint("rebalance")
        new_dir = self._write(self._merge(df) if self._merge else df, batch_id)
        marker = {
            "folders": [batch_dir._asdict() for batch_dir in (*retained_dirs, new_dir)]
        }
        files.write_json(
            self._spark, files.join(self._path_of(batch_id), _COMMIT_MARKER), marker
        )

    def superseded_folders(self) -> list[str]:
        """List directories safe to delete: neither readers nor a last-batch replay need them."""
        last_id = self.last_batch_id()
        required_ids = {
            batch_dir.batch_id
            for batch_dir in (*self._live(), *self._live(before=last_id))
        }
        older_ids = [
            batch_id
            for batch_id in self._batch_ids()
            if required_ids and batch_id < last_id
        ]
        return [
            self._path_of(batch_id)
            for batch_id in older_ids
            if batch_id not in required_ids
        ]

    def _path_of(self, batch_id: int) -> str:
        return files.join(self._path, f"{_BATCH_PREFIX}{batch_id}")

    def _batch_ids(self) -> list[int]:
        names = files.list_names(self._spark, self._path)
        if any(name.startswith(("table_", "changes_")) for name in names):
            raise HoldfastError(
                f"{self._path} has the layout of version 0.1; use a new folder"
            )
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def _live(self, before: int | None = None) -> list[_BatchDir]:
        """Return the directories listed in the latest complete commit marker, oldest first."""
        for batch_id in reversed(self._batch_ids()):
            if before is None or batch_id < before:
                marker = files.read_json(
                    self._spark, files.join(self._path_of(batch_id), _COMMIT_MARKER)
                )
                if marker:
                    return [_BatchDir(**entry) for entry in marker["folders"]]
        return []

    def _write(self, df: DataFrame, batch_id: int) -> _BatchDir:
        path, partitions = self._path_of(batch_id), []
        if self._partition is None:
            df.write.mode("overwrite").parquet(path)
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = partitioned_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(_PARTITION_COLUMN).parquet(path)
            names = files.list_names(self._spark, path)
            partitions = sorted(
                int(name.partition("=")[2]) for name in names if "=" in name
            )
        return _BatchDir(
            batch_id, files.get_size_in_bytes(self._spark, path), partitions
        )

    def _scan(
        self, batch_dirs: list[_BatchDir], near: PartitionFilter | None = None
    ) -> DataFrame:
        paths = [self._path_of(batch_dir.batch_id) for batch_dir in batch_dirs]
        if paths and self._partition is not None:
            selected_partitions = range(MAX_PARTITIONS)
            if isinstance(near, DataFrame):
                selected_partitions = {
                    row[0] for row in near.select(self._partition).distinct().collect()
                }
            elif near is not None:
                selected_partitions = {value % MAX_PARTITIONS for value in near}
            paths = [
                files.join(path, f"{_PARTITION_COLUMN}={partition_id}")
                for path, batch_dir in zip(paths, batch_dirs, strict=True)
                for partition_id in batch_dir.partitions
                if partition_id in selected_partitions
            ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _get_dirs_to_keep(active_dirs: list[_BatchDir]) -> list[_BatchDir]:
    """Return the directories preceding the first one that is due for compaction."""
    for index, batch_dir in enumerate(active_dirs[:-1]):
        if (
            sum(newer_dir.size for newer_dir in active_dirs[index + 1 :])
            >= _COMPACTION_RATIO * batch_dir.size
        ):
            return active_dirs[:index]
    return active_dirs


class Ledger(BatchTable):
    """An append-only table deduplicated by key, recording each key's first ``batch_id``.

    Rows with the same key must be exact duplicates. Unlike streaming state, a ledger only reads
    the partitions that a batch touches, and needs no watermark to limit its cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        super().__init__(
            spark, path, build_schema(schema, batch_id=BIGINT), partition=partition
        )
        self._columns = schema.names
        self._keys = list(keys)

    def admit(
        self, df: DataFrame, batch_id: int, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Insert and return the rows with new keys. Replaying a batch returns the same rows.

        If already known, pass all ``partition`` values of ``df`` as ``partitions``.
        """
        partition_filter = df if partitions is None else partitions
        existing_keys = self.read(before=batch_id, near=partition_filter).select(
            *self._keys
        )
        new_rows = (
            df.select(*self._columns).distinct().join(existing_keys, self._keys, "anti")
        )
        self.commit(
            new_rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        return (
            self.admitted_since(batch_id)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def admitted_since(
        self, batch_id: int, near: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the rows inserted in ``batch_id`` or later, without scanning older directories.

        ``near`` prunes partitions as in ``read``.
        """
        recent_dirs = [
            batch_dir for batch_dir in self._live() if batch_dir.batch_id >= batch_id
        ]
        return self._scan(recent_dirs, near).filter(F.col("batch_id") >= batch_id)
