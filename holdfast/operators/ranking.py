"""Ranks and running totals over groups too large for one task.

A plain window function processes a whole group in one task. These operators range-partition the
rows evenly by sort order, compute within each partition, and then add an offset from the group's
preceding partitions. The sort key must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import ColumnOrName
from holdfast.operators.small_tables import (
    join_group_stats,
    collect_if_small,
    create_local_df,
)
from holdfast.runtime import materialize
from holdfast.schemas import INT, build_schema

RANGE_PARTITION_COLUMN = "_slice"


def range_partition(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition rows and add the partition ID, which follows the sort order.

    Spark samples new boundaries on every evaluation, so a plan that reads the result twice must
    materialize it.
    """
    return rows.repartitionByRange(*by, *order).withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )


def running_sum_within_partition(
    column: str, order: Sequence[ColumnOrName], by: Sequence[str]
) -> Column:
    """Return the running total within a group and range partition, including the current row."""
    window = Window.partitionBy(*by, RANGE_PARTITION_COLUMN).orderBy(*order)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_of_preceding_partitions(column: str, by: Sequence[str]) -> Column:
    """Sum over a group's preceding partitions. Expects one row per group and partition."""
    return F.sum(column).over(
        Window.partitionBy(*by).orderBy(RANGE_PARTITION_COLUMN)
    ) - F.col(column)


def with_rank(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the row's 1-based position in its group, and ``n``, the group size."""
    sorted_df = range_partition(rows, order, by).sortWithinPartitions(*by, *order)
    indexed_df = materialize(
        sorted_df.withColumn("_index", F.monotonically_increasing_id())
    )
    partition_stats = indexed_df.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
        F.min("_index").alias("first_index"), F.count("*").alias("size")
    )
    offsets = partition_stats.select(
        *by,
        RANGE_PARTITION_COLUMN,
        (sum_of_preceding_partitions("size", by) - F.col("first_index") + 1).alias(
            "_offset"
        ),
        F.sum("size").over(Window.partitionBy(*by)).alias("n"),
    )
    rank = F.col("_index") + F.col("_offset")
    return join_group_stats(indexed_df, offsets, [*by, RANGE_PARTITION_COLUMN]).select(
        *rows.columns, rank.alias("rank"), "n"
    )


def with_running_totals(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``, including the current row, and the group's ``total_<column>``."""
    partial_sums = materialize(
        range_partition(rows, order, by).withColumns(
            {
                f"_partial_{name}": running_sum_within_partition(name, order, by)
                for name in columns
            }
        )
    )
    partition_totals = partial_sums.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = partition_totals.select(
        *by,
        RANGE_PARTITION_COLUMN,
        *[
            sum_of_preceding_partitions(name, by).alias(f"_offset_{name}")
            for name in columns
        ],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"total_{name}")
            for name in columns
        ],
    )
    running_totals = [
        (F.col(f"_offset_{name}") + F.col(f"_partial_{name}")).alias(f"running_{name}")
        for name in columns
    ]
    return join_group_stats(
        partial_sums, offsets, [*by, RANGE_PARTITION_COLUMN]
    ).select(*rows.columns, *running_totals, *[f"total_{name}" for name in columns])


def build_label_encoding(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Map a column's distinct strings to 0-based codes in code point order, at any cardinality."""
    labels = rows.select(input_col).dropna().distinct()
    local_labels = collect_if_small(labels)
    if local_labels is None:
        return with_rank(labels, [input_col]).select(
            input_col, (F.col("rank") - 1).cast(INT).alias(output_col)
        )
    label_codes = [
        (label, code)
        for code, label in enumerate(sorted(local_labels[input_col].to_pylist()))
    ]
    return create_local_df(
        rows.sparkSession, label_codes, build_schema(labels.schema, **{output_col: INT})
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] | Column
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting first.

    Rows that tie on key and order must be exact duplicates. This is an aggregation, so each task
    reduces a hot key to one row before the shuffle, and unused columns are pruned from the scan.
    If the order is a single non-null numeric column and no string columns are retained, Spark uses
    hash aggregation instead of sort aggregation.
    """
    sort_key = order if isinstance(order, Column) else F.struct(*order)
    latest_values = [
        F.max_by(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)
