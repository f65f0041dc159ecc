"""Size-checked collect, broadcast and join helpers for statistics and lookup tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.numeric import ColumnOrName

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it is too large to broadcast."""
    table = df.limit(max_rows + 1).toArrow()
    return (
        None
        if table.num_rows > max_rows or table.nbytes > MAX_BROADCAST_BYTES
        else table
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the row and byte limits.

    The rows collected for the size check are reused, so a small input is computed once. A larger
    one is returned unchanged for a shuffle join, where adaptive query execution handles skew.
    """
    table = collect_if_small(df, max_rows)
    if table is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``stats``, which has one row per group, to ``df``.

    The join is null-safe. Without ``by``, the single row of statistics is added as a scalar
    subquery, which avoids a join and a shuffle.
    """
    stat_columns = [name for name in stats.columns if name not in by]
    if not by:
        stats_struct = stats.select(F.struct(*stat_columns)).scalar()
        return df.withColumn("_statistics", stats_struct).select(
            *df.columns, "_statistics.*"
        )
    key_aliases = {name: f"_key_{name}" for name in by}
    lookup = broadcast_if_small(stats.withColumnsRenamed(key_aliases))
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup, join_condition, "left").select(*df.columns, *stat_columns)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, avoiding Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_row_number(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Prepend a ``row_no`` column to a small aggregated report.

    The window is unpartitioned, so use ``ranking.with_rank`` for tables that grow with the data.
    """
    return report.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
