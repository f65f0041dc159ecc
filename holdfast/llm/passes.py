"""Apply a lookup table to every row of a corpus by broadcasting it in blocks of bounded size.

The corpus is never shuffled. A lookup table that fits in one block costs a single narrow pass, and
a larger one costs one pass per block instead of being rejected.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.llm.frames import settle


def iter_row_blocks(
    lookup_df: DataFrame, size_col: Column, block_size: int
) -> Iterator[list[Row]]:
    """Stream rows in one or more blocks, each exceeding ``block_size`` by less than one row."""
    block, current_size = [], 0
    for row, row_size in lookup_df.select(F.struct("*"), size_col).toLocalIterator():
        if current_size >= block_size:
            yield block
            block, current_size = [], 0
        block.append(row)
        current_size += row_size
    yield block


def fold_blocks(
    df: DataFrame,
    blocks: Iterable,
    apply_block: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast each block and apply it to ``df`` in turn.

    Checkpointing between passes means that workers need only one block at a time.
    """
    sc = df.sparkSession.sparkContext
    for index, block in enumerate(blocks):
        df = apply_block(settle(df) if index else df, sc.broadcast(block))
    return df
