"""Assemble and partition training data for MLlib's iterative algorithms."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from holdfast.errors import UnusableDataError
from holdfast.runtime import materialize

# Training runs hundreds of short jobs. Below the minimum, task launch overhead exceeds the run
# time; above the maximum, cached partitions become too large.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 2_000_000
# Target partition count within those bounds, unless the caller overrides it.
DEFAULT_TRAINING_TASKS = 8


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Return an assembler that builds the ``features`` vector, converting nulls to NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def build_training_vectors(
    df: DataFrame,
    features: Sequence[str],
    *extra_cols: str,
    spread: int = DEFAULT_TRAINING_TASKS,
) -> DataFrame:
    """Materialize feature vectors and ``extra_cols``, partitioned and sorted by ``member_no``.

    MLlib samples by row position. The partitioning depends only on the data and ``spread`` (the
    target partition count), so a seeded fit is reproducible on any cluster, even if lost
    partitions are recomputed during training.
    """
    row_count = df.count()
    if not row_count:
        raise UnusableDataError("There are no complete members to train on")
    num_partitions = max(
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
        min(spread, math.ceil(row_count / _MIN_ROWS_PER_TASK)),
    )
    partitioned_df = df.repartition(num_partitions, "member_no").sortWithinPartitions(
        "member_no"
    )
    return materialize(
        build_assembler(features)
        .transform(partitioned_df)
        .select("features", *extra_cols)
    )
