"""DataFrame utilities shared by the text operators."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.runtime import materialize

# Bytes of text per batch in a Python worker. Processing needs about 40 times as much memory.
BATCH_BYTES = 4 * 2**20
# For operators that store several numbers per word, or a large cache alongside the batch.
SMALL_BATCH_BYTES = 2**20

# Bloom filter size in 64-bit words; about 12 MB when broadcast.
_BLOOM_FILTER_WORDS = 2**18
_STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This rule lets a query finish with stages still running, whose tasks would then wait on
    # deleted shuffle files.
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
}


def add_source_to_worker_path(spark: SparkSession) -> None:
    """Add the source checkout to the workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


class WorkerLocal:
    """Broadcastable wrapper that lazily creates a large object, ``built``, once per Python worker.

    Unlike a global cache, it is freed with the broadcast when the worker moves to another job.
    """

    def __init__(self, factory: Callable, *args: object) -> None:
        self._build = factory
        self._arguments = args

    @cached_property
    def built(self) -> object:
        return self._build(*self._arguments)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into batches small enough for a worker to process."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same names.

    Expanding the struct with a generator prevents a downstream filter from evaluating it again.
    """
    return df.select(
        *map(_quoted_col, df.drop(*field_names).columns), F.inline(F.array(struct_col))
    )


def select_columns_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df``, in the same order."""
    return df.select(*map(_quoted_col, reference_df.columns))


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    output_ddl: str,
    compute: Callable[..., Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, which ``compute`` derives from Arrow arrays.

    Only ``input_cols`` are serialized to Python. If the first is a string column, ``compute``
    receives batches bounded by its size in bytes.
    """
    add_source_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            is_text = arrays[0].type in (pa.string(), pa.large_string())
            for chunk in (
                iter_text_batches(arrays[0], batch_bytes) if is_text else [slice(None)]
            ):
                results = compute(*[array[chunk] for array in arrays])
                output_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(input_cols)]
    )
    return with_struct_fields(
        df, F.arrow_udf(process_batches, schema)(input_struct), schema.names
    )


def left_join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have at most one row per key.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression over ``df``. The join is
    null-safe, and the columns of ``df`` may have any names.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    keyed_df = df.select(
        F.struct("*").alias("_row"),
        *[join_keys[name].alias(name) for name in join_keys],
    )
    join_conditions = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"found.{name}")) for name in join_keys
    ]
    joined_df = keyed_df.alias("own").join(
        lookup_df.alias("found"), join_conditions, "left"
    )
    passthrough_cols = [
        F.col("_row")[name].alias(name) for name in df.drop(*value_cols).columns
    ]
    return joined_df.select(*passthrough_cols, *value_cols)


def bloom_prefilter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` to reduce the shuffle of a later join.

    Uses a fixed-size Bloom filter over the first column of ``keys_df``. There are no false
    negatives, but the false positive rate rises as the filter fills.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(value), F.lit(64 * _BLOOM_FILTER_WORDS))
        one = F.lit(1).cast("long")
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", one, bit_index % 64
        )

    word_index, mask = hash_to_word_and_mask(keys_df[0])
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = hash_to_word_and_mask(key)
    is_set = (bloom_df["_word"] == word_index) & (
        bloom_df["_bits"].bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bloom_df), is_set, "semi")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for joining back to a DataFrame that may have skewed keys.

    Adaptive execution splits a skewed partition only when both sides come directly from a shuffle.
    This coalesce merges no partitions, but discards the aggregate's known partitioning by key.
    """
    return aggregated_df.coalesce(2**30)


@contextmanager
def job_step(spark: SparkSession) -> Iterator[None]:
    """Force skew-join optimization for DataFrames created and executed in this context.

    Spark also deletes their shuffle files immediately, so peak disk usage is that of the job's
    largest step rather than the sum of all steps.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in _STEP_OPTIONS}
    for option in _STEP_OPTIONS.items():
        spark.conf.set(*option)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a single ``job_step``, checkpointing it to the shared directory."""
    with job_step(df.sparkSession):
        return materialize(df.select("*"))
