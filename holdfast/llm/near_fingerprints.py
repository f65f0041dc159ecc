"""Find 64-bit fingerprints within a given Hamming distance of each other (Manku et al., 2007).

When the bits are split into blocks, two near-duplicate fingerprints differ in at most ``radius``
blocks and match in the rest. Each combination of matching blocks defines a mask, and fingerprints
are compared only if their masked bits are equal. The number of blocks and the splitting of
oversized buckets affect the cost, but never which neighbours are found.
"""

import random
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import settle
from holdfast.llm.simhash import FINGERPRINT_BITS
from holdfast.operators.small_tables import MAX_BROADCAST_ROWS

MAX_BUCKET_SIZE = 512

_TARGET_BUCKET_SIZE = 64


def _build_block_masks(bits: list[int], n_blocks: int, n_matching: int) -> list[int]:
    """Return a signed bit mask for each combination of ``n_matching`` blocks."""
    blocks = [
        sum(1 << bit for bit in bits[block::n_blocks]) for block in range(n_blocks)
    ]
    unsigned_masks = map(sum, combinations(blocks, n_matching))
    return [
        mask - 2**FINGERPRINT_BITS if mask >> FINGERPRINT_BITS - 1 else mask
        for mask in unsigned_masks
    ]


def _choose_initial_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return the fewest masks that keep buckets small for ``n_fingerprints`` random fingerprints.

    At radius 3 this gives 4 masks for up to four million fingerprints, and 20 for up to 270 billion.
    """
    for n_matching in count(1):
        if n_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (
            FINGERPRINT_BITS * n_matching / (n_matching + radius)
        ):
            return _build_block_masks(
                list(range(FINGERPRINT_BITS)), n_matching + radius, n_matching
            )


def _bucket_key(prefix: str = "") -> Column:
    mask = F.col(f"{prefix}mask")
    return F.xxhash64(mask, F.col(f"{prefix}print").bitwiseAND(mask))


def _assign_buckets(fingerprints_df: DataFrame, masks: list[int]) -> DataFrame:
    """OR each row's ``mask`` with each of ``masks``, and add the resulting ``bucket`` key."""
    combined_mask = F.explode(
        F.array(*[F.col("mask").bitwiseOR(F.lit(mask)) for mask in masks])
    )
    return fingerprints_df.select("print", combined_mask.alias("mask")).withColumn(
        "bucket", _bucket_key()
    )


def _is_within_radius(left: Column, right: Column, radius: int) -> Column:
    return F.bit_count(left.bitwiseXOR(right)) <= radius


def _is_neighbour(left: Column, right: Column, radius: int) -> Column:
    return _is_within_radius(left, right, radius) & (left != right)


def build_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Bucket distinct ``print`` values so that every pair within ``radius`` shares a ``bucket``.

    Buckets larger than ``bucket_size`` are split recursively with additional masks. Fingerprints
    are compared only after all splitting, and those with no neighbour in a bucket are dropped from it.
    """
    pending_df = fingerprints_df.select(
        "print", F.lit(0).cast("long").alias("mask")
    ).dropna()
    masks = _choose_initial_masks(fingerprints_df.count(), radius)
    small_bucket_dfs = []
    for level in count():
        bucketed_df = _assign_buckets(pending_df, masks)
        # With all mask bits set, a bucket contains only one distinct fingerprint.
        bucket_sizes_df = bucketed_df.filter("mask != -1").groupBy("bucket").count()
        oversized_df = settle(
            bucket_sizes_df.filter(F.col("count") > max(bucket_size, radius + 1))
        )
        if not (n_oversized := oversized_df.count()):
            break
        if n_oversized <= MAX_BROADCAST_ROWS:
            oversized_df = F.broadcast(oversized_df)
        small_bucket_dfs.append(bucketed_df.join(oversized_df, "bucket", "anti"))
        pending_df = settle(
            bucketed_df.join(oversized_df, "bucket", "semi").drop("bucket").distinct()
        )
        masks = _build_block_masks(
            random.Random(level).sample(range(FINGERPRINT_BITS), FINGERPRINT_BITS),
            radius + 1,
            1,
        )

    # Both join sides reuse one shuffle. It carries masks, which compress far better than bucket hashes.
    members_df = reduce(DataFrame.unionByName, small_bucket_dfs, bucketed_df).select(
        "print", "mask"
    )
    same_bucket = _bucket_key("own.") == _bucket_key("other.")
    is_neighbour = _is_neighbour(F.col("own.print"), F.col("other.print"), radius)
    matched_df = members_df.alias("own").join(
        members_df.alias("other"), same_bucket & is_neighbour, "semi"
    )
    return settle(matched_df.select("print", _bucket_key().alias("bucket")))


def find_hub_pairs(
    buckets_df: DataFrame, fingerprints_df: DataFrame, radius: int
) -> DataFrame:
    """Pair each ``print``, per bucket, with its highest-``count`` neighbour as ``other``.

    Every fingerprint with a neighbour gets a pair, but a dense cluster emits few of its possible pairs.
    """
    sorted_fingerprints = F.sort_array(
        F.collect_set(F.struct("count", "print")), asc=False
    )["print"]
    members_df = (
        buckets_df.join(fingerprints_df, "print")
        .groupBy("bucket")
        .agg(sorted_fingerprints.alias("members"))
    )

    def pair_with_hub(fingerprint: Column) -> Column:
        neighbours = F.filter(
            "members", lambda other: _is_neighbour(fingerprint, other, radius)
        )
        return F.struct(fingerprint.alias("print"), F.get(neighbours, 0).alias("other"))

    return (
        members_df.select(F.inline(F.transform("members", pair_with_hub)))
        .dropna()
        .distinct()
    )


def join_buckets(df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Join each row to every ``bucket`` of its ``print``, plus one bucket for exact matches."""
    return buckets_df.join(df, "print").unionByName(
        df.withColumn("bucket", F.col("print"))
    )


def join_multi_group_buckets(
    df: DataFrame, buckets_df: DataFrame, radius: int
) -> DataFrame:
    """Return the ``join_buckets`` rows that have a row of another ``group`` within ``radius``."""
    group_ranges_df = df.groupBy("print").agg(
        F.min("group").alias("low"), F.max("group").alias("high")
    )
    bucketed_df = join_buckets(group_ranges_df, buckets_df)
    is_cross_group = F.expr(
        "own.bucket = other.bucket AND (own.low < other.high OR other.low < own.high)"
    )
    within_radius = _is_within_radius(F.col("own.print"), F.col("other.print"), radius)
    multi_group_df = bucketed_df.alias("own").join(
        bucketed_df.alias("other"), within_radius & is_cross_group, "semi"
    )
    return settle(df.join(multi_group_df.select("print", "bucket"), "print"))


def find_cross_group_pairs(
    left_df: DataFrame, right_df: DataFrame, radius: int
) -> DataFrame:
    """Join rows in the same ``bucket`` whose ``print`` is within ``radius`` and ``group`` differs.

    The columns of ``right_df`` are prefixed with ``other_``.
    """
    right_df = right_df.toDF(*[f"other_{name}" for name in right_df.columns])
    is_cross_group = (F.col("bucket") == F.col("other_bucket")) & (
        F.col("group") != F.col("other_group")
    )
    return left_df.join(
        right_df,
        _is_within_radius(F.col("print"), F.col("other_print"), radius)
        & is_cross_group,
    )
