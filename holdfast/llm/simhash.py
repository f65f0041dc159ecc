"""64-bit SimHash fingerprints of word sequences (Charikar, 2002), using only SQL functions.

Each fingerprint bit is the weighted majority vote of that bit across the word hashes. Spark
interprets higher-order functions, so the votes are summed in an aggregation, which supports
codegen, with the counters for several bit positions packed into each integer.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

FINGERPRINT_BITS = 64

# A word's weight is its length capped at this value, so short, ubiquitous words contribute little.
_MAX_WEIGHT = 8
# Words up to this length are hashed with the next word; otherwise all long texts would look alike.
_SHORT_WORD_LENGTH = 3
# Votes for this many words are pre-aggregated in byte counters, so the aggregation sees far fewer
# rows. A larger value makes the generated method too long for the JVM to compile.
_WORDS_PER_ROW = 6
_BYTE_LSB_MASK = 0x0101010101010101
# Each sum packs the counters for two bit positions into its halves, enough for a gigabyte of words.
_LANES = FINGERPRINT_BITS // 2
_HALF_LSB_MASK = 1 << _LANES | 1
_CARRY_BIT = _LANES - 2
# A word code stores the hash in these low bits and the weight in the bits above.
_CODE_BITS = 28


def word_code(word: Column) -> Column:
    """Encode a word's weight and hash as an integer half the size of a 64-bit hash."""
    weight = F.least(F.octet_length(word), F.lit(_MAX_WEIGHT))
    return F.shiftleft(weight, _CODE_BITS).bitwiseOR(
        F.hash(word).bitwiseAND(2**_CODE_BITS - 1)
    )


def _compute_bit_votes(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the total ``weight`` and the weighted votes per bit for each chunk of ``words``.

    The votes for bit ``8 * byte + bit`` are stored in that byte of ``votes_<bit>``.
    """
    chunk_starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(_WORDS_PER_ROW))
    # explode_outer stops Spark from inferring a filter that would re-evaluate the words.
    df = df.withColumn(
        "start", F.explode_outer(F.when(F.size("words") > 0, chunk_starts))
    )

    def add_columns(prefix: str, exprs: Iterable[Column]) -> list[Column]:
        """Add each expression as its own column so that it is evaluated only once."""
        nonlocal df
        columns = {f"{prefix}_{i}": expr for i, expr in enumerate(exprs)}
        df = df.withColumns(columns)
        return list(map(F.col, columns))

    chunk_words = (
        F.get("words", F.col("start") + offset) for offset in range(_WORDS_PER_ROW + 1)
    )
    is_encoded = df.schema["words"].dataType.elementType == IntegerType()
    words = add_columns(
        "word",
        (F.coalesce(word, F.lit(0 if is_encoded else "")) for word in chunk_words),
    )
    hashes = add_columns("hash", map(F.xxhash64, words))
    lengths = (
        F.shiftrightunsigned(word, _CODE_BITS) if is_encoded else F.octet_length(word)
        for word in words[:-1]
    )
    weights = add_columns(
        "weight", (F.least(length, F.lit(_MAX_WEIGHT)) for length in lengths)
    )
    features = add_columns(
        "feature",
        (
            F.when(weight > _SHORT_WORD_LENGTH, word_hash).otherwise(
                F.xxhash64(word_hash, next_hash)
            )
            for weight, (word_hash, next_hash) in zip(weights, pairwise(hashes))
        ),
    )

    def sum_votes(bit: int) -> Column:
        feature_bits = (
            F.shiftright(feature, bit).bitwiseAND(_BYTE_LSB_MASK)
            for feature in features
        )
        return sum(map(mul, feature_bits, weights)).alias(f"votes_{bit}")

    return df.select(
        *key_columns, sum(weights).alias("weight"), *map(sum_votes, range(8))
    )


def compute_simhashes(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key columns and fingerprint (``print``) of each row with non-empty ``words``.

    ``words`` may hold strings or word codes. Rows with equal keys must be duplicates and collapse
    into one row. Partition the input by a subset of the key columns first to avoid shuffling the
    vote counts.
    """
    low_byte_mask = 0xFF * _HALF_LSB_MASK
    lane_sums = [
        F.expr(
            f"sum(shiftright(votes_{lane % 8}, {lane - lane % 8}) & {low_byte_mask}) AS lane_{lane}"
        )
        for lane in range(_LANES)
    ]
    vote_counts = (
        _compute_bit_votes(df, key_columns)
        .groupBy(*key_columns)
        .agg(F.sum("weight").alias("total"), *lane_sums)
    )
    # Adding this bias to a counter sets the carry bit if and only if it exceeds half the total.
    bias = F.expr(f"({2**_CARRY_BIT - 1} - total div 2) * {_HALF_LSB_MASK}")
    majority_bits = [
        f"shiftleft(shiftright(lane_{lane} + lift, {_CARRY_BIT}) & {_HALF_LSB_MASK}, {lane})"
        for lane in range(_LANES)
    ]
    with_bias = vote_counts.filter("total > 0").withColumn("lift", bias)
    return with_bias.select(
        *key_columns, F.expr(" | ".join(majority_bits)).alias("print")
    )
