"""Candidate generation for an edit-similarity self-join on word sequences, using only SQL functions.

An edit breaks at most three trigrams, so similar sequences share some of their rarest trigrams
under any global ordering (prefix filtering; Chaudhuri et al., 2006). The ordering is derived from
corpus word counts. It affects the number of false positives but never causes false negatives.

Sequences that share a key form a bucket (the ``circle`` column). Stock phrases are more frequent
than their word counts suggest, so sequences with many keys in large buckets are rekeyed using exact
trigram counts. If a bucket is still large, its members must also share one of the rarest words in
that bucket. Each member first looks for a single edge to each of the bucket's largest groups, and
only members that remain disconnected are paired.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components, with_component_root
from holdfast.llm.frames import (
    prepare_skew_join_lookup,
    bind_once,
    bloom_prefilter,
    settle,
)
from holdfast.llm.word_edits import allowed_edits, is_within, spelt

# Number of hash slots used to count word frequencies.
_SLOTS = 2**16
# A key stores the n-gram hash in these low bits and the frequency of its words in the bits above.
_HASH_BITS = 48
# Shuffled keys use this many bits more than needed to index all words, and at least five bytes.
_SPARE_HASH_BITS = 10
_MIN_KEY_BITS = 40
_WORDS_PER_TASK = 2_000_000
# Longer sequences get extra keys and must share that many more, which filters out matches caused
# by chance or by a stock phrase.
_WORDS_PER_SPARE_KEY = 8
_MAX_SPARE_KEYS = 8
# Up to this bucket size, comparing against the bucket leader first saves no work.
_FEW_SHARERS = 4
# Up to this bucket size, generating all pairs is cheaper than looking up the members' words.
_SMALL_CIRCLE = 16
# Number of largest groups per key to probe for a single edge. Other groups are paired exhaustively.
_SEARCHED_GROUPS = 3
# Ranking a word within a bucket costs about as much as comparing this many pairs of sketches.
_PAIRS_PER_WORD = 64
# Size of each bucket's top-word list. Below 1000, each task computes its local top-k first.
_LISTED_WORDS = 960
# Each word sets one bit in these columns, so a bit set in only one sequence implies an edit.
_BITMAP = [f"bits_{part}" for part in range(8)]


def commonness(words: DataFrame) -> list[int]:
    """Return the word count per hash slot, given a column of word hashes."""
    counts = [0] * _SLOTS
    for slot, count in words.groupBy(words[0].bitwiseAND(_SLOTS - 1)).count().collect():
        counts[slot] = count
    return counts


def _ngram_size(percent: int) -> int:
    """Return the n-gram size: three, or less if the allowed edits could break every trigram."""
    return min(3, 100 // max(100 - percent, 1))


def _max_broken_ngrams(n_words: Column, percent: int) -> Column:
    """Return the maximum number of n-grams that the allowed edits can break.

    A longer match allows more edits, but each inserted word breaks one fewer n-gram.
    """
    return F.floor(
        n_words.cast("long") * (_ngram_size(percent) * (100 - percent)) / 100
    )


def _min_overlap_with_longer(n_words: Column, percent: int) -> Column:
    """Return the minimum number of keys shared with a similar sequence at least as long."""
    target_overlap = (
        F.least(F.floor(n_words / _WORDS_PER_SPARE_KEY), F.lit(_MAX_SPARE_KEYS)) + 1
    )
    return F.least(
        target_overlap,
        n_words + (_ngram_size(percent) - 1) - _max_broken_ngrams(n_words, percent),
    )


def _min_overlap(n_words: Column, percent: int) -> Column:
    """Return the minimum number of keys shared with any similar sequence."""
    return _min_overlap_with_longer(
        F.ceil(n_words.cast("long") * percent / 100), percent
    )


def _prefix_length(n_words: Column, percent: int) -> Column:
    return _max_broken_ngrams(n_words, percent) + _min_overlap_with_longer(
        n_words, percent
    )


def _meets_threshold(kept: Column, n_words: Column, percent: int) -> Column:
    return kept.cast("long") * 100 >= n_words.cast("long") * percent


def _disambiguate_repeats(keys: Column) -> Column:
    """Make sorted keys distinct by adding each duplicate's occurrence index to its value."""

    def expand_runs(run_starts: Column) -> Column:
        def expand_run(start: Column, run_index: Column) -> Column:
            stop = F.coalesce(F.get(run_starts, run_index + 1), F.size(keys))
            return F.sequence(keys[start], keys[start] + (stop - start - 1))

        return F.flatten(F.transform(run_starts, expand_run))

    indices = F.sequence(F.lit(0), F.size(keys) - 1)
    run_starts = F.filter(indices, lambda i: ~keys[i].eqNullSafe(F.get(keys, i - 1)))
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, bind_once(run_starts, expand_runs)).otherwise(keys)


def _postings(
    df: DataFrame, n_keys: Column, total_words: int, percent: int
) -> DataFrame:
    """Return the ``n_keys`` smallest n-gram keys in the ``padded`` words of each ``id``."""

    def extend_key(key: Column, word: Column) -> Column:
        key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
        # Spark only sorts an array without boxing if its elements are non-nullable.
        return F.coalesce((key + word).bitwiseXOR(key_hash), F.lit(0))

    n_ngrams = F.col("n_words") + (_ngram_size(percent) - 1)
    shifted_words = (
        F.slice("padded", offset + 1, n_ngrams)
        for offset in range(_ngram_size(percent))
    )
    keys = reduce(
        lambda keys, words: F.zip_with(keys, words, extend_key), shifted_words
    )
    prefixes = df.select(
        "id", F.slice(F.sort_array(keys), 1, n_keys.cast("int")).alias("keys")
    )
    # Keep this outside the generator, where Spark would interpret it instead of using codegen.
    disambiguated = prefixes.withColumn("keys", _disambiguate_repeats(F.col("keys")))
    # explode_outer stops Spark from inferring a filter that would re-evaluate the keys.
    postings = disambiguated.select("id", F.explode_outer("keys").alias("key"))

    # This is the largest shuffle, so drop unneeded key bits to improve compression.
    key_bits = min(max(total_words.bit_length() + _SPARE_HASH_BITS, _MIN_KEY_BITS), 64)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    truncated = postings.select(F.shiftleft("key", 64 - key_bits).alias("key"), "id")
    return truncated.repartition(
        max(shuffle_partitions, total_words // _WORDS_PER_TASK), "key"
    )


def _pad_words(df: DataFrame, words: Column, pad_value: int, percent: int) -> DataFrame:
    padding = F.array_repeat(F.lit(pad_value).cast("long"), _ngram_size(percent) - 1)
    padded = F.concat(padding, words, padding).alias("padded")
    return df.select("id", F.size("words").alias("n_words"), padded)


def select_rarest_keys(
    df: DataFrame, slot_counts: list[int], percent: int
) -> DataFrame:
    """Return a ``key`` row for each of the rarest n-grams in the ``words`` of each ``id``."""
    log_counts = [(count**2).bit_length() for count in slot_counts]
    frequency_levels = F.split(F.lit(",".join(map(str, log_counts))), ",").cast(
        "array<long>"
    )

    def add_frequency_level(word: Column) -> Column:
        return (
            F.shiftleft(frequency_levels[word.bitwiseAND(_SLOTS - 1)], _HASH_BITS)
            + word
        )

    editable = df.filter(
        _meets_threshold(F.size("words"), F.size("words") + 1, percent)
    )
    padded = _pad_words(
        editable,
        F.transform("words", add_frequency_level),
        max(log_counts) << _HASH_BITS,
        percent,
    )
    return _postings(
        padded, _prefix_length(F.col("n_words"), percent), sum(slot_counts), percent
    )


def build_key_buckets(
    postings: DataFrame, lengths: DataFrame, percent: int
) -> DataFrame:
    """Return the buckets (``circle``) of each ``id`` that shares enough keys to have a match.

    Keys shared by the same set of ids collapse into one row per id, counted in ``n_keys``. Each row
    also has the id's columns from ``lengths``, the bucket size ``n_sharers``, and the bucket's
    ``first`` and ``shortest`` members.
    """
    key_window, id_window, bucket_window = map(
        Window.partitionBy, ("key", "id", "circle")
    )
    shared_postings = postings.withColumn(
        "count", F.count("*").over(key_window)
    ).filter("count > 1")
    bucketed = shared_postings.select(
        F.bit_xor(F.xxhash64("id")).over(key_window).alias("circle"), "id"
    )
    members = (
        bucketed.repartition("id")
        .groupBy("id", "circle")
        .agg(F.count("*").alias("n_keys"))
    )
    with_lengths = settle(members).join(lengths, "id")
    min_overlap = _min_overlap(F.col("n_words"), percent)
    candidates = with_lengths.withColumn(
        "hopeful", F.sum("n_keys").over(id_window) >= min_overlap
    ).filter("hopeful")
    member = F.struct("id", "n_words")
    bucket_stats = {
        "n_sharers": F.count("*").over(bucket_window),
        "first": F.min(member).over(bucket_window),
        "shortest": F.min_by(member, F.struct("n_words", "id")).over(bucket_window),
    }
    return settle(
        candidates.drop("hopeful").withColumns(bucket_stats).filter("n_sharers > 1")
    )


def join_sequences(df: DataFrame, sequences: DataFrame) -> DataFrame:
    """Join ``sequences`` on ``id``, using a Bloom filter to avoid shuffling most unmatched rows."""
    return df.join(bloom_prefilter(sequences, F.col("id"), df.select("id")), "id")


def find_leader_pairs(circles: DataFrame, percent: int) -> DataFrame:
    """Pair each ``id`` with the bucket leaders covering most of its keys, to connect large clusters.

    A bucket's leaders are its first and shortest members: edited copies tend to be similar to the
    first, and quotations of a passage to the shortest.
    """
    first = F.when(F.col("n_sharers") > _FEW_SHARERS, F.col("first"))
    shortest = F.when(F.col("n_sharers") > _SMALL_CIRCLE, F.col("shortest"))
    with_leaders = circles.select(
        "*", F.posexplode(F.array(first, shortest)).alias("kind", "leader")
    )
    min_length, max_length = (
        func("n_words", "leader.n_words") for func in (F.least, F.greatest)
    )
    length_filtered = with_leaders.filter("id != leader.id").filter(
        _meets_threshold(min_length, max_length, percent)
    )
    pair_columns = [
        "id",
        "kind",
        F.col("leader.id").alias("other_id"),
        min_length.alias("n_words"),
    ]
    overlaps = length_filtered.groupBy(*pair_columns).agg(
        F.sum("n_keys").alias("n_keys")
    )
    candidates = overlaps.filter(
        F.col("n_keys") >= _min_overlap_with_longer(F.col("n_words"), percent)
    )
    best_leader = F.max(F.struct("n_keys", "other_id"))["other_id"].alias("other_id")
    return settle(
        candidates.groupBy("id", "kind").agg(best_leader).drop("kind").distinct()
    )


def _filter_multi_group_buckets(circles: DataFrame, percent: int) -> DataFrame:
    """Keep buckets that span multiple groups, for each ``id`` with enough keys in such buckets.

    ``n_large`` counts how many of those keys are in large buckets.
    """
    id_window = Window.partitionBy("id")
    min_group, max_group = (
        func("group").over(Window.partitionBy("circle")) for func in (F.min, F.max)
    )
    multi_group = circles.withColumn("mixed", min_group < max_group).filter("mixed")
    n_large_bucket_keys = F.when(
        F.col("n_sharers") > _SMALL_CIRCLE, F.col("n_keys")
    ).otherwise(0)
    columns = {
        "hopeful": F.sum("n_keys").over(id_window)
        >= _min_overlap(F.col("n_words"), percent),
        "n_large": F.sum(n_large_bucket_keys).over(id_window),
    }
    candidates = multi_group.withColumns(columns).filter("hopeful")
    return settle(candidates.drop("mixed", "hopeful", "first", "shortest"))


def _recounted(circles: DataFrame, sequences: DataFrame, percent: int) -> DataFrame:
    """Rebuild buckets for the members of ``circles`` using exact n-gram counts."""
    members = settle(circles.select("id", "group", "n_words").distinct())
    total_words = members.agg(F.sum("n_words")).first()[0] or 0
    padded = _pad_words(join_sequences(members, sequences), F.col("words"), 0, percent)
    postings = _postings(padded, F.size("padded"), total_words, percent)
    with_counts = postings.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("count"), "key"))
    ranked = (
        with_counts.filter("count > 1").withColumn("rank", rank).join(members, "id")
    )
    suffix_length = (
        F.col("n_words")
        + (_ngram_size(percent) - 1)
        - _prefix_length(F.col("n_words"), percent)
    )
    return build_key_buckets(
        ranked.filter(F.col("rank") > suffix_length).select("key", "id"),
        members,
        percent,
    )


def _filter_multi_group_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` spans multiple groups, flagging the largest group as ``main``."""
    key_window = Window.partitionBy("key")
    group_size = F.count("*").over(Window.partitionBy("key", "group"))
    largest_group = F.max(F.struct("size", "group")).over(key_window)
    columns = {
        "main": F.col("group") == largest_group["group"],
        "n_outside": F.count("*").over(key_window) - largest_group["size"],
    }
    flagged = df.repartition("key").withColumn("size", group_size).withColumns(columns)
    return flagged.filter("n_outside > 0").drop("size")


def _bits(part: int) -> Column:
    set_bit_sql = f"if(word & {64 * (len(_BITMAP) - 1)} = {64 * part}, bits | 1L << (word & 63), bits)"
    return F.expr(f"aggregate(bag, 0L, (bits, word) -> {set_bit_sql})").alias(
        _BITMAP[part]
    )


def _with_sketches(df: DataFrame) -> DataFrame:
    """Add the columns used to compare ``words``. ``bag`` holds one hash per word occurrence."""
    occurrences = bind_once(
        F.sort_array("words").cast("array<long>"), _disambiguate_repeats
    )
    bag = F.transform(occurrences, lambda word: F.hash(word))
    with_bags = df.withColumns({"bag": bag, "spelt": spelt(F.col("words"))})
    return settle(with_bags.select("*", *map(_bits, range(len(_BITMAP)))))


def _split_by_rarest_words(members: DataFrame, percent: int) -> DataFrame:
    """Split each ``key`` by the ``words`` that are rarest among its ids.

    ``kept`` is the maximum number of words an ``id`` can share with another if the given word is
    the rarest they have in common. A key's most frequent words, such as those of a quoted passage,
    are joined to its ids as a single array; only the remaining words are looked up individually.
    A row is emitted only for words whose ``kept`` meets the threshold.
    """
    shifted_words = F.transform(
        F.sort_array("words"), lambda word: F.shiftleft(word.cast("long"), 32)
    )
    member_words = settle(
        members.select(
            "key", "id", bind_once(shifted_words, _disambiguate_repeats).alias("words")
        )
    )
    word_counts = (
        member_words.select("key", F.explode("words").alias("word"))
        .groupBy("key", "word")
        .count()
    )
    shared_words = settle(word_counts.filter("count > 1"))
    frequency_order = [F.desc("count"), "word"]
    rank = F.row_number().over(Window.partitionBy("key").orderBy(frequency_order))
    top_words = shared_words.withColumn("rank", rank).filter(
        F.col("rank") <= _LISTED_WORDS
    )
    top_word_array = F.sort_array(F.collect_list(F.struct("rank", "word")))[
        "word"
    ].alias("listed")
    top_word_lookup = prepare_skew_join_lookup(
        top_words.groupBy("key").agg(top_word_array)
    )

    min_kept = (
        F.ceil(F.size("words").cast("long") * percent / 100).cast("int").alias("fewest")
    )
    common_words = F.array_intersect("listed", "words").alias("common")
    rare_words = F.array_except("words", "listed").alias("others")
    split_words = settle(
        member_words.join(top_word_lookup, "key").select(
            "key", "id", min_kept, common_words, rare_words
        )
    )
    common_tail = F.posexplode(F.slice("common", F.col("fewest"), _LISTED_WORDS)).alias(
        "place", "word"
    )
    common_postings = split_words.select("*", common_tail).withColumn(
        "kept", F.col("fewest") + F.col("place")
    )
    rare_postings = split_words.select(
        "key",
        "id",
        "fewest",
        F.size("common").alias("n_common"),
        F.explode("others").alias("word"),
    )
    kept = F.col("n_common") + F.row_number().over(
        Window.partitionBy("key", "id").orderBy(frequency_order)
    )
    ranked_postings = rare_postings.join(
        prepare_skew_join_lookup(shared_words), ["key", "word"]
    ).withColumn("kept", kept)
    columns = F.xxhash64("key", "word").alias("key"), "id", "kept"
    return common_postings.select(*columns).union(
        ranked_postings.filter("kept >= fewest").select(*columns)
    )


def _merge_overlapping_buckets(circles: DataFrame) -> DataFrame:
    """Merge overlapping buckets, such as those of one passage, using the largest as ``key``."""
    largest_per_id = F.max(F.struct("n_sharers", "circle")).over(
        Window.partitionBy("id")
    )
    merged_key = F.max("own").over(Window.partitionBy("circle"))["circle"].alias("key")
    return (
        circles.withColumn("own", largest_per_id)
        .select(merged_key, "id", "group", "n_words")
        .distinct()
    )


def _rekey_large_buckets(
    circles: DataFrame, sequences: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rekeyed ids and their sketches. Any two similar ids in a bucket share a ``key``.

    A bucket is split by word when that is cheaper than comparing its sketches. The break-even size
    is much lower if most members belong to no other bucket, because their sketches are then similar.
    """
    n_words = F.col("n_words")
    key_window = Window.partitionBy("key")
    prev_length, next_length = (
        func("n_words").over(key_window.orderBy("n_words")) for func in (F.lag, F.lead)
    )
    has_length_match = _meets_threshold(
        prev_length, n_words, percent
    ) | _meets_threshold(n_words, next_length, percent)
    merged = _merge_overlapping_buckets(circles).withColumn(
        "n_circles", F.count("*").over(Window.partitionBy("id"))
    )
    members = _filter_multi_group_keys(
        merged.withColumn("fits", has_length_match).filter("fits")
    )
    pairs_per_word = F.when(F.avg("n_circles").over(key_window) < 1.5, 1).otherwise(
        _PAIRS_PER_WORD
    )
    is_oversized = F.col("n_outside") > pairs_per_word * F.avg("n_words").over(
        key_window
    )
    members = settle(members.withColumn("crowded", is_oversized))
    sketches = _with_sketches(
        join_sequences(members.select("id", "group", "n_words").distinct(), sequences)
    )

    oversized = members.filter("crowded").join(sketches.select("id", "words"), "id")
    unsplit = members.filter("NOT crowded").select("key", "id", n_words.alias("kept"))
    rekeyed = unsplit.unionByName(_split_by_rarest_words(oversized, percent))
    return rekeyed.join(sketches.select("id", "group"), "id"), sketches.drop(
        "group", "words"
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _may_be_similar(percent: int) -> Column:
    """Check that every upper bound on a sketch pair's unedited words meets the threshold."""

    def bitmap_difference(left_prefix: str, right_prefix: str) -> Column:
        return sum(
            F.expr(f"bit_count({left_prefix}{name} & ~{right_prefix}{name})")
            for name in _BITMAP
        )

    def bag_difference(left_prefix: str, right_prefix: str) -> Column:
        return F.size(F.array_except(f"{left_prefix}bag", f"{right_prefix}bag"))

    upper_bounds = [F.least("kept", "other_kept")] + [
        F.col(f"{left_prefix}n_words") - difference(left_prefix, right_prefix)
        for difference in (bitmap_difference, bag_difference)
        for left_prefix, right_prefix in (("", "other_"), ("other_", ""))
    ]
    max_length = F.greatest("n_words", "other_n_words")
    return reduce(
        and_, (_meets_threshold(bound, max_length, percent) for bound in upper_bounds)
    )


def _link_to_largest_groups(
    df: DataFrame, sketches: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the components formed by edges to each key's largest groups, and the other groups' rows.

    The semi join stops at a row's first match, so a line that is similar to an entire cluster
    costs one comparison and one output row.
    """
    key_window = Window.partitionBy("key")
    group_size = F.count("*").over(Window.partitionBy("key", "group"))
    columns = {
        "rank": F.dense_rank().over(key_window.orderBy(F.desc("size"), "group")),
        "n_rows": F.count("*").over(key_window),
    }
    ranked = settle(
        df.repartition("key").withColumn("size", group_size).withColumns(columns)
    )
    is_target = (F.col("rank") <= _SEARCHED_GROUPS) & (F.col("n_rows") > _SMALL_CIRCLE)
    target_rows = ranked.filter(is_target)
    target_groups = target_rows.selectExpr(
        "key", "group AS target", "rank AS target_rank"
    ).distinct()
    probe_rows = ranked.join(prepare_skew_join_lookup(target_groups), "key").filter(
        "rank > target_rank"
    )

    max_edits = allowed_edits(F.greatest("n_words", "other_n_words"), percent)
    is_similar = is_within(F.col("spelt"), F.col("other_spelt"), max_edits)
    is_candidate = F.expr("key = other_key AND target = other_group") & _may_be_similar(
        percent
    )
    target_members = _with_other_prefix(target_rows.join(sketches, "id"))
    matched = probe_rows.join(sketches, "id").join(
        target_members, is_candidate & is_similar, "semi"
    )
    remaining = ranked.filter(~is_target).select(*df.columns)
    return connected_components(matched.select("group", "target")), remaining


def _join_across_groups(df: DataFrame, condition: Column) -> DataFrame:
    """Self-join rows with the same key and different groups, with the smaller id as ``id``.

    Rows of a key's largest group appear on only one side of the join, so they are never compared
    with each other.
    """
    is_unique_pair = F.expr("key = other_key AND (other_main OR group < other_group)")
    pairs = df.filter("NOT main").join(
        _with_other_prefix(df), is_unique_pair & condition
    )
    # Normalise the pair order, since which row is in the largest group can differ between keys.
    ordered_ids = {
        "id": F.least("id", "other_id"),
        "other_id": F.greatest("id", "other_id"),
    }
    return pairs.withColumns(ordered_ids)


def _find_small_bucket_pairs(circles: DataFrame, percent: int) -> DataFrame:
    """Return pairs of ids from different groups that meet the minimum key overlap."""
    members = circles.selectExpr(
        "circle AS key", "id", "group", "n_words", "n_keys", "n_large"
    )
    min_length, max_length = (
        func("n_words", "other_n_words") for func in (F.least, F.greatest)
    )
    pairs = _join_across_groups(
        settle(_filter_multi_group_keys(members)),
        _meets_threshold(min_length, max_length, percent),
    )
    n_shared = F.sum(F.least("n_keys", "other_n_keys")).alias("n_shared")
    n_large = F.max(F.least("n_large", "other_n_large")).alias("n_large")
    grouped_pairs = pairs.groupBy(
        "id", "other_id", _min_overlap_with_longer(min_length, percent).alias("needed")
    )
    overlaps = grouped_pairs.agg(n_shared, n_large)
    candidates = overlaps.filter(
        "n_shared + if(n_large < needed, n_large, 0) >= needed"
    )
    return candidates.select("id", "other_id")


def find_edges_and_candidates(
    circles: DataFrame, sequences: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges between groups and unverified candidates, as ``id``/``other_id`` pairs.

    Together they connect any two similar ids in ``circles`` that differ in ``group``. An id with
    too few keys in large buckets also shares a small bucket with each of its matches, so it is not
    rekeyed; its large-bucket keys are assumed to be shared instead.
    """
    is_large = F.col("n_sharers") > _SMALL_CIRCLE
    multi_group = _filter_multi_group_buckets(circles, percent)
    to_recount = multi_group.filter(
        F.col("n_large") >= _min_overlap(F.col("n_words"), percent)
    )
    recounted = _recounted(to_recount, sequences, percent).withColumn(
        "n_large", F.lit(0)
    )
    large_buckets, sketches = _rekey_large_buckets(
        recounted.filter(is_large), sequences, percent
    )
    components, remaining = _link_to_largest_groups(large_buckets, sketches, percent)

    disconnected = settle(
        _filter_multi_group_keys(
            with_component_root(remaining, "group", components, "group")
        )
    ).join(sketches, "id")
    large_bucket_pairs = _join_across_groups(
        disconnected, _may_be_similar(percent)
    ).select("id", "other_id")
    small_buckets = multi_group.union(recounted.select(*multi_group.columns)).filter(
        ~is_large
    )
    small_bucket_pairs = _find_small_bucket_pairs(
        with_component_root(small_buckets, "group", components, "group"), percent
    )
    return components.toDF("id", "other_id"), settle(
        large_bucket_pairs.union(small_bucket_pairs).distinct()
    )
