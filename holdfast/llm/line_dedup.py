"""Removing lines that repeat across a corpus exactly or nearly, with SQL functions only.

Lines are normalised to their lower-cased words. Two lines link when their edit similarity, counted
in words, is high enough. Of each connected group only the first occurrence stays.

Equal lines are folded by an aggregate before anything is paired, and from then on a line is known
by the place of its first occurrence. Lines with one SimHash fingerprint or one rare trigram are
compared with a leader, and leaders with those of the commonest fingerprints near them. Lines that
this leaves in different groups are then compared if they share enough of their rarest trigrams, as
all similar lines do, however far apart their fingerprints are. A line's search of a large group
ends at its first link, which connects as much as all of them would. No connection is lost.

If the caller limits links to a radius, fingerprints choose the pairs instead. Where both have many
lines, as those of a template do, only lines that share one of their rarest words meet.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components, with_component_root
from holdfast.llm.frames import (
    prepare_skew_join_lookup,
    bind_once,
    select_columns_like,
    bloom_prefilter,
    settle,
    with_struct_fields,
    left_join_lookup,
)
from holdfast.llm.near_fingerprints import (
    find_hub_pairs,
    join_buckets,
    join_multi_group_buckets,
    find_cross_group_pairs,
    build_candidate_buckets,
)
from holdfast.llm.rare_ngrams import (
    commonness,
    build_key_buckets,
    find_leader_pairs,
    find_edges_and_candidates,
    select_rarest_keys,
    join_sequences,
)
from holdfast.llm.simhash import FINGERPRINT_BITS, compute_simhashes, word_code
from holdfast.llm.word_edits import allowed_edits, is_within, spelt

_WORD = r"[\p{L}\p{M}\p{N}]+"
_GAP = r"[^\p{L}\p{M}\p{N}]*"
# Up to this many lines of a fingerprint, comparing them is cheaper than ranking their words.
_FEW_LINES = 64
# Fingerprints this near are tried first, which changes the cost only.
_FIRST_RADIUS = 3

_DOC = ["doc_id", "doc_hash"]
_PLACE = [*_DOC, "line_no"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines link from ``percent`` edit similarity.

    A ``radius`` under 64 also requires fingerprints within so many bits. A small one is cheaper,
    but misses most edited lines. Lines of fewer than ``min_words`` words are never removed.
    """

    radius: int = FINGERPRINT_BITS
    percent: int = 80
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.radius < 0 or not 0 < self.percent <= 100 or self.min_words < 1:
            raise ValueError(
                "A match needs a radius from 0, a percentage above 0 and a word"
            )


def normalised_words(line: Column) -> Column:
    """The runs of letters and digits of a line, in lower case."""
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def _has_min_words(line: Column, at_least: int) -> Column:
    return line.rlike(f"^(?>{_GAP}{_WORD}){{{at_least}}}")


def _doc_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "doc_hash": F.xxhash64("doc_id", "text")}


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumns(_doc_keys()).select(*_DOC, "text")


def _explode_tokenized_lines(keyed: DataFrame) -> DataFrame:
    numbered = F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    return keyed.select(*_DOC, numbered).withColumn(
        "words", normalised_words(F.col("line"))
    )


def fingerprint_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Each line with enough words: its place, a ``line_hash`` of its words and their ``print``."""
    worded = _explode_tokenized_lines(_with_doc_keys(docs).repartition(*_DOC))
    enough = F.when(F.size("words") >= min_words, F.col("words"))
    hashed = worded.withColumns({"line_hash": F.xxhash64("words"), "words": enough})
    return compute_simhashes(hashed, [*_PLACE, "line_hash"])


def _hash_words(line: Column) -> Column:
    return F.transform(normalised_words(line), lambda word: F.xxhash64(word))


def _lookup_line_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each ``line`` in its document, and add its ``words`` as hashes."""
    per_doc = lines.groupBy(*[f"line.{name}" for name in _DOC])
    wanted = settle(
        per_doc.agg(F.collect_list(F.struct(*lines.columns)).alias("wanted"))
    )
    texts = bloom_prefilter(
        _with_doc_keys(docs), F.col("doc_hash"), wanted.select("doc_hash")
    )

    def looked_up(split: Column) -> Column:
        return F.transform(
            "wanted",
            lambda each: each.withField("words", _hash_words(split[each.line.line_no])),
        )

    found = left_join_lookup(texts, _doc_keys(), wanted.hint("shuffle_hash")).dropna(
        subset="wanted"
    )
    return found.select(F.inline(bind_once(F.split("text", "\n"), looked_up)))


def _with_line_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Each ``line`` with its ``words``, once even if its document is repeated."""
    return settle(_lookup_line_words(lines, docs).distinct())


def _count_missing_words(left: Column, right: Column) -> Column:
    return F.greatest(
        F.size(F.array_except(left, right)), F.size(F.array_except(right, left))
    )


def _is_similar(left: Column, right: Column, lacking: Column, percent: int) -> Column:
    """Each word that one line lacks takes an edit, even where two words are spelt alike.

    Words in the same place take none, and enough of them spare the edit distance.
    """
    longer = F.greatest(F.size(left), F.size(right))
    allowed = allowed_edits(longer, percent)
    in_place = F.size(F.filter(left, lambda word, place: word == F.get(right, place)))
    within = partial(is_within, spelt(left), spelt(right))
    # The cost grows with the bound, and a tight one settles most near copies however long they are.
    likely = F.least(allowed, 2 * lacking + 4)
    by_distance = within(likely) | ((likely < allowed) & within(allowed))
    return F.when(lacking <= allowed, (longer - in_place <= allowed) | by_distance)


def _verified(
    pairs: DataFrame, lines: DataFrame, keys: list[str], percent: int
) -> DataFrame:
    """The similar ones of the lines that ``pairs`` names by two sets of ``keys``, side by side."""
    other_keys = [f"other_{name}" for name in keys]
    others = lines.toDF(*[f"other_{name}" for name in lines.columns])
    met = pairs.toDF(*keys, *other_keys).join(lines, keys).join(others, other_keys)
    sides = F.col("words"), F.col("other_words")
    counted = with_struct_fields(
        met, F.struct(_count_missing_words(*sides).alias("lacking")), ["lacking"]
    )
    return counted.filter(_is_similar(*sides, F.col("lacking"), percent))


def _find_leader_edges(
    lines: DataFrame, buckets: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Links of each fingerprint's first line with its other lines, and with the first of a hub."""
    leaders = settle(lines.groupBy("print", "count").agg(F.min("line").alias("leader")))
    led = lines.join(leaders.drop("count"), "print")
    ranked = led.select(
        "print", "line", "words", (F.col("line") == F.col("leader")).alias("leads")
    )
    followers = leaders.filter("count > 1").selectExpr(
        "print", "true", "print", "false"
    )
    hubs = find_hub_pairs(buckets, leaders, match.radius).selectExpr(
        "print", "true", "other", "true"
    )
    links = _verified(followers.union(hubs), ranked, ["print", "leads"], match.percent)
    return links.select("line", "other_line")


def _select_rarest_words(lines: DataFrame, percent: int) -> DataFrame:
    """One more ``word`` of each ``line`` than a similar one can lack, rarest first."""
    word = F.explode(F.array_distinct("words")).alias("word")
    postings = lines.select("line", F.size("words").alias("n_words"), word)
    counted = postings.join(
        prepare_skew_join_lookup(postings.groupBy("word").count()), "word"
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    rarest = F.slice("ranked", 1, allowed_edits(F.col("n_words"), percent) + 1)
    per_line = counted.groupBy("line", "n_words").agg(ranked.alias("ranked"))
    return per_line.select("line", F.explode(rarest).alias("word"))


def _find_cross_group_edges(
    lines: DataFrame, buckets: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Links between the groups that lines are in so far."""
    is_crowded = F.col("count") > _FEW_LINES
    part = ["print", "group"]
    parts = settle(join_buckets(lines.select(*part, "count").distinct(), buckets))
    pairs = find_cross_group_pairs(parts.filter(~is_crowded), parts, match.radius)
    once = pairs.filter(f"group < other_group OR other_count > {_FEW_LINES}")
    distinct = once.select(*part, "other_print", "other_group").distinct()
    links = _verified(distinct, lines, part, match.percent)

    crowded = join_multi_group_buckets(
        lines.filter(is_crowded).drop("words"), buckets, match.radius
    )
    if not crowded.isEmpty():
        rarest = _select_rarest_words(
            lines.join(crowded, "line", "semi"), match.percent
        )
        narrowed = crowded.join(rarest, "line").withColumn(
            "bucket", F.xxhash64("bucket", "word")
        )
        narrowed = settle(narrowed)
        pairs = find_cross_group_pairs(narrowed, narrowed, match.radius).filter(
            "line < other_line"
        )
        distinct = pairs.select("line", "other_line").distinct()
        links = links.unionByName(_verified(distinct, lines, ["line"], match.percent))
    return links.select("group", "other_group")


def _select_candidate_lines(
    lines: DataFrame, prints: DataFrame, near: DataFrame
) -> DataFrame:
    """The lines whose ``print`` is repeated or among ``near``, with its ``count``."""
    involved = prints.filter("count > 1").union(near.select("print", F.lit(1)))
    counted = prepare_skew_join_lookup(
        involved.groupBy("print").agg(F.max("count").alias("count"))
    )
    return lines.join(counted.hint("shuffle_hash"), "print")


def _find_duplicates_within_radius(
    docs: DataFrame, match: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Each distinct ``line``, and those that links within the radius connect to an earlier one."""
    copies = fingerprint_lines(docs, match.min_words).groupBy("print", "line_hash")
    lines = settle(copies.agg(F.min(F.struct(*_PLACE)).alias("line")).drop("line_hash"))
    prints = settle(lines.groupBy("print").count())
    buckets = build_candidate_buckets(prints, match.radius)
    candidates = _with_line_words(_select_candidate_lines(lines, prints, buckets), docs)

    followers = connected_components(_find_leader_edges(candidates, buckets, match))
    grouped = settle(with_component_root(candidates, "line", followers, "group"))
    merged = connected_components(_find_cross_group_edges(grouped, buckets, match))
    return lines, followers.union(merged).select(F.col("node").alias("line"))


def _encode_distinct_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each distinct ``line`` with an ``id`` and the codes of its ``words``, for all later steps."""
    codes = F.transform("words", word_code).alias("words")
    hashed = _explode_tokenized_lines(_with_doc_keys(docs)).select(
        *_PLACE, F.xxhash64("words").alias("hash"), codes
    )
    distinct = hashed.groupBy("hash", "words").agg(
        F.min(F.struct(*_PLACE)).alias("line")
    )
    numbered = settle(
        distinct.select(F.monotonically_increasing_id().alias("id"), "line", "words")
    )
    return numbered.filter(F.size("words") >= min_words)


def _filter_lines_in_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array("id", "other_id")).alias("id")).distinct()
    return bloom_prefilter(lines, F.col("id"), ids).join(
        ids.hint("shuffle_hash"), "id", "semi"
    )


def _find_near_duplicates(
    docs: DataFrame, match: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Each distinct ``line``, and those that are connected to an earlier one."""
    coded = _encode_distinct_lines(docs, match.min_words)
    lengths = coded.select("id", F.size("words").alias("n_words"))
    counts = commonness(coded.select(F.explode("words")))
    postings = select_rarest_keys(coded, counts, match.percent)
    circles = build_key_buckets(postings, lengths, match.percent)
    led = find_leader_pairs(circles, match.percent)
    # These come after the keys, whose shuffle is when the disk is fullest.
    lines = settle(compute_simhashes(coded, ["id"]))
    sharing = lines.join(circles.hint("shuffle_hash"), "id", "semi")
    buckets = build_candidate_buckets(
        settle(sharing.select("print").distinct()), _FIRST_RADIUS
    )
    near = buckets.select("print").union(
        _filter_lines_in_pairs(led, lines).select("print")
    )
    candidates = settle(
        _select_candidate_lines(lines, lines.groupBy("print").count(), near)
    )
    candidates = settle(join_sequences(candidates, coded))
    by_print = _find_leader_edges(
        candidates, buckets, replace(match, radius=_FIRST_RADIUS)
    )
    by_ngram = _verified(led, candidates, ["id"], match.percent).select(
        "line", "other_line"
    )
    followers = connected_components(by_print.union(by_ngram))

    # Groups go by the ids of their first lines here, which are far smaller than places.
    ids = candidates.select("line", "id")
    roots = followers.join(ids.toDF("node", "id"), "node").join(
        ids.toDF("root", "group"), "root"
    )
    circles = with_component_root(circles, "id", roots.select("id", "group"), "group")
    joined, pairs = find_edges_and_candidates(
        circles, coded.drop("line"), match.percent
    )
    grouped = settle(
        with_component_root(
            _filter_lines_in_pairs(pairs.union(joined), coded),
            "line",
            followers,
            "group",
        )
    )
    groups = grouped.select("id", "group")
    ends = ["group", "other_group"]
    known = joined.join(groups, "id").join(
        groups.toDF("other_id", "other_group"), "other_id"
    )
    links = (
        _verified(pairs, grouped, ["id"], match.percent)
        .select(ends)
        .union(known.select(ends))
    )
    return coded, followers.union(connected_components(links)).select(
        F.col("node").alias("line")
    )


def find_first_occurrences(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Per document, the numbers of the lines that are the ``firsts`` of their groups."""
    lines, copies = (
        _find_duplicates_within_radius
        if match.radius < FINGERPRINT_BITS
        else _find_near_duplicates
    )(docs, match)
    near = copies.select("line.*").withColumnRenamed("line_no", "near_no")
    numbers = lines.select("line.*").unionByName(near, allowMissingColumns=True)
    firsts = F.array_except(F.collect_list("line_no"), F.collect_list("near_no"))
    return settle(numbers.repartition(*_DOC).groupBy(*_DOC).agg(firsts.alias("firsts")))


def drop_duplicate_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove repeated lines from ``text``, and add their number as ``n_removed_lines``.

    Lines end at line feeds. The first occurrence is that with the least ``doc_id``, null first, and
    then the least line number; rows that share an id go by a hash of their text. Rows equal in id
    and text are one document and all get its result. Lines without a word always stay, and a null
    text stays null. Every row is returned with its other columns, even if no line is left; one that
    is named ``n_removed_lines`` is replaced. An empty table gives an empty table.
    """
    # The numbers travel under the one name that no column of the caller keeps.
    numbers = find_first_occurrences(docs, match).withColumnRenamed(
        "firsts", "n_removed_lines"
    )
    marked = left_join_lookup(docs, _doc_keys(), numbers.hint("shuffle_hash"))
    firsts = F.coalesce("n_removed_lines", F.array())

    def cleaned(lines: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), firsts)
        exempt = F.filter(
            others, lambda number: ~_has_min_words(lines[number], match.min_words)
        )

        def rejoined(kept: Column) -> Column:
            n_removed = F.size(lines) - F.size(kept)
            rest = F.array_join(
                F.transform(F.sort_array(kept), lambda number: lines[number]), "\n"
            )
            text = F.when(n_removed > 0, rest).otherwise(F.col("text"))
            return F.struct(text.alias("text"), n_removed.alias("n_removed_lines"))

        return bind_once(F.concat(firsts, exempt), rejoined)

    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    result = with_struct_fields(
        marked, bind_once(lines, cleaned), ["text", "n_removed_lines"]
    )
    return select_columns_like(result, marked)
