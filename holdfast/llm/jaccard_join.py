"""Exact Jaccard similarity self-join on word shingles, using DivideSkip on bounded-size tiles.

1. Documents with identical shingle sets are deduplicated, so duplicates need only one search.
2. Signatures partition the rest into candidate groups (``family``) with no edges between groups. A
   document that shares too few signatures with any other has no edges, and its shingles are never
   shuffled.
3. A group too large for one block is partitioned again by its rarest shingles. This prunes
   documents that share a template but have too much unique text.
4. Each group is split into blocks. A task indexes one or two blocks (a tile) and runs the
   T-occurrence search.

No step introduces false negatives. To find connected components, each block is first searched
together with the group's pivot, its most typical document. Documents connected to the pivot already
form one component, so only the rest are compared with the group's other blocks. The cost of a group
of near-duplicates is therefore linear in its size, even if it contains a third of the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from holdfast.functions.numeric import ceil_div
from holdfast.llm.components import connected_components, with_component_root
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.frames import (
    SMALL_BATCH_BYTES,
    prepare_skew_join_lookup,
    settle,
    sanitize_text,
    with_arrow_columns,
)
from holdfast.llm.shingles import SimilarityConfig

BLOCK_DOCS = 128
# When sizing blocks, a document counts once per this many shingles.
_SHINGLES_PER_DOC = 4096


class SimilarPairs(NamedTuple):
    """Result of the similarity join.

    ``members``: doc_id, n_shingles and the ``representative`` of documents with identical shingles.
    ``pairs``: every edge between representatives, as ``doc_id`` and the smaller ``other_id``.
    """

    members: DataFrame
    pairs: DataFrame


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representatives' signatures."""

    def get_signature_classes(shingles: np.ndarray) -> list[tuple]:
        by_class = similarity.signatures(shingles) if len(shingles) else []
        return [
            (similarity.shared_signatures(class_id), signatures)
            for class_id, signatures in by_class
        ]

    def compute_sketches(texts: pa.Array) -> tuple:
        sets = list(similarity.shingle_sets(texts))
        return (
            list(map(len, sets)),
            list(map(xxh3_128_digest, sets)),
            list(map(get_signature_classes, sets)),
        )

    classes_type = "array<struct<needed: int, signatures: array<long>>>"
    sketch_schema = f"n_shingles long, set_hash binary, classes {classes_type}"
    sketched = with_arrow_columns(
        docs,
        [sanitize_text("text")],
        sketch_schema,
        compute_sketches,
        SMALL_BATCH_BYTES,
    )
    sketches = settle(sketched.drop("text"))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = sketches.filter(is_eligible).select("set_hash", "doc_id", "n_shingles")
    representatives = settle(
        sets.groupBy("set_hash").agg(F.min("doc_id").alias("representative"))
    )
    ineligible = sketches.filter(~is_eligible).select("doc_id", "n_shingles", "doc_id")
    members = sets.join(representatives, "set_hash").drop("set_hash").union(ineligible)
    deduplicated = sketches.join(
        representatives.toDF("set_hash", "doc_id"), ["set_hash", "doc_id"], "semi"
    )
    return settle(members), deduplicated.select("doc_id", F.inline("classes"))


def _find_candidate_groups(doc_signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``family`` and ``typicality`` for documents that may have a match.

    A document shares at least ``needed`` of its ``signatures`` with every document it matches.
    """
    postings = doc_signatures.select(
        "doc_id", "needed", F.explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    shared_signatures = settle(signature_stats.filter("holders > 1"))
    shared_postings = postings.join(shared_signatures.hint("shuffle_hash"), "signature")
    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "signature", "first_holder"))
    )
    per_doc = shared_postings.groupBy("doc_id", "needed").agg(
        rarest_first.alias("shared"),
        (F.sum("holders") / F.sqrt("needed")).alias("typicality"),
    )
    # Prefix filter: matching sets still overlap after dropping their ``needed - 1`` most frequent
    # signatures. This prevents boilerplate from merging unrelated groups.
    prefix_length = (F.size("shared") - F.col("needed") + 1).cast("int")
    neighbors = F.array_distinct(
        F.slice("shared.first_holder", 1, prefix_length)
    ).alias("relatives")
    candidates = settle(
        per_doc.filter(prefix_length > 0).select("doc_id", "typicality", neighbors)
    )
    components = connected_components(
        candidates.select("doc_id", F.explode("relatives"))
    )
    scored = candidates.groupBy("doc_id").agg(F.max("typicality").alias("typicality"))
    return with_component_root(scored, "doc_id", components, "family")


def _doc_weight() -> Column:
    return F.ceil(F.size("shingles") / _SHINGLES_PER_DOC)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "shingles"), n_blocks)


def _with_group_stats(shingle_sets: DataFrame, size: int) -> DataFrame:
    """Add the ``pivot``, ``least_size`` and ``n_blocks`` of each set's candidate group."""
    shingle_sets = settle(shingle_sets)
    set_sizes = shingle_sets.withColumns(
        {"size": F.size("shingles"), "weight": _doc_weight()}
    ).drop("shingles")
    # Break ties by id so that a retried task picks the same pivot as the rest of the group.
    group_stats = set_sizes.groupBy("family").agg(
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot"),
        F.min("size").alias("least_size"),
        F.least(F.count("*"), F.ceil(F.sum("weight") / size)).alias("n_blocks"),
    )
    return settle(shingle_sets.join(prepare_skew_join_lookup(group_stats), "family"))


def _refine_candidate_groups(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each candidate group into subgroups, using its members' shingles as signatures."""
    size = F.size("shingles").cast("long")
    percent = similarity.percent
    min_match_size = F.greatest("least_size", ceil_div(size * percent, 100))
    min_overlap = ceil_div((size + min_match_size) * percent, 100 + percent).alias(
        "needed"
    )
    signatures = F.transform("shingles", lambda shingle: F.xxhash64("family", shingle))
    return _find_candidate_groups(
        settle(candidates.select("doc_id", min_overlap, signatures.alias("signatures")))
    )


def _build_candidates(
    docs: DataFrame, doc_signatures: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Return candidate documents with their ``shingles``, ``family`` and group statistics."""
    shingle_sets = with_arrow_columns(
        docs.join(
            _find_candidate_groups(doc_signatures).hint("shuffle_hash"), "doc_id"
        ),
        [sanitize_text("text")],
        "shingles array<long>",
        lambda texts: [
            [shingles.view(np.int64) for shingles in similarity.shingle_sets(texts)]
        ],
        SMALL_BATCH_BYTES,
    )
    candidates = _with_group_stats(
        shingle_sets.filter(F.size("shingles") > 0).drop("text"), size
    )
    oversized = candidates.filter("n_blocks > 1")
    if oversized.isEmpty():
        return candidates
    regrouped = oversized.select("doc_id", "shingles").join(
        _refine_candidate_groups(oversized, similarity), "doc_id"
    )
    return candidates.filter("n_blocks = 1").unionByName(
        _with_group_stats(regrouped, size)
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, all_links: bool
) -> Iterator[tuple]:
    """Yield the edges within a single-block tile, or between the blocks of a two-block tile.

    Unless ``all_links`` is set, documents that are already connected are not compared, and each
    gets one edge to its component root. The root is the pivot if the component contains it.
    """
    tile = tile.sort_by([("block", "ascending"), ("is_pivot", "descending")])
    ids = tile["doc_id"].to_pylist()
    blocks = tile["block"].to_pylist()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    index = InvertedIndex([shingles.values.to_numpy() for shingles in tile["shingles"]])
    n_low = blocks.count(low)
    roots = np.arange(len(ids))
    for query in range(0 if low == high else n_low, len(ids)):
        search_end = min(query, n_low)
        for other in index.search(
            query, search_end, similarity, lambda idx: roots[idx] != roots[query]
        ):
            if all_links:
                yield ids[query], ids[other]
            else:
                new_root, old_root = sorted(roots[[query, other]])
                roots[roots == old_root] = new_root
    yield from ((ids[doc], ids[root]) for doc, root in enumerate(roots) if doc != root)


def _search(
    blocked: DataFrame,
    partners: Column,
    similarity: SimilarityConfig,
    all_links: bool = False,
) -> DataFrame:
    """Search each document's ``block`` against the ``partners`` blocks of its candidate group."""

    def search_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_tile_edges(tile, similarity, all_links)), np.int64
        ).reshape(-1, 2)
        return pa.table({"doc_id": edges[:, 0], "other_id": edges[:, 1]})

    tiles = blocked.withColumn("partner", F.explode(partners)).select(
        "family",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
        (F.col("doc_id") == F.col("pivot")).alias("is_pivot"),
        "doc_id",
        "shingles",
    )
    # Tiles are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ["family", "low", "high"]
    grouped = tiles.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
    return grouped.applyInArrow(search_tile, "doc_id long, other_id long")


def _block_range(stop: Column) -> Column:
    return F.sequence(F.lit(0), stop - 1)


def _find_spanning_edges(
    candidates: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Return enough edges to span every connected component of the similarity graph."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    n_blocks = F.col("n_blocks")
    assigned_blocks = F.when(is_pivot, _block_range(n_blocks)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    blocked = candidates.withColumn("block", F.explode(assigned_blocks))
    intra_block_edges = settle(_search(blocked, F.array("block"), similarity))

    pivot_edges = (
        intra_block_edges.toDF("doc_id", "pivot")
        .distinct()
        .withColumn("reached", F.lit(True))
    )
    flagged = candidates.filter(n_blocks > 1).join(
        pivot_edges, ["doc_id", "pivot"], "left"
    )
    is_unmatched = F.col("reached").isNull() & ~is_pivot
    block_count = F.ceil(F.sum(_doc_weight()) / size)
    unmatched_stats = (
        flagged.filter(is_unmatched).groupBy("family").agg(block_count.alias("n_loose"))
    )
    unresolved = flagged.join(prepare_skew_join_lookup(unmatched_stats), "family")
    n_unmatched_blocks = F.col("n_loose")
    # Blocks of documents not connected to the pivot are numbered first and compared with all
    # blocks. The remaining blocks are compared only with those.
    block = F.when(is_unmatched, _assign_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _assign_block(n_blocks)
    )
    partners = _block_range(
        F.when(is_unmatched, n_unmatched_blocks + n_blocks).otherwise(
            n_unmatched_blocks
        )
    )
    return intra_block_edges.union(
        _search(unresolved.withColumn("block", block), partners, similarity)
    )


def _prepare_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, size: int
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    members, doc_signatures = _compute_signatures(texts, similarity)
    return members, _build_candidates(texts, doc_signatures, similarity, size)


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Shingles are compared as 64-bit
    hashes. Null text or text without words has no shingles and no edges. Rows that share a
    ``doc_id`` are treated as one document with the edges of all their texts; a row with a null id
    has no edges and a null component. Other columns are dropped. Empty input gives empty output.
    """
    members, candidates = _prepare_similarity_join(docs, similarity, block_docs)
    duplicate_edges = members.select("doc_id", "representative")
    components = connected_components(
        duplicate_edges.union(_find_spanning_edges(candidates, similarity, block_docs))
    )
    return with_component_root(
        members.drop("representative"), "doc_id", components, "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, handling rows as in ``find_similar_groups``.

    The number of pairs, and therefore the cost, is quadratic in the size of a near-duplicate group.
    """
    members, candidates = _prepare_similarity_join(docs, similarity, block_docs)
    blocked = candidates.withColumn("block", _assign_block(F.col("n_blocks")))
    edges = _search(
        blocked, _block_range(F.col("n_blocks")), similarity, all_links=True
    )
    ordered = edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
    return SimilarPairs(
        members, ordered.toDF(*edges.columns).filter("doc_id > other_id").distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    root_ids = (
        find_similar_groups(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduplicated = (
        rows.join(root_ids, "doc_id", "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
