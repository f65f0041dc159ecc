"""Extract the main text of web pages by removing lines shared with the page at the nearest URL.

Pages are paired and diffed using outlines of a few bytes per line. Outlines are ranked by host and
path and processed in fixed-size, overlapping blocks. This spreads a skewed host, even one with a
third of all pages, across the cluster and makes pairing independent of partitioning. The text is
shuffled once.

If all of a page's neighbours are duplicates of it, the search continues through its host in
expanding windows. Only the first and last page in a run of duplicates are candidates in that
search, so longer runs add no comparisons.
"""

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.numeric import int_div
from holdfast.llm.frames import (
    job_step,
    settle,
    sanitize_text,
    with_arrow_columns,
    left_join_lookup,
)
from holdfast.llm.html_lines import Zone, text_lines
from holdfast.llm.url_filter import url_host, url_path
from holdfast.operators.ranking import with_rank, with_running_totals

BLOCK_PAGES = 64
# Number of pages on each side, in path order, covered by the initial search for a match.
NEIGHBOURS = 2
# A candidate whose diff leaves less than this fraction of a page's text is treated as a duplicate.
MIN_UNIQUE_SHARE = 0.1

_DIFF_SCHEMA = pa.schema(
    {
        "page_url": pa.string(),
        "html_hash": pa.int64(),
        "paired_url": pa.string(),
        "shared": pa.list_(pa.bool_()),
        "distance": pa.list_(pa.int64()),
        "rank": pa.int64(),
        "side": pa.int32(),
    }
)
_INITIAL_DIFF_SCHEMA = pa.schema(
    [*_DIFF_SCHEMA, ("in_run", pa.bool_()), ("sides", pa.list_(pa.int32()))]
)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Mark a longest common subsequence in ``left``, using linear memory (Hirschberg, 1975)."""
    mask = np.zeros(len(left), bool)
    stack = [(np.arange(len(left)), right)]
    while stack:
        indices, other = stack.pop()
        indices, other = (
            indices[np.isin(left[indices], other)],
            other[np.isin(other, left[indices])],
        )
        prefix_len = _common_prefix_length(left[indices], other)
        suffix_len = _common_prefix_length(
            left[indices][prefix_len:][::-1], other[prefix_len:][::-1]
        )
        if prefix_len or suffix_len:
            mask[indices[:prefix_len]] = mask[indices[len(indices) - suffix_len :]] = (
                True
            )
            stack.append(
                (
                    indices[prefix_len : len(indices) - suffix_len],
                    other[prefix_len : len(other) - suffix_len],
                )
            )
        elif len(indices):
            first_half, second_half = np.array_split(indices, 2)
            forward_lengths = _lcs_lengths(left[first_half], other)
            backward_lengths = _lcs_lengths(left[second_half][::-1], other[::-1])[::-1]
            split = int((forward_lengths + backward_lengths).argmax())
            stack += [(first_half, other[:split]), (second_half, other[split:])]
    return mask


def _path_distance(page: dict, other: dict) -> list[int]:
    """Return a sort key: longest common path prefix, then smallest rank gap, then earlier page."""
    prefix_len = len(commonprefix([page["path"], other["path"]]))
    return [-prefix_len, abs(page["rank"] - other["rank"]), other["rank"]]


def _diff_against_nearest(page: dict, candidates: list[dict]) -> dict | None:
    """Diff a page against the nearest candidate that is not a duplicate of it, if there is one."""
    hashes = np.array(page["hashes"])
    zones = np.array(page["zones"])
    content_sizes = np.array(page["sizes"]) * (zones != Zone.FURNITURE)
    for candidate in sorted(candidates, key=lambda other: _path_distance(page, other)):
        is_shared = lcs_mask(hashes, np.array(candidate["hashes"])) & (
            zones != Zone.PROSE
        )
        if (
            content_sizes[~is_shared].sum()
            >= MIN_UNIQUE_SHARE * content_sizes.sum()
            > 0
        ):
            distance = _path_distance(page, candidate)
            return page | {
                "paired_url": candidate["page_url"],
                "shared": is_shared,
                "distance": distance,
            }
    return None


def _compute_initial_diff(page: dict, neighbours: list[dict]) -> dict:
    """Diff a page against its neighbours and list the ``sides`` that may hold a nearer match.

    ``in_run`` is true if the page and both adjacent pages are duplicates of each other.
    """
    diff = _diff_against_nearest(page, neighbours)
    neighbours_by_offset = {other["rank"] - page["rank"]: other for other in neighbours}
    has_content = any(zone != Zone.FURNITURE for zone in page["zones"])

    def may_have_nearer_match(side: int) -> bool:
        outermost = neighbours_by_offset.get(side * NEIGHBOURS)
        return bool(outermost) and (
            not diff or _path_distance(page, outermost)[0] < diff["distance"][0]
        )

    def is_duplicate(other: dict | None) -> bool:
        return bool(other) and not (
            _diff_against_nearest(page, [other]) or _diff_against_nearest(other, [page])
        )

    sides = [side for side in (-1, 1) if has_content and may_have_nearer_match(side)]
    has_adjacent_match = diff and diff["distance"][1] == 1
    in_run = (
        not has_adjacent_match
        and is_duplicate(neighbours_by_offset.get(-1))
        and is_duplicate(neighbours_by_offset.get(1))
    )
    return (diff or page) | {"in_run": in_run, "sides": sides}


def _iter_extended_diffs(pages_df: DataFrame, block_pages: int) -> Iterator[DataFrame]:
    """Search each of a page's ``sides`` until a match is found or the host's pages are exhausted."""

    def diff_block(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        candidates = [row for row in rows if not row["side"]]
        diffs = []
        for page in (row for row in rows if row["side"]):
            side_candidates = [
                other
                for other in candidates
                if (other["rank"] - page["rank"]) * page["side"] > 0
            ]
            diffs.append(_diff_against_nearest(page, side_candidates))
        return pa.Table.from_pylist(list(filter(None, diffs)), _DIFF_SCHEMA)

    flagged_df = pages_df.withColumn("offered", (~F.col("in_run")).cast("long"))
    totals_df = with_running_totals(flagged_df, ["offered"], ["rank"], ["host"])
    blocks_df = settle(
        totals_df.withColumn("block", int_div(F.col("running_offered"), block_pages))
    )
    candidates_df = blocks_df.where("NOT in_run")
    # All pages in a long run probe the same block, so salt the grouping key to bound group size.
    salt = int_div(F.col("rank"), block_pages).alias("party")
    pending_df = blocks_df.select("*", salt, F.explode("sides").alias("side"))
    block = F.col("block")
    side = F.col("side")
    group_keys = ["host", "block", "party"]
    last_block = int_div(F.col("total_offered"), block_pages)
    min_offset, max_offset = 0, 1
    while not pending_df.isEmpty():
        target_block = F.explode(
            F.sequence(block + side * min_offset, block + side * max_offset)
        )
        probes_df = pending_df.withColumn("block", target_block).where(
            block.between(0, last_block)
        )
        block_candidates_df = candidates_df.join(
            probes_df.select(*group_keys).distinct(), ["host", "block"]
        )
        grouped = probes_df.unionByName(
            block_candidates_df, allowMissingColumns=True
        ).groupBy(*group_keys)
        diffs_df = settle(
            grouped.applyInArrow(diff_block, from_arrow_schema(_DIFF_SCHEMA))
        )
        yield diffs_df
        min_offset = max_offset + 1
        max_offset = 4 * max_offset
        unmatched_df = pending_df.join(
            diffs_df.select("rank", "side"), ["rank", "side"], "anti"
        )
        pending_df = settle(
            unmatched_df.where((block + side * min_offset).between(0, last_block))
        )


def _compute_page_diffs(outlines_df: DataFrame, block_pages: int) -> DataFrame:
    def diff_block(block: pa.Table) -> pa.Table:
        pages = block.sort_by("rank").to_pylist()
        diffs = []
        for index, page in enumerate(pages):
            if page["rank"] // block_pages == page["block"]:
                nearby_pages = (
                    pages[:index][-NEIGHBOURS:] + pages[index + 1 :][:NEIGHBOURS]
                )
                neighbours = [
                    other for other in nearby_pages if other["host"] == page["host"]
                ]
                diffs.append(_compute_initial_diff(page, neighbours))
        return pa.Table.from_pylist(diffs, _INITIAL_DIFF_SCHEMA)

    ranked_df = with_rank(outlines_df, ["host", "path", "page_url", "html_hash"])
    first_block = int_div(F.col("rank") - NEIGHBOURS, block_pages)
    last_block = int_div(F.col("rank") + NEIGHBOURS, block_pages)
    blocks_df = ranked_df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    initial_diffs_df = settle(
        blocks_df.groupBy("block").applyInArrow(
            diff_block, from_arrow_schema(_INITIAL_DIFF_SCHEMA)
        )
    )
    diffs_df = initial_diffs_df.dropna(subset="paired_url").select(*_DIFF_SCHEMA.names)
    key_cols = ["page_url", "html_hash"]
    result_cols = ["paired_url", "shared"]
    if initial_diffs_df.where("size(sides) > 0").isEmpty():
        return diffs_df.select(*key_cols, *result_cols)
    pages_df = ranked_df.join(
        initial_diffs_df.select("rank", "in_run", "sides"), "rank"
    )
    diffs_df = reduce(
        DataFrame.unionByName, _iter_extended_diffs(pages_df, block_pages), diffs_df
    )
    nearest_aggs = [F.min_by(name, "distance").alias(name) for name in result_cols]
    return settle(diffs_df.groupBy(*key_cols).agg(*nearest_aggs))


def extract_main_text(pages_df: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars`` for each row.

    Each page is paired with the page on the same host with the nearest path, ``paired_url``. Lines
    in their longest common subsequence are removed and counted in ``n_shared``, except prose marked
    up as an article, which sites do repeat across pages. Boilerplate identified by the markup is
    also removed, because adverts and comments differ between pages. The remaining lines are joined
    with single spaces.

    Null or empty HTML yields empty text, and pages are never truncated. Distance ties go to the
    earlier page. Duplicates of a page are skipped, however many there are. A page with no host, or
    whose host has only duplicates of it, is left unpaired and cleaned using its markup alone.
    Duplicate rows get identical results, other columns are dropped, and empty input yields an
    empty DataFrame.
    """
    join_keys = {"page_url": sanitize_text("url"), "html_hash": F.col("html_hash")}
    parsed_df = with_arrow_columns(
        pages_df.select(
            "page_id", "url", "html", F.xxhash64("html").alias("html_hash")
        ),
        [sanitize_text("html")],
        "lines array<struct<text: string, zone: byte>>",
        lambda html_batch: [list(map(text_lines, html_batch.to_pylist()))],
    )
    outlines_df = parsed_df.select(
        join_keys["page_url"].alias("page_url"),
        "html_hash",
        F.transform("lines.text", lambda text: F.xxhash64(text)).alias("hashes"),
        F.transform("lines.text", lambda text: F.length(text)).alias("sizes"),
        F.col("lines.zone").alias("zones"),
    )
    url = F.col("page_url")
    url_parts_df = outlines_df.distinct().withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    pairable_df = url_parts_df.where("host != '' AND size(hashes) > 0")
    with job_step(pages_df.sparkSession):
        diffs_df = _compute_page_diffs(pairable_df, block_pages)

    content_lines = F.transform(
        "lines", lambda line: F.when(line.zone != Zone.FURNITURE.value, line.text)
    )
    lines_df = parsed_df.select(
        "page_id", "url", "html_hash", content_lines.alias("lines")
    )
    shared_mask = F.coalesce("shared", F.array().cast("array<boolean>"))
    unique_lines = F.zip_with(
        "lines",
        shared_mask,
        lambda line, is_shared: F.when(~is_shared.eqNullSafe(True), line),
    )
    return left_join_lookup(lines_df, join_keys, diffs_df).select(
        "page_id",
        "url",
        F.array_join(unique_lines, " ").alias("text"),
        F.length("text").cast("long").alias("n_chars"),
        "paired_url",
        F.size(F.array_remove(shared_mask, False)).alias("n_shared"),
    )
