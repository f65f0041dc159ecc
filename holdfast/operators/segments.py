"""Member segmentation: centroid assignment, cluster labelling and cluster evaluation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.errors import UnusableDataError
from holdfast.functions.numeric import mean_and_variance, ratio_or_zero
from holdfast.operators.scaling import Z_SCORE_COLUMNS, ScalerStats, with_z_scores
from holdfast.operators.small_tables import join_group_stats, with_row_number
from holdfast.runtime import materialize
from holdfast.schemas import RFM_COLUMNS

# Recency, frequency and spend of each cluster's centroid, in unscaled units.
Centroids = Mapping[int, Sequence[float]]

# Segment statistics are joined to members in arrays of about this length; one is usually enough.
SEGMENTS_PER_BLOCK = 10_000
# Relative tolerance below which a difference in distances is treated as floating-point error.
_DISTANCE_NOISE = 1e-12


def collect_centroids(df: DataFrame) -> Centroids:
    """Collect the small, manually maintained table of ``centre_no`` and the three RFM measures."""
    rows = df.collect()
    if not rows:
        raise UnusableDataError("At least one centre is needed")
    return {row.centre_no: tuple(row[name] for name in RFM_COLUMNS) for row in rows}


def squared_norm(components: Sequence[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    first, *rest = (component * component for component in components)
    return sum(rest, first)


def nearest_centroid(
    centroids: Centroids, scalers: Mapping[str, ScalerStats]
) -> Column:
    """Return the ID of the nearest centroid by standardized distance, or the lowest ID on ties."""
    centroid_ids = sorted(centroids)
    distances = F.array(
        *[
            squared_norm(
                [
                    scalers[name].steps(F.col(name) - coordinate)
                    for name, coordinate in zip(
                        RFM_COLUMNS, centroids[centroid_id], strict=True
                    )
                ]
            )
            for centroid_id in centroid_ids
        ]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(centroid_ids).cast("array<bigint>"), nearest_index)


def rank_clusters(
    clustered: DataFrame, names: Sequence[str] = policy.SEGMENT_NAMES
) -> DataFrame:
    """Rank non-empty clusters by mean RFM score and assign segment names in rank order.

    Clusters ranked beyond the end of ``names`` get a null segment.
    """
    means = clustered.groupBy("cluster").agg(
        F.count("*").alias("members"), F.avg("rfm_score").alias("mean_rfm_score")
    )
    return with_row_number(means, "mean_rfm_score", "cluster").select(
        *means.columns,
        F.col("row_no").alias("cluster_rank"),
        F.try_element_at(F.lit(list(names)), "row_no").alias("segment"),
    )


def with_segment(
    clustered: DataFrame, names: Sequence[str] = policy.SEGMENT_NAMES
) -> DataFrame:
    """Add ``cluster_rank`` and ``segment`` to members that have a cluster and an RFM score."""
    ranking = rank_clusters(clustered, names).select(
        "cluster", "cluster_rank", "segment"
    )
    return join_group_stats(clustered, ranking, ["cluster"])


def with_distance_to_centroid(clustered: DataFrame) -> DataFrame:
    """Add the ``squared_distance`` from a member's z-scores to the mean of their cluster."""
    means = clustered.groupBy("cluster").agg(
        *[F.avg(z).alias(f"mean_{z}") for z in Z_SCORE_COLUMNS]
    )
    distance = squared_norm([F.col(z) - F.col(f"mean_{z}") for z in Z_SCORE_COLUMNS])
    return join_group_stats(clustered, means, ["cluster"]).select(
        *clustered.columns, distance.alias("squared_distance")
    )


def compute_silhouette_scores(members: DataFrame) -> DataFrame:
    """Compute each segment's mean silhouette score and count of members with a negative score.

    Expects members with RFM measures. The mean squared distance from a point to a segment's
    members equals its squared distance to their mean plus their variance, so the result is exact
    without computing pairwise distances.
    """
    indexed = members.select(
        F.monotonically_increasing_id().alias("point"), "segment", *RFM_COLUMNS
    )
    points = with_z_scores(materialize(indexed))
    moments = [mean_and_variance(z).alias(z) for z in Z_SCORE_COLUMNS]
    segment_stats = materialize(
        points.groupBy("segment").agg(F.count("*").alias("size"), *moments)
    )
    n_blocks = max(1, math.ceil(segment_stats.count() / SEGMENTS_PER_BLOCK))
    blocks = segment_stats.groupBy(
        F.pmod(F.hash("segment"), F.lit(n_blocks)).alias("block")
    ).agg(F.collect_list(F.struct(*segment_stats.columns)).alias("shapes"))
    points = points.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    points = _with_distances(join_group_stats(points, blocks, ["block"]))
    if n_blocks > 1:
        min_distances = [F.min(name).alias(name) for name in ("own", "other")]
        points = points.groupBy("point", "segment").agg(*min_distances)

    raw_score = ratio_or_zero(F.col("other") - F.col("own"), F.greatest("own", "other"))
    silhouette = F.when(F.abs(raw_score) > _DISTANCE_NOISE, raw_score).otherwise(0.0)
    return points.groupBy("segment").agg(
        F.count("*").alias("members"),
        F.avg(silhouette).alias("mean_silhouette"),
        F.count_if(silhouette < 0).alias("misplaced"),
    )


def _with_distances(points: DataFrame) -> DataFrame:
    """Compute each point's mean squared distance to its ``own`` and nearest ``other`` segment.

    Only segments with statistics in the row's ``shapes`` array are considered.
    """

    def mean_squared_distance(stats: Column) -> Column:
        distance_to_mean = squared_norm(
            [F.col(z) - stats[z]["mean"] for z in Z_SCORE_COLUMNS]
        )
        return distance_to_mean + sum(stats[z]["variance"] for z in Z_SCORE_COLUMNS)

    def intra_cluster_distance(stats: Column) -> Column:
        excluding_self = mean_squared_distance(stats) * F.try_divide(
            stats["size"], stats["size"] - 1
        )
        return F.when(stats["segment"] == F.col("segment"), excluding_self)

    def inter_cluster_distance(stats: Column) -> Column:
        return F.when(
            stats["segment"] != F.col("segment"), mean_squared_distance(stats)
        )

    return points.select(
        "point",
        "segment",
        F.array_min(F.transform("shapes", intra_cluster_distance)).alias("own"),
        F.array_min(F.transform("shapes", inter_cluster_distance)).alias("other"),
    )
