"""Tests for k-means jobs and silhouette scores against NumPy reference implementations."""

import numpy as np
import pytest

from holdfast import policy
from holdfast.operators import scaling, segments
from holdfast.plans import segmentation
from holdfast.plans.inputs_sql import VALID_RFM_MEMBERS
from holdfast.plans.segmentation_sql import RFM_SCORE, STANDARDIZE_MEASURES
from holdfast.schemas import RFM_COLUMNS
from tests import made_up
from tests.support import assert_rows_equal, run_duckdb_query


def compute_z_scores(data_dir):
    return (
        run_duckdb_query(STANDARDIZE_MEASURES, data_dir)
        .df()
        .set_index("member_no")
        .sort_index()
    )


def squared_distances(points, other_points):
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("spend", [0.1, 950.27, 1234567.89])
def test_constant_column_has_zero_z_score_across_partitions(spark, spend):
    members = spark.range(1_003, numPartitions=37).selectExpr(
        "int(id) AS recency_days",
        "7 AS frequency_annual",
        f"{spend}D AS monetary_annual",
    )
    result = scaling.with_z_scores(members).toPandas()
    assert set(result.frequency_z) == set(result.monetary_z) == {0}
    assert result.recency_z.std(ddof=0) == pytest.approx(1)


def test_kmeans_segments(spark, any_dir):
    segmented_df = segmentation.kmeans_segment(spark, any_dir)
    scores = run_duckdb_query(
        f"SELECT member_no, rfm_score FROM ({RFM_SCORE})", any_dir
    )
    assert_rows_equal(segmented_df.select(*scores.columns), scores.fetchall())
    result = segmented_df.toPandas().set_index("member_no").sort_index()
    points = compute_z_scores(any_dir)
    centroids = points.groupby(result.cluster).mean()
    distances = squared_distances(points.to_numpy(), centroids.to_numpy())

    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    assert np.allclose(
        result.squared_distance, distances[range(len(result)), result.cluster]
    )
    assert result.squared_distance.mean() < 1.1
    ranked = result.groupby("segment").rfm_score.mean().sort_values()
    assert tuple(ranked.index) == policy.SEGMENT_NAMES


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_kmeans_uses_one_cluster_per_distinct_point_up_to_k(spark, tmp_path, distinct):
    spends = [0.0] * 200 + [1e-2, 1.0, 1e2, 1e4][: distinct - 1]
    rows = [
        made_up.member(member_no, monetary_annual=spend)
        for member_no, spend in enumerate(spends)
    ]
    data_dir = made_up.write_tables(tmp_path, members_raw=rows)
    result = segmentation.kmeans_segment(spark, data_dir).toPandas()
    assert set(result.segment) == set(policy.SEGMENT_NAMES[:distinct])
    assert result.squared_distance.max() == pytest.approx(0, abs=1e-20)


def test_cluster_count_sweep(spark, sample_dir):
    points = compute_z_scores(sample_dir)
    result = (
        segmentation.segment_count_sweep(spark, sample_dir)
        .toPandas()
        .sort_values("cluster")
    )
    assert sorted(set(result.k)) == list(range(2, 9))
    for k, clusters in result.groupby("k"):
        centroids = clusters[points.columns].to_numpy()
        distances = squared_distances(points.to_numpy(), centroids)
        labels = distances.argmin(axis=1)
        assert clusters.cluster.tolist() == list(range(k))
        assert clusters.members.tolist() == np.bincount(labels).tolist()
        assert np.allclose(
            clusters.squared_error, np.bincount(labels, distances.min(axis=1))
        )
        assert (
            np.linalg.norm(points.groupby(labels).mean() - centroids, axis=1).max()
            < 0.05
        )
    mse_by_k = result.groupby("k").squared_error.sum() / len(points)
    assert mse_by_k[2] < 2.4 and mse_by_k[5] < 1.2 and mse_by_k[8] < 0.85


def test_refined_centroids_match_lloyds_algorithm(spark, any_dir):
    points = (
        run_duckdb_query(VALID_RFM_MEMBERS, any_dir)
        .df()[list(RFM_COLUMNS)]
        .to_numpy(float)
    )
    initial_centroids = run_duckdb_query(
        "SELECT * FROM starting_centres ORDER BY centre_no", any_dir
    ).df()
    mean = points.mean(axis=0)
    std = points.std(axis=0)
    points = (points - mean) / std
    centroids = (initial_centroids[list(RFM_COLUMNS)].to_numpy() - mean) / std

    iterations, shift = 0, np.inf
    while shift > 1e-4:
        labels = squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == label] for label in range(len(centroids))]
        previous_centroids = centroids.copy()
        for label in set(labels):
            centroids[label] = clusters[label].mean(axis=0)
        iterations = iterations + 1
        shift = ((centroids - previous_centroids) ** 2).sum()

    expected = []
    for centre_no, centroid, cluster in zip(
        initial_centroids.centre_no, centroids, clusters, strict=True
    ):
        squared_error = ((cluster - centroid) ** 2).sum()
        expected.append(
            (
                centre_no,
                *(centroid * std + mean),
                len(cluster),
                squared_error,
                iterations,
            )
        )
    assert_rows_equal(segmentation.refine_centres(spark, any_dir), expected)


def compute_pairwise_silhouettes(rows):
    labels = np.array([row[0] for row in rows])
    points = np.array([row[1:] for row in rows], float)
    std = points.std(axis=0)
    points = points / np.where(std > 1e-9, std, np.inf)
    distances = squared_distances(points, points)
    scores = np.zeros(len(rows))
    for i, label in enumerate(labels):
        inter_dists = [
            distances[i, labels == other].mean() for other in set(labels) - {label}
        ]
        if inter_dists and (peer_count := (labels == label).sum() - 1):
            intra_dist = distances[i, labels == label].sum() / peer_count
            scores[i] = (min(inter_dists) - intra_dist) / (
                max(intra_dist, min(inter_dists)) or 1
            )
    groups = {str(label): scores[labels == label] for label in set(labels)}
    return [
        (label, len(group), group.mean(), int((group < 0).sum()))
        for label, group in groups.items()
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [(f"s{n * n % 131}", n % 17, n % 5, float(n * 37 % 101)) for n in range(200)],
        [("alone", 1, 1, 9.0), ("pair", 2, 1, 1.0), ("pair", 5, 1, 2.0)],
        [("only", 1, 1, 1.0), ("only", 2, 3, 4.0)],
        [("twin", 3, 3, 0.1)] * 7
        + [("other twin", 3, 3, 0.1)] * 3
        + [("far", 9, 9, 9.0)] * 2,
    ],
    ids=["many segments", "member alone", "one segment", "coinciding segments"],
)
def test_silhouette_scores_match_pairwise_reference(spark, rows):
    members = spark.createDataFrame(rows, ["segment", *RFM_COLUMNS])
    assert_rows_equal(
        segments.compute_silhouette_scores(members), compute_pairwise_silhouettes(rows)
    )
