"""K-means segmentation on standardised recency, frequency and spend."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.models.training import DEFAULT_TRAINING_TASKS, build_training_vectors
from holdfast.operators.scaling import (
    Z_SCORE_COLUMNS,
    ScalerStats,
    fit_scaler_stats,
    with_z_scores,
)
from holdfast.operators.segments import (
    Centroids,
    nearest_centroid,
    squared_norm,
    with_segment,
)
from holdfast.operators.small_tables import create_local_df
from holdfast.runtime import cached, run_concurrently
from holdfast.schemas import (
    BIGINT,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    RFM_COLUMNS,
    build_schema,
)

MAX_ITERATIONS = 300
# Convergence tolerance for the sum of squared centre shifts, measured in standard deviations.
SETTLED_MOVEMENT = 1e-4

_SWEPT_CENTRES = build_schema(
    k=INT, cluster=INT, **dict.fromkeys(Z_SCORE_COLUMNS, DOUBLE)
)
_REFINED_CENTRES = build_schema(
    INPUT_SCHEMAS["starting_centres"], members=BIGINT, squared_error=DOUBLE, rounds=INT
)


@dataclass(frozen=True)
class RestartConfig:
    """Settings for k-means random restarts; the fit with the lowest cost is kept."""

    count: int = 10
    seed: int = policy.SEED
    spread: int = DEFAULT_TRAINING_TASKS

    def fit(self, points: DataFrame, k_values: Iterable[int]) -> dict[int, KMeansModel]:
        """Fit k-means on the members' z-scores and return the best model for each ``k``."""
        seeds = range(self.seed, self.seed + self.count)
        # Cache once here; MLlib would otherwise cache its own copy for every restart.
        with cached(
            build_training_vectors(points, Z_SCORE_COLUMNS, spread=self.spread)
        ) as vectors:
            fit_tasks = [
                partial(_fit_once, vectors, k, seed) for k in k_values for seed in seeds
            ]
            models = run_concurrently(vectors.sparkSession, fit_tasks)
        best_by_k = {}
        for model in sorted(
            models, key=lambda candidate: candidate.summary.trainingCost
        ):
            best_by_k.setdefault(model.getK(), model)
        return best_by_k


TEN_STARTS = RestartConfig()


def _fit_once(vectors: DataFrame, k: int, seed: int) -> KMeansModel:
    # MLlib applies the tolerance to each centre separately, so divide the total among the centres.
    estimator = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=(SETTLED_MOVEMENT / k) ** 0.5
    )
    model = estimator.fit(vectors)
    if len(model.clusterCenters()) < k:
        # An outlier can consume a whole initialization step, leaving too few candidate centres.
        return estimator.setInitSteps(k).fit(vectors)
    return model


def _nearest_centre(model: KMeansModel) -> Column:
    """Return a struct of the ``squared_error`` and ``cluster`` for the model's nearest centre."""
    candidates = [
        F.struct(
            squared_norm(
                [
                    F.col(name) - coord
                    for name, coord in zip(
                        Z_SCORE_COLUMNS, centre.tolist(), strict=True
                    )
                ]
            ).alias("squared_error"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centre in enumerate(model.clusterCenters())
    ]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def with_kmeans_segment(
    members: DataFrame,
    names: Sequence[str] = policy.SEGMENT_NAMES,
    restarts: RestartConfig = TEN_STARTS,
) -> DataFrame:
    """Cluster members that have an RFM score into one segment per name.

    Adds the z-scores, ``cluster``, ``cluster_rank`` and ``segment``. ``members`` is scanned several
    times, so materialize it first if it is expensive to compute.
    """
    points = with_z_scores(members)
    model = restarts.fit(points, [len(names)])[len(names)]
    return with_segment(
        points.withColumn("cluster", _nearest_centre(model).cluster), names
    )


def sweep_cluster_counts(
    members: DataFrame, k_values: Iterable[int], restarts: RestartConfig
) -> DataFrame:
    """Return the cluster centres for each ``k``, with their member counts and squared errors."""
    points = with_z_scores(members)
    models = restarts.fit(points, k_values)
    assignments = F.array(
        [_nearest_centre(model).withField("k", F.lit(k)) for k, model in models.items()]
    )
    cluster_stats_df = (
        points.select(F.inline(assignments))
        .groupBy("k", "cluster")
        .agg(
            F.count("*").alias("members"), F.sum("squared_error").alias("squared_error")
        )
    )
    centres = [
        (k, cluster, *centre.tolist())
        for k, model in models.items()
        for cluster, centre in enumerate(model.clusterCenters())
    ]
    centres_df = create_local_df(members.sparkSession, centres, _SWEPT_CENTRES)
    return centres_df.join(cluster_stats_df, ["k", "cluster"], "left").fillna(
        0, ["members", "squared_error"]
    )


def refined_centres(
    members: DataFrame, centres: Centroids, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means from the given initial centres until convergence, preserving their ids.

    MLlib's DataFrame API does not accept initial centres. Each iteration is one aggregation that
    returns a row per centre. The centre of an empty cluster is left unchanged.
    """
    with cached(members.select(*RFM_COLUMNS)) as points:
        scaler_stats = fit_scaler_stats(points)
        iterations, converged, clusters = 0, False, {}
        while iterations < max_iterations and not converged:
            clusters = _aggregate_clusters(points, centres, scaler_stats)
            new_centres = {
                **centres,
                **{centre_no: tuple(row.mean) for centre_no, row in clusters.items()},
            }
            converged = (
                _squared_centre_shift(centres, new_centres, scaler_stats)
                <= SETTLED_MOVEMENT
            )
            centres, iterations = new_centres, iterations + 1

    def get_cluster_stats(centre_no: int) -> tuple[int, float]:
        if centre_no not in clusters:
            return 0, 0.0
        return clusters[centre_no].members, clusters[centre_no].squared_error

    rows = [
        (centre_no, *centre, *get_cluster_stats(centre_no), iterations)
        for centre_no, centre in centres.items()
    ]
    return create_local_df(members.sparkSession, rows, _REFINED_CENTRES)


def _aggregate_clusters(
    points: DataFrame, centres: Centroids, scaler_stats: Mapping[str, ScalerStats]
) -> dict[int, Row]:
    """Return the member count, mean and within-cluster sum of squares of each non-empty cluster."""
    variance = sum(
        F.var_pop(scaler_stats[name].z_score(F.col(name))) for name in RFM_COLUMNS
    )
    clusters_df = points.groupBy(
        nearest_centroid(centres, scaler_stats).alias("centre_no")
    ).agg(
        F.count("*").alias("members"),
        F.array([F.avg(name) for name in RFM_COLUMNS]).alias("mean"),
        (F.count("*") * variance).alias("squared_error"),
    )
    return {row.centre_no: row for row in clusters_df.collect()}


def _squared_centre_shift(
    before: Centroids, after: Centroids, scaler_stats: Mapping[str, ScalerStats]
) -> float:
    return sum(
        ((new - old) / scaler_stats[name].deviation) ** 2
        for centre_no in before
        for name, old, new in zip(
            RFM_COLUMNS, before[centre_no], after[centre_no], strict=True
        )
        if scaler_stats[name].deviation
    )
