"""Jobs for RFM scoring, member segmentation and segment migration over time."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import clustering
from holdfast.operators import rfm, scaling, segment_moves, segments
from holdfast.operators.dashboard import summarize_segments
from holdfast.operators.validation import filter_valid_rfm
from holdfast.plans import inputs
from holdfast.runtime import resolve_output_dir
from holdfast.schemas import RFM_COLUMNS
from holdfast.sources.csv_tables import store_report
from holdfast.sources.tables import read_table, overwrite_table

_RFM_COLUMNS = ("member_no", "r", "f", "m", "rfm_score")


def rfm_score(
    spark: SparkSession, data_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Score every member from 1 to 5 on recency, frequency and spend using exact quintiles.

    Ties in recency get the same score. Ties in frequency and spend are broken by member number.
    """
    return rfm.with_rfm_scores(
        inputs.load_valid_rfm_members(spark, data_dir, members_csv)
    ).select(*_RFM_COLUMNS)


def approx_rfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member using approximate quintiles; equal values always get the same score."""
    members = inputs.load_valid_rfm_members(spark, data_dir)
    return rfm.with_rfm_scores(members, rfm.compute_approx_edges(members)).select(
        *_RFM_COLUMNS
    )


def rank_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all members by frequency and by spend, to audit quintile scores or build finer bins."""
    return rfm.rank_measures(inputs.load_valid_rfm_members(spark, data_dir))


def rfm_cell_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member count, churn and spend for each combination of the three RFM scores."""
    return rfm.compute_churn_by_cell(
        rfm.with_rfm_scores(inputs.load_valid_rfm_members(spark, data_dir))
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize recency, frequency and spend to z-scores so that they carry equal weight."""
    standardized = scaling.with_z_scores(inputs.load_valid_rfm_members(spark, data_dir))
    return standardized.select("member_no", *scaling.Z_SCORE_COLUMNS)


def _assign_to_given_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    members = inputs.load_valid_rfm_members(spark, data_dir)
    centroids = segments.collect_centroids(
        read_table(spark, data_dir, "starting_centres")
    )
    cluster = segments.nearest_centroid(centroids, scaling.fit_scaler_stats(members))
    return rfm.with_rfm_scores(members).select(
        "member_no", cluster.alias("cluster"), "rfm_score"
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign members to the nearest analyst-defined centroid and label clusters by RFM score."""
    return segments.with_segment(_assign_to_given_centroids(spark, data_dir))


def cluster_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment name, size and mean RFM score for each analyst-defined centroid."""
    return segments.rank_clusters(_assign_to_given_centroids(spark, data_dir))


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence from analyst-defined centroids to preserve segment identity."""
    centroids = segments.collect_centroids(
        read_table(spark, data_dir, "starting_centres")
    )
    return clustering.refined_centres(
        inputs.load_valid_rfm_members(spark, data_dir), centroids
    )


def kmeans_segment(
    spark: SparkSession, data_dir: str, members_csv: str | None = None
) -> DataFrame:
    """Cluster members into five named segments using the best of ten k-means fits."""
    members = rfm.with_rfm_scores(
        inputs.load_valid_rfm_members(spark, data_dir, members_csv)
    )
    segmented = clustering.with_kmeans_segment(
        members.select("member_no", "rfm_score", *RFM_COLUMNS)
    )
    return segments.with_distance_to_centroid(segmented).select(
        "member_no", "rfm_score", "cluster", "segment", "squared_distance"
    )


def segment_count_sweep(
    spark: SparkSession, data_dir: str, most_clusters: int = 8, starts: int = 3
) -> DataFrame:
    """Fit two to eight clusters, to judge how many segments suit the member base."""
    return clustering.sweep_cluster_counts(
        inputs.load_valid_rfm_members(spark, data_dir),
        range(2, most_clusters + 1),
        clustering.RestartConfig(starts),
    )


def segment_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores to check that the score log's segments remain separated."""
    segmented = inputs.scored(spark, data_dir).dropna(subset=["segment"])
    return segments.compute_silhouette_scores(filter_valid_rfm(segmented))


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scored_csv: str | None = None,
) -> DataFrame:
    """Write the ``segment_summary`` report: size, churn rate and mean spend per segment."""
    summary = summarize_segments(inputs.scored(spark, data_dir, scored_csv))
    return store_report(
        summary, resolve_output_dir(spark, output_dir), "segment_summary"
    )


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``segment_history``, an SCD Type 2 table of each member's segment over time."""
    history = segment_moves.build_segment_history(
        read_table(spark, data_dir, "score_log")
    )
    return overwrite_table(
        history, resolve_output_dir(spark, output_dir), "segment_history"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transitions between segments across consecutive scoring runs."""
    return segment_moves.compute_segment_migration(
        read_table(spark, data_dir, "score_log")
    )


def segment_forecast(spark: SparkSession, data_dir: str, steps: int = 6) -> DataFrame:
    """Forecast segment sizes for the next ``steps`` runs from observed transition probabilities."""
    return segment_moves.forecast_segment_sizes(
        read_table(spark, data_dir, "score_log"), steps
    )
