"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so even a node with a third of all edges is handled by
partial aggregation and adaptive skew-join splitting. No task collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import prepare_skew_join_lookup, settle


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes are omitted. Edges with a null endpoint, self-loops and duplicates are ignored.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges_df = settle(edges_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = settle(_small_star(_large_star(edges_df)))
    return edges_df


def with_component_root(
    df: DataFrame, node_col: str, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of ``node_col``, defaulting to the node itself."""
    joined_df = df.join(components_df.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _aggregate_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among itself and its neighbours."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "root")).alias("end"), "root"
    )
    return endpoints_df.groupBy("end").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    return (
        _aggregate_neighbourhoods(edges_df)
        .filter("least < end AND degree > 1")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum id among its smaller endpoint and that one's neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root"))
    return with_component_root(
        edges_df, "root", prepare_skew_join_lookup(min_neighbour_df), "root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum id among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(prepare_skew_join_lookup(min_neighbour_df), "node")
    return joined_df.select(source_node, "least").toDF("node", "root").distinct()
