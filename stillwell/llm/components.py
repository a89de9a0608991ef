"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.llm.cluster import Workspace, aggregate_for_skew_join


def find_component_roots(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    The iteration count is logarithmic even for a path graph, the edge count never grows, and no node's
    adjacency list is collected in one place. The result is stored in `workspace`.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges, n_changed = workspace.store_and_measure(edges.distinct(), F.count("*"))
    while n_changed:
        edges, n_changed = workspace.store_and_measure(
            _small_star(_large_star(edges)), F.count_if("moved")
        )
    return edges.select("node", "root")


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "least"), "root", "left")
    return joined.select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    is_not_min = F.col("root") != F.col("least")
    rewired_edges = edges.join(_min_neighbours(edges), "node").select(
        F.when(is_not_min, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | is_not_min).alias("moved"),
    )
    return rewired_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root").alias("least"))
