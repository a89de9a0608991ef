"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.operators.joins import SizedTable, lookup_join, materialize_with_size
from stillwell.scratch import checkpoint, checkpoint_and_measure, successive_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with a representative node of its `component`.

    In each iteration, a node takes the label with the smallest hash among itself and its neighbours.
    The hash is reseeded every iteration, so even a long chain shrinks by a constant factor each time.
    """
    edges = checkpoint(edges.toDF("one", "other").distinct())
    labels = edges.select(F.explode(F.array("one", "other")).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    with successive_tables(edges.sparkSession) as replace_table:
        for seed in count():
            label_map = _propagate_min_labels(edges, seed)
            labels = checkpoint(_apply_relabeling(labels, "component", label_map))
            contracted = _apply_relabeling(
                _apply_relabeling(edges, "one", label_map), "other", label_map
            ).filter("one != other")
            edges, n_edges = checkpoint_and_measure(
                contracted.distinct(), F.count("*"), store=replace_table
            )
            if not n_edges:
                return labels


def _propagate_min_labels(edges: DataFrame, seed: int) -> SizedTable:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
            for endpoint in edges.columns
        )
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("old"), min_endpoint.alias("offer")
    )
    return materialize_with_size(
        candidates.groupBy("old").agg(F.min("offer")["name"].alias("new"))
    )


def _apply_relabeling(df: DataFrame, column: str, label_map: SizedTable) -> DataFrame:
    joined = lookup_join(df.withColumn("old", F.col(column)), label_map, ["old"])
    return joined.withColumn(column, F.coalesce("new", "old")).drop("old", "new")
