"""Convert an embedding table to the common input schema of the vector operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one row per `vec_id`, with `vector` set to null unless all its components are finite.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    is_single_precision = df.select(vector_column).dtypes[0][1] == "array<float>"
    vector = (
        F.col(vector_column)
        if is_single_precision
        else F.col(vector_column).cast("array<double>")
    )
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.when(is_finite, vector).alias("vector"),
    )
    return (
        vectors.filter(F.isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
