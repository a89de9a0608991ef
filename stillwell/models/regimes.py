"""Cluster stations by the autocorrelation of their water level at lags of 6, 12 and 24 hours.

Tidal gauges have negative autocorrelation at six hours and positive at twelve. Slow rivers are
highly correlated at all three lags, while the autocorrelation of flashy rivers decays quickly.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAGS = (6, 12, 24)
PROFILE_COLUMNS = tuple(f"r{lag}" for lag in LAGS)
NUM_REGIMES = 4
# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
_SEEDS = (1, 2)


def fit_centroids(profiles: DataFrame, k: int = NUM_REGIMES) -> list[tuple[float, ...]]:
    """Return up to `k` k-means centroids over `PROFILE_COLUMNS`, in ascending order.

    If there are at most `k` distinct profiles, they are returned as the centroids.
    """
    distinct_profiles = profiles.select(*PROFILE_COLUMNS).distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return sorted(map(tuple, distinct_profiles))
    vectors = profiles.select(
        array_to_vector(F.array(*PROFILE_COLUMNS)).alias("features")
    )
    best_model = min(
        (KMeans(k=k, seed=seed, maxIter=50).fit(vectors) for seed in _SEEDS),
        key=_training_cost,
    )
    return sorted(
        tuple(map(float, centroid)) for centroid in best_model.clusterCenters()
    )


def centroids_to_df(
    spark: SparkSession, centroids: list[tuple[float, ...]]
) -> DataFrame:
    """Convert centroids to a DataFrame with `regime` and the `PROFILE_COLUMNS`."""
    exploded = F.posexplode(
        F.lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")
    )
    df = spark.range(1, numPartitions=1).select(exploded.alias("regime", "centre"))
    return df.select(
        "regime",
        *(
            F.col("centre")[index].alias(name)
            for index, name in enumerate(PROFILE_COLUMNS)
        ),
    )


def with_regime(profiles: DataFrame, centroids: list[tuple[float, ...]]) -> DataFrame:
    """Add `regime`, the index of the nearest centroid."""
    squared_distances = (
        sum(
            (F.col(name) - value) ** 2 for name, value in zip(PROFILE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    distances = F.array(*squared_distances).cast("array<double>")
    return profiles.withColumn(
        "regime", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _training_cost(model) -> float:
    return model.summary.trainingCost
