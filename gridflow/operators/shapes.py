"""Cluster units by their daily output profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    zip_with,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.times import period_number
from gridflow.market import DAY, HOUR
from gridflow.schemas import UNIT_KEY

HOURS_PER_DAY = DAY // HOUR

_MAX_ITERATIONS = 200
_SEEDS = range(10)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean power by hour of day, scaled to a peak magnitude of 1, for units with readings in every hour."""
    hour = pmod(period_number("event_time", HOUR), lit(HOURS_PER_DAY)).alias("hour")
    hourly_means = array_sort(collect_list(struct("hour", "mean_mw")))["mean_mw"]
    return (
        readings.groupBy(*UNIT_KEY, hour)
        .agg(count("*").alias("readings"), avg("power_mw").alias("mean_mw"))
        .groupBy(*UNIT_KEY)
        .agg(F.sum("readings").alias("readings"), hourly_means.alias("means"))
        .withColumn("peak", greatest(array_max("means"), -array_min("means")))
        .where((F.size("means") == HOURS_PER_DAY) & (col("peak") > 0))
        .select(
            *UNIT_KEY,
            "readings",
            transform("means", lambda mean: mean / col("peak")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` to the centroid.

    No cluster is empty. With at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = checkpoint_to_scratch(profiles)
    distinct_profiles = sorted(
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        position = array_position(_profiles_literal(distinct_profiles), col("profile"))
        return profiles.withColumns(
            {"cluster": (position - 1).cast("int"), "distance": lit(0.0)}
        )

    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    clustered = _fit_kmeans(vectors, num_clusters).transform(vectors).drop("features")
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = [
        centroid
        for _, centroid in sorted(
            clustered.groupBy("cluster").agg(mean_profile).collect()
        )
    ]
    squared_diffs = zip_with(
        "profile",
        get(_profiles_literal(centroids), "cluster"),
        lambda x, mean: (x - mean) ** 2,
    )
    return clustered.withColumn(
        "distance", sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    # Poor initialisation can leave a cluster empty; if so, retry with another seed.
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=_MAX_ITERATIONS, tol=1e-9
        )
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"The profiles are too alike to form {num_clusters} clusters.")


def _profiles_literal(profiles: list[list[float]]) -> Column:
    return lit(profiles).cast("array<array<double>>")
