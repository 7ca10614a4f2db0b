"""Account segmentation by average daily load shape."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.common.scratch import materialize
from gridtally.models.features import HOURS
from gridtally.operators.readings import filter_non_null_kwh

_ACCOUNTS_PER_TASK = 100_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class Segments:
    """Each account's cluster and distance to the centroid, and each cluster's mean load shape."""

    accounts: DataFrame
    centres: DataFrame


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Return hourly means normalised by their mean, level_kwh, for accounts with all 24 hours."""
    hourly = (
        filter_non_null_kwh(readings)
        .groupBy("account_id", F.hour("ts").alias("hour"))
        .agg(F.avg("kwh").alias("kwh"))
    )
    means = F.sort_array(F.collect_list(F.struct("hour", "kwh"))).getField("kwh")
    # Round so that floating-point summation order cannot affect the clustering.
    shape = F.transform("means", lambda kwh: F.round(kwh / F.col("level_kwh"), 10))
    return (
        hourly.groupBy("account_id")
        .agg(means.alias("means"), F.avg("kwh").alias("level_kwh"))
        .filter((F.size("means") == len(HOURS)) & (F.col("level_kwh") > 0))
        .select("account_id", "level_kwh", shape.alias("shape"))
    )


def segment_accounts(
    readings: DataFrame, num_clusters: int = 5, restarts: int = 3, seed: int = 0
) -> Segments:
    """Cluster the accounts' daily load shapes with k-means, keeping the best of several restarts."""
    clustered = materialize(
        _assign_clusters(
            materialize(compute_daily_shapes(readings)), num_clusters, restarts, seed
        )
    )
    centroids = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("accounts"),
        F.array([F.avg(F.get("shape", hour)) for hour in HOURS]).alias("mean_shape"),
    )
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    accounts = clustered.join(F.broadcast(centroids), "cluster_id").select(
        "account_id", "level_kwh", "cluster_id", distance.alias("centre_distance")
    )
    return Segments(accounts, centroids)


def _assign_clusters(
    shapes: DataFrame, num_clusters: int, restarts: int, seed: int
) -> DataFrame:
    count, has_distinct_shapes = shapes.agg(
        F.count("*"), F.min("shape") != F.max("shape")
    ).first()
    if num_clusters == 1 or not has_distinct_shapes:
        return shapes.withColumn("cluster_id", F.lit(0))
    # Centroid initialisation depends on partitioning and row order, so make both deterministic.
    num_partitions = max(count // _ACCOUNTS_PER_TASK, _MIN_TASKS)
    vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
    sorted_vectors = vectors.repartition(
        num_partitions, "account_id"
    ).sortWithinPartitions("account_id")
    k_means = KMeans(predictionCol="cluster_id", k=num_clusters, maxIter=100)
    models = (
        k_means.setSeed(seed + restart).fit(sorted_vectors)
        for restart in range(restarts)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")
