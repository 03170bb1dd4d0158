"""Cluster zones by hourly pickup profile, e.g. into commuter, office and nightlife areas."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions.trips import all_not_null, is_valid, trip_count
from cabstar.schemas import PICKUP
from cabstar.session import run_concurrently, materialize
from cabstar.sources import extracts

HOURS = range(24)

# k-means converges to a local optimum, so run it with several seeds and keep the best result.
_NUM_RESTARTS = 8


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return each zone's trip count and ``profile``, the share of its pickups in each of 24 hours."""
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in HOURS))
    return (
        trips.filter(is_valid() & all_not_null(PICKUP, "pulocationid"))
        .select("pulocationid", F.hour(PICKUP).alias("hour"))
        .groupBy("pulocationid")
        .agg(trip_count(), hourly_counts.alias("profile"))
        .filter(F.col("trips") >= min_trips)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("trips"))
        )
    )


def rhythm_clusters(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 24
) -> DataFrame:
    """Return each zone's k-means cluster and the distance from its profile to the centroid."""
    profiles = materialize(hourly_profiles(trips, min_trips))
    features = array_to_vector(F.col("profile"))
    # Deduplicate profiles into weighted points so that the initial centroids are distinct.
    points = materialize(
        profiles.groupBy("profile").count().withColumn("features", features)
    )
    num_clusters = min(num_clusters, points.count())
    if num_clusters < 2:
        return profiles.selectExpr(
            "pulocationid", "trips", "0 AS cluster", "0D AS distance"
        )

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        params = {"initMode": "random", "seed": seed, "tol": 1e-9, "maxIter": 500}
        kmeans = KMeans(
            k=num_clusters, weightCol="count", predictionCol="cluster", **params
        )
        model = kmeans.fit(points)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, model

    runs = run_concurrently(trips.sparkSession, fit_kmeans, range(_NUM_RESTARTS))
    *_, best_model = min(runs, key=lambda run: run[:2])
    centroid = F.lit([centroid.tolist() for centroid in best_model.clusterCenters()])[
        F.col("cluster")
    ]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    clustered = best_model.transform(profiles.withColumn("features", features))
    return clustered.select(
        "pulocationid", "trips", "cluster", distance.alias("distance")
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into four clusters by hourly pickup profile."""
    return rhythm_clusters(extracts.bronze_trips(spark, data_dir))
