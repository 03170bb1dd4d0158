"""Graph analysis of taxi zones. Trips are scanned once and aggregated into one edge per route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.operators.graphs import page_rank, shortest_paths, successor_components
from cabstar.reports.routes import route_counts, route_durations
from cabstar.session import materialize
from cabstar.sources import extracts

_EDGE_COLUMN_RENAMES = {"pulocationid": "source", "dolocationid": "target"}


def flow_ranks(trips: DataFrame) -> DataFrame:
    """Compute each zone's arrivals and PageRank, with edges weighted by trip count."""
    edges = materialize(
        route_counts(trips).withColumnsRenamed(
            {**_EDGE_COLUMN_RENAMES, "trips": "weight"}
        )
    )
    arrivals = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    ranked = page_rank(edges).join(arrivals, "node", "left").fillna(0, "arrivals")
    return ranked.selectExpr("node AS location_id", "arrivals", "score")


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median route duration as edge cost."""
    edges = materialize(
        route_durations(trips)
        .withColumnsRenamed(_EDGE_COLUMN_RENAMES)
        .filter((F.col("source") != F.col("target")) & (F.col("trips") >= min_trips))
        .selectExpr("source", "target", "p50_seconds AS cost")
    )
    direct_routes = edges.withColumnRenamed("cost", "direct_seconds")
    paths = shortest_paths(edges).join(direct_routes, ["source", "target"], "left")
    return paths.selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        "cost AS path_seconds",
        "hops AS legs",
        "direct_seconds",
    )


def catchment_groups(trips: DataFrame) -> DataFrame:
    """Cluster zones into service areas by linking each to its highest-affinity destination.

    Affinity is the route's trip count times its share of the destination's arrivals.
    """
    edges = route_counts(trips).withColumnsRenamed(_EDGE_COLUMN_RENAMES)
    edges = materialize(edges.filter(F.col("source") != F.col("target")))
    affinity = F.col("trips") ** 2 / F.sum("trips").over(Window.partitionBy("target"))
    top_target = F.min_by("target", F.struct(-F.col("bond"), "target")).alias(
        "main_destination"
    )
    successors = edges.withColumn("bond", affinity).groupBy("source").agg(top_target)
    zones = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    zones = materialize(
        zones.join(successors, "source", "left").withColumnRenamed("source", "node")
    )

    successor_edges = zones.selectExpr(
        "node AS source", "coalesce(main_destination, node) AS target"
    )
    component_window = Window.partitionBy("label")
    return zones.join(successor_components(successor_edges), "node").select(
        F.col("node").alias("location_id"),
        "main_destination",
        F.min("node").over(component_window).alias("group_id"),
        F.count("*").over(component_window).alias("group_size"),
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank: how often a cab that always takes the next rider would visit them."""
    return flow_ranks(extracts.bronze_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between zones, including pairs with no direct trips."""
    return fastest_paths(extracts.bronze_trips(spark, data_dir))


def zone_catchment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas based on the trips between them."""
    return catchment_groups(extracts.bronze_trips(spark, data_dir))
