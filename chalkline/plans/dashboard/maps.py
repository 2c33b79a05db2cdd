"""Geospatial analysis of schools: grid aggregation, clustering and nearby higher-rated schools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, explode, expr, lit, struct

from chalkline.functions.keys import SCHOOL, school_id
from chalkline.functions.ratings import ABOVE_AVERAGE, BELOW_AVERAGE
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.operators.spatial import find_nearest_neighbours, with_cluster
from chalkline.plans.dashboard.selection import filter_with_coordinates
from chalkline.sources.tables import read_table

ZOOM_LEVELS = (1, 8, 64)


def aggregate_grid_cells(
    schools: DataFrame, cells_per_degree: tuple[int, ...] = ZOOM_LEVELS
) -> DataFrame:
    """Return one row per zoom level and non-empty grid cell, with its centroid, mean score and most frequent category."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    category_totals = (
        filter_with_coordinates(schools)
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .selectExpr(
            "*",
            "floor(lat * cells_per_degree) AS cell_y",
            "floor(lon * cells_per_degree) AS cell_x",
        )
        .groupBy(*cell_keys, "score_category")
        .agg(
            count("*").alias("members"),
            count("composite_score").alias("scored"),
            *[
                F.sum(column).alias(column)
                for column in ("lat", "lon", "composite_score")
            ],
        )
    )
    most_frequent = expr(
        "min(struct(-members, score_category)) FILTER (WHERE score_category IS NOT NULL)"
    )
    return category_totals.groupBy(*cell_keys).agg(
        expr("sum(members) AS school_rows"),
        expr("sum(lat) / sum(members) AS center_lat"),
        expr("sum(lon) / sum(members) AS center_lon"),
        expr("try_divide(sum(composite_score), sum(scored)) AS mean_composite_score"),
        most_frequent["score_category"].alias("main_category"),
    )


def get_geolocated_schools(schools: DataFrame) -> DataFrame:
    """Deduplicate schools with valid coordinates, keeping the minimum position and flagging categories seen in any row."""
    category = col("score_category")
    return (
        schools.dropna(subset=SCHOOL)
        .filter("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
        .groupBy(*SCHOOL)
        .agg(
            F.min(struct("lat", "lon")).alias("position"),
            bool_or(category == BELOW_AVERAGE).alias("below_average"),
            bool_or(category == ABOVE_AVERAGE).alias("above_average"),
        )
    )


def find_better_neighbours(
    schools: DataFrame, k: int = 3, radius_km: float = 5.0
) -> DataFrame:
    """For each below-average school, find the ``k`` nearest other above-average schools within the radius."""
    geolocated = materialize(get_geolocated_schools(schools)).withColumn(
        "id", struct(SCHOOL)
    )
    origins, targets = (
        geolocated.filter(flag).select("id", "position")
        for flag in ("below_average", "above_average")
    )
    return find_nearest_neighbours(origins, targets, k, radius_km).selectExpr(
        "origin.*",
        "nearness",
        "target.school_name AS better_name",
        "target.address AS better_address",
        "distance_km",
    )


def cluster_schools_by_distance(
    schools: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Cluster schools connected by hops of at most ``radius_km`` and return each with its cluster's id, size and centroid."""
    members = materialize(
        with_cluster(
            get_geolocated_schools(schools).select(*SCHOOL, school_id(), "position"),
            radius_km,
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("school_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        avg("position.lat").alias("center_lat"),
        avg("position.lon").alias("center_lon"),
    )
    return salted_join(members.select(*SCHOOL, "cluster"), clusters, ["cluster"]).drop(
        "cluster"
    )


def map_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schools by map grid cell at three zoom levels."""
    return aggregate_grid_cells(read_table(spark, data_dir, "dashboard_schools"))


def nearby_better_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three above-average schools within five kilometres of each below-average one."""
    return find_better_neighbours(read_table(spark, data_dir, "dashboard_schools"))


def school_map_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the schools that lie within a kilometre of one another."""
    return cluster_schools_by_distance(read_table(spark, data_dir, "dashboard_schools"))
