"""Cluster schools into peer groups by subscore, using k-means with fixed initial centroids.

MLlib's k-means initializes its centroids randomly. Fixed centroids keep the group order stable
across runs, with group 1 scoring lowest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, element_at, expr, lit, struct

from chalkline.functions.keys import SCHOOL
from chalkline.functions.ratings import SUBSCORES
from chalkline.operators.lineage import materialize
from chalkline.sources.tables import read_table

Centroid = tuple[float, ...]

INITIAL_CENTROIDS = ((2, 2, 2), (4, 4, 4), (6, 6, 6), (8, 8, 8), (10, 10, 10))
ITERATIONS = 10

_CENTROID_COLUMNS = ("center_test", "center_progress", "center_equity")


def assign_peer_groups(
    schools: DataFrame,
    initial_centroids: Sequence[Centroid] = INITIAL_CENTROIDS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each fully scored school with its group from the last iteration, and the group's size and final centroid.

    The iterations run over the distinct score combinations, weighted by school count.
    """
    points = materialize(
        schools.dropna(subset=[*SCHOOL, *SUBSCORES])
        .groupBy(*SCHOOL)
        .agg(*[F.max(score).alias(score) for score in SUBSCORES])
    )
    weighted_points = materialize(
        points.groupBy(*SUBSCORES).agg(count("*").alias("schools"))
    )
    updated_centroids = list(initial_centroids)
    for _ in range(iterations):
        centroids = updated_centroids
        sizes, updated_centroids = _update_centroids(weighted_points, centroids)
        if updated_centroids == centroids:
            break

    groups = [
        struct(
            lit(size).cast("long").alias("group_size"),
            *[
                lit(float(value)).alias(name)
                for value, name in zip(centroid, _CENTROID_COLUMNS)
            ],
        )
        for size, centroid in zip(sizes, updated_centroids)
    ]
    return (
        points.withColumn("peer_group", _nearest(centroids))
        .withColumn("details", element_at(array(groups), col("peer_group")))
        .select(*SCHOOL, "peer_group", "details.*")
    )


def school_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the schools into five peer groups by their subscores."""
    return assign_peer_groups(read_table(spark, data_dir, "geoencoded_schools"))


def _nearest(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({score} - {value}D, 2)" for score, value in zip(SUBSCORES, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))))"
    )


def _update_centroids(
    weighted_points: DataFrame, centroids: Sequence[Centroid]
) -> tuple[list[int], list[Centroid]]:
    """Return each cluster's size and updated centroid. An empty cluster keeps its previous centroid."""
    means = [expr(f"sum({score} * schools) / sum(schools)") for score in SUBSCORES]
    sizes = [0] * len(centroids)
    updated_centroids = list(centroids)
    for group, size, *mean in (
        weighted_points.groupBy(_nearest(centroids))
        .agg(F.sum("schools"), *means)
        .take(len(centroids))
    ):
        sizes[group - 1], updated_centroids[group - 1] = size, tuple(mean)
    return sizes, updated_centroids
