"""Audits of missing or implausible school coordinates in the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, struct

from chalkline.functions.keys import SCHOOL
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.sources.tables import read_table


def find_suspect_coordinates(schools: DataFrame) -> DataFrame:
    """Return the distinct school locations with a ``problem``, and the source row count of each.

    A city's modal cell (``home``) is the one-degree grid cell containing the most of its schools.
    Coordinates outside that cell and its eight neighbors are 'swapped' if swapping latitude and longitude
    puts them inside that area, and 'far_from_city' otherwise. The other checks do not depend on the city.
    """
    locations = schools.groupBy(*SCHOOL, "city", "latitude", "longitude").agg(
        count("*").alias("source_rows")
    )
    locations = materialize(locations).selectExpr(
        "*",
        """CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'half_missing'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS gap""",
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe",
    )
    modal_cells = materialize(
        locations.filter("gap IS NULL AND on_globe")
        .groupBy("city", floor("latitude").alias("y"), floor("longitude").alias("x"))
        .count()
        .groupBy("city")
        .agg(F.max(struct("count", "y", "x")).alias("home"))
    )
    problem_sql = f"""CASE WHEN gap IS NOT NULL THEN gap
                       WHEN on_globe AND {_near_modal_cell_sql("latitude", "longitude")} IS NOT FALSE THEN NULL
                       WHEN {_near_modal_cell_sql("longitude", "latitude")} THEN 'swapped'
                       WHEN on_globe THEN 'far_from_city'
                       ELSE 'off_globe' END AS problem"""
    joined = salted_join(locations, modal_cells, ["city"], "left")
    return joined.selectExpr(
        *SCHOOL, "city", "latitude", "longitude", problem_sql, "source_rows"
    ).dropna(subset="problem")


def school_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schools whose source coordinates are missing, zero, swapped, out of range or far from their city."""
    return find_suspect_coordinates(read_table(spark, data_dir, "geoencoded_schools"))


def _near_modal_cell_sql(lat_col: str, lon_col: str) -> str:
    return f"(abs(double(floor({lat_col})) - home.y) <= 1 AND abs(double(floor({lon_col})) - home.x) IN (0, 1, 359))"
