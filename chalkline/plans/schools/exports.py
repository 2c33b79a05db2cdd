"""CSV exports built from the raw schools: the school feed and the dashboard extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    col,
    expr,
    lit,
    lower,
    transform,
    try_divide,
    when,
)

from chalkline.functions.ratings import (
    SECTOR_LABELS,
    SUBSCORES,
    mean_ignore_nulls_sql,
    parse_rating,
)
from chalkline.functions.text import empty_to_null
from chalkline.plans.schools.staging import enrich_schools
from chalkline.schemas import DASHBOARD_HEADERS, SCHEMAS
from chalkline.sources.csv_files import export_csv
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

_TEXT_COLUMNS = ("school_name", "address", "review_link", "school_link", "city")


def build_school_source(raw_schools: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Transform raw schools to the ``geoencoded_schools`` schema.

    Each subscore is also min-max scaled to [0, 1] over ``raw_schools``, and the
    composite score is the mean of a school's scaled subscores.
    """
    scaled_scores = _normalize_subscores(raw_schools)
    return (
        enrich_schools(raw_schools, gazetteer)
        .withColumnRenamed("gs_rating", "gso_rating")
        .withColumns(
            {
                column: parse_rating(column)
                for column in ("gso_rating", "star_rating", *SUBSCORES)
            }
        )
        .withColumns(
            {column: empty_to_null(column) for column in _TEXT_COLUMNS} | scaled_scores
        )
        .withColumn("composite_score", expr(mean_ignore_nulls_sql(*scaled_scores)))
        .withColumn("coordinates", expr("string(latitude) || ',' || string(longitude)"))
        .select(SCHEMAS["geoencoded_schools"].names)
    )


def to_dashboard_schema(schools: DataFrame) -> DataFrame:
    """Convert ``geoencoded_schools`` rows to the ``dashboard_schools`` schema."""
    labels = transform("school_types", lambda label: lower(label))
    flags = {
        flag: array_contains(labels, label.lower()).eqNullSafe(True)
        for flag, label in SECTOR_LABELS.items()
    }
    joined_types = when(array_size("school_types") > 0, array_join("school_types", ","))
    return (
        schools.withColumns({**flags, "school_types": joined_types})
        .withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
        .select(SCHEMAS["dashboard_schools"].names)
    )


def school_feed_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the cleaned, scored and geocoded schools as CSV files for the school feed."""
    schools = build_school_source(
        read_table(spark, data_dir, "raw_school_info"),
        read_table(spark, data_dir, "gazetteer"),
    )
    return export_csv(
        schools,
        f"{(warehouse or Warehouse.scratch(spark)).new_folder('exports')}/schools",
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the dashboard's CSV files from the raw schools."""
    schools = build_school_source(
        read_table(spark, data_dir, "raw_school_info"),
        read_table(spark, data_dir, "gazetteer"),
    )
    folder = (
        f"{(warehouse or Warehouse.scratch(spark)).new_folder('exports')}/dashboard"
    )
    return export_csv(
        to_dashboard_schema(schools), folder, header=list(DASHBOARD_HEADERS.values())
    )


def _normalize_subscores(raw_schools: DataFrame) -> dict[str, Column]:
    """Build the min-max scaled ``normalized_`` columns using literal bounds. A column is null if min equals max."""
    bounds_exprs = [
        array(F.min(parse_rating(score)), F.max(parse_rating(score)))
        for score in SUBSCORES
    ]
    scaled_scores = {}
    for score, bounds in zip(SUBSCORES, raw_schools.select(bounds_exprs).first()):
        min_value, max_value = (lit(bound).cast("double") for bound in bounds)
        scaled_scores[f"normalized_{score}"] = try_divide(
            col(score) - min_value, max_value - min_value
        )
    return scaled_scores
