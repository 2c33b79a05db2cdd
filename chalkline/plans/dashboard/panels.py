"""School-level dashboard panels: the detail table and the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

from chalkline.functions.ratings import ABOVE_AVERAGE, AVERAGE, BELOW_AVERAGE, NO_DATA
from chalkline.plans.dashboard.selection import read_selected_schools

# Marker colour for each score category, and the default marker size for schools without a score.
COLORS = {
    BELOW_AVERAGE: "crimson",
    AVERAGE: "orange",
    ABOVE_AVERAGE: "lightskyblue",
    NO_DATA: "grey",
}
UNSCORED_SIZE = 0.7

# Output columns for the detail table and the map markers, including tooltip fields.
DETAIL_COLUMNS = [
    "school_name",
    "city",
    "address",
    "academic_progress",
    "test_scores",
    "star_rating",
    "score_category",
    "composite_score",
    "lat",
    "lon",
]
MARKER_COLUMNS = [
    "lat",
    "lon",
    "school_name",
    "address",
    "score_category",
    "color",
    "composite_score",
    "visual_size",
    "academic_progress",
    "test_scores",
    "school_types",
]


def with_marker_style(schools: DataFrame) -> DataFrame:
    """Add the ``color`` and ``visual_size`` of each school's map marker."""
    color_map = map_from_arrays(lit(list(COLORS)), lit(list(COLORS.values())))
    size = coalesce("composite_score", lit(UNSCORED_SIZE))
    return schools.withColumns(
        {"color": try_element_at(color_map, "score_category"), "visual_size": size}
    )


def dashboard_filtered_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table rows for each saved filter."""
    return read_selected_schools(spark, data_dir).select("filter_id", *DETAIL_COLUMNS)


def dashboard_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map markers and their tooltip fields for each saved filter."""
    return with_marker_style(read_selected_schools(spark, data_dir)).select(
        "filter_id", *MARKER_COLUMNS
    )
