"""School dimensions: projections of the school source with a hashed surrogate key.

They are defined in SQL because they are published as persistent views. None is unique per school:
a school loaded with two sets of coordinates keeps both, and the performance dimension keeps every source row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.keys import SCHOOL, SCHOOL_ID_SQL, normalized_key_sql
from chalkline.functions.ratings import GRADE_LABELS, SUBSCORES
from chalkline.plans.models.sources import register_source
from chalkline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A ``dim.<name>`` view with ``school_id`` and a subset of the school source columns."""

    name: str
    columns: tuple[str, ...]
    distinct: bool = False
    key_sql: str = SCHOOL_ID_SQL

    @property
    def view(self) -> str:
        """The dimension's view name in the warehouse."""
        return f"dim.{self.name}"

    def sql(self, source_table: str) -> str:
        """Return the query that selects this dimension from ``source_table``."""
        quantifier = "DISTINCT" if self.distinct else "ALL"
        return f"SELECT {quantifier} {self.key_sql} AS school_id, {', '.join(self.columns)} FROM {source_table}"

    def of(self, schools: DataFrame) -> DataFrame:
        """Build the dimension from a DataFrame of schools."""
        return schools.sparkSession.sql(self.sql("{schools}"), schools=schools)

    def publish(self, warehouse: Warehouse, source_table: str) -> None:
        """Create or replace the view over ``source_table``."""
        warehouse.catalog.publish_view(self.view, self.sql(source_table))


_RATINGS = ("gso_rating", "academic_progress", "test_scores", "equity_scores")

LOCATION = Dimension(
    "location_dim",
    (*SCHOOL, "city", "coordinates", "latitude", "longitude"),
    distinct=True,
)
DETAILS = Dimension(
    "school_details_dim",
    (*SCHOOL, "school_link", "school_types", *GRADE_LABELS),
    distinct=True,
)
PERFORMANCE = Dimension(
    "school_performance_dim", (*SCHOOL, *_RATINGS, "score_category")
)
DIMENSIONS = (LOCATION, DETAILS, PERFORMANCE)

# Variants with a normalized key that ignores case and padding, but is null when coordinates are missing.
_NORMALIZED_KEY = normalized_key_sql(*SCHOOL, "city", "coordinates")
NORMALIZED_DETAILS = Dimension(
    "school_details_normalized_key",
    (
        *SCHOOL,
        "city",
        "school_link",
        "review_link",
        "array_join(school_types, ',') AS school_types",
        *GRADE_LABELS,
    ),
    key_sql=_NORMALIZED_KEY,
)
NORMALIZED_PERFORMANCE = Dimension(
    "school_performance_normalized_key",
    (
        *_RATINGS,
        "star_rating",
        *(f"normalized_{score}" for score in SUBSCORES),
        "composite_score",
        "score_category",
    ),
    key_sql=_NORMALIZED_KEY,
)


def location_dim(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the distinct cities and coordinates of each school."""
    return _publish(LOCATION, data_dir, warehouse or Warehouse.scratch(spark))


def school_details_dim(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the distinct links, school types and grade flags of each school."""
    return _publish(DETAILS, data_dir, warehouse or Warehouse.scratch(spark))


def school_performance_dim(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the ratings of every row in the school source."""
    return _publish(PERFORMANCE, data_dir, warehouse or Warehouse.scratch(spark))


def school_details_normalized_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the details of every school row with a normalized key that ignores case and padding."""
    return _publish(NORMALIZED_DETAILS, data_dir, warehouse or Warehouse.scratch(spark))


def school_performance_normalized_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all scores of every school row with a normalized key that ignores case and padding."""
    return _publish(
        NORMALIZED_PERFORMANCE, data_dir, warehouse or Warehouse.scratch(spark)
    )


def _publish(dimension: Dimension, data_dir: str, warehouse: Warehouse) -> DataFrame:
    dimension.publish(
        warehouse, register_source(warehouse, data_dir, "geoencoded_schools")
    )
    return warehouse.read(dimension.view)
