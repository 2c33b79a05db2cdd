"""Build the models in dependency order: dimensions, the fact table, then the mart that joins them."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.lineage import union_all
from chalkline.plans.models.dimensions import DIMENSIONS
from chalkline.plans.models.facts import REVIEWS_FACT, build_review_facts
from chalkline.plans.models.marts import SCHOOL_MART, mart_over_fact_sql
from chalkline.plans.models.sources import register_source
from chalkline.sources.tables import read_validated
from chalkline.sources.warehouse import Warehouse

# Maps each model to its materialization, in build order.
MODELS = {dimension.view: "view" for dimension in DIMENSIONS} | {
    REVIEWS_FACT: "table",
    SCHOOL_MART: "view",
}

# The mart's underlying view, which retains ``school_id``.
KEYED_MART = "analytics.keyed_school_mart"


def build_models(
    warehouse: Warehouse,
    schools_table: str,
    reviews: DataFrame,
    load_id: str | None = None,
) -> None:
    """Create or replace all five models from the named school table and a stored review table.

    The fact table write is skipped if a build with the same ``load_id`` has already completed.
    """
    for dimension in DIMENSIONS:
        dimension.publish(warehouse, schools_table)
    if not warehouse.finished(load_id):
        warehouse.load(load_id, replace={REVIEWS_FACT: build_review_facts(reviews)})
    catalog = warehouse.catalog
    dimensions = [catalog.name(dimension.view) for dimension in DIMENSIONS]
    catalog.publish_view(
        KEYED_MART,
        mart_over_fact_sql(warehouse.spark, dimensions, catalog.name(REVIEWS_FACT)),
    )
    catalog.publish_view(
        SCHOOL_MART, f"SELECT * EXCEPT (school_id) FROM {catalog.name(KEYED_MART)}"
    )


def build_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per built model with its layer, materialization and row count."""
    reports = []
    for model, materialization in MODELS.items():
        layer, name = model.split(".")
        labels = [
            f"'{name}' AS model",
            f"'{layer}' AS layer",
            f"'{materialization}' AS materialization",
        ]
        reports.append(
            warehouse.read(model).selectExpr(*labels, "count(*) AS row_count")
        )
    return union_all(reports)


def school_performance_reviews_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the school mart and its upstream models from the two staging sources, and return the mart."""
    return _build_from_sources(warehouse or Warehouse.scratch(spark), data_dir).read(
        SCHOOL_MART
    )


def warehouse_model_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all five models from the two staging sources, and report their row counts."""
    return build_report(
        _build_from_sources(warehouse or Warehouse.scratch(spark), data_dir)
    )


def _build_from_sources(warehouse: Warehouse, data_dir: str) -> Warehouse:
    reviews = read_validated(warehouse.spark, data_dir, "reviews_sentiment")
    build_models(
        warehouse, register_source(warehouse, data_dir, "geoencoded_schools"), reviews
    )
    return warehouse
