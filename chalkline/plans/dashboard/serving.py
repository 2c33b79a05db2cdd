"""End-to-end dashboard pipeline: export raw schools to CSV and build the panels for every saved filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize
from chalkline.plans.dashboard.kpis import format_kpis, aggregate_kpi_metrics
from chalkline.plans.dashboard.panels import (
    DETAIL_COLUMNS,
    MARKER_COLUMNS,
    with_marker_style,
)
from chalkline.plans.dashboard.school_file import parse_school_files
from chalkline.plans.dashboard.selection import apply_saved_filters
from chalkline.plans.schools.exports import to_dashboard_schema, build_school_source
from chalkline.schemas import DASHBOARD_HEADERS
from chalkline.sources.csv_files import write_csv
from chalkline.sources.landing import read_landing_folder
from chalkline.sources.tables import read_table, create_single_row_df
from chalkline.sources.warehouse import Warehouse

# Single-row table pointing to the CSV export folder that both panels were built from.
CURRENT_EXPORT = "analytics.dashboard_export"
DETAIL_TABLE = "analytics.dashboard_detail_table"
MAP_LAYER = "analytics.dashboard_map_layer"

# Composite scores are computed, so values that should be equal can differ by floating-point error.
SCORE_TOLERANCE = 1e-9


def publish_dashboard_export(
    warehouse: Warehouse, folder: str, saved_filters: DataFrame
) -> DataFrame:
    """Publish ``<folder>/dashboard`` as the current export, write its panel tables, and return KPIs per filter."""
    selected_schools = apply_saved_filters(
        materialize(parse_school_files(read_landing_folder(warehouse.spark, folder))),
        saved_filters,
    )
    warehouse.load(
        replace={
            CURRENT_EXPORT: create_single_row_df(
                warehouse.spark, folder=f"{folder}/dashboard"
            ),
            DETAIL_TABLE: selected_schools.select("filter_id", *DETAIL_COLUMNS),
            MAP_LAYER: with_marker_style(selected_schools).select(
                "filter_id", *MARKER_COLUMNS
            ),
        }
    )
    metrics = saved_filters.join(
        _aggregate_kpi_metrics_with_tolerance(warehouse.read(DETAIL_TABLE)),
        "filter_id",
        "left",
    )
    kpis = format_kpis(
        metrics.fillna({"school_rows": 0}),
        ["filter_id", "school_rows", "mean_composite_score"],
    )
    is_near_half = F.abs(col("mean_composite_score") - 0.5) <= SCORE_TOLERANCE
    average = when(is_near_half, 0.0).otherwise(col("average_composite_score"))
    return kpis.withColumn("average_composite_score", average)


def raw_to_dashboard_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the raw schools to the dashboard CSV, then publish results for every saved filter from that export."""
    warehouse = warehouse or Warehouse.scratch(spark)
    schools = build_school_source(
        read_table(spark, data_dir, "raw_school_info"),
        read_table(spark, data_dir, "gazetteer"),
    )
    folder = warehouse.new_folder("exports")
    write_csv(
        to_dashboard_schema(schools),
        f"{folder}/dashboard",
        header=list(DASHBOARD_HEADERS.values()),
    )
    return publish_dashboard_export(
        warehouse, folder, read_table(spark, data_dir, "dashboard_filters")
    )


def _aggregate_kpi_metrics_with_tolerance(selected_schools: DataFrame) -> DataFrame:
    """Run ``aggregate_kpi_metrics``, counting scores within ``SCORE_TOLERANCE`` of the maximum as tied with it."""
    score_counts = selected_schools.groupBy("filter_id", "composite_score").count()
    max_scores = materialize(
        selected_schools.groupBy("filter_id").agg(
            F.max("composite_score").alias("highest")
        )
    )
    tied_scores = skew_safe_join(score_counts, max_scores, ["filter_id"]).filter(
        f"highest - composite_score <= {SCORE_TOLERANCE}"
    )
    top_counts = tied_scores.groupBy("filter_id").agg(
        F.sum("count").alias("top_performing")
    )
    return (
        aggregate_kpi_metrics(selected_schools, ["filter_id"])
        .drop("top_performing")
        .join(top_counts, "filter_id", "left")
    )
