"""Compute and format the dashboard KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    rank,
    struct,
)

from chalkline.functions.ratings import ABOVE_AVERAGE, BELOW_AVERAGE
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.plans.dashboard.selection import (
    ALL,
    GRADE_FLAGS,
    SECTOR_FLAGS,
    get_matching_choices,
    has_scores,
    filter_with_coordinates,
    read_selected_schools,
    apply_saved_filters,
)
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

KPI_CUBE = "analytics.dashboard_kpi_cube"

_COUNT_COLUMNS = ["top_performing", "needing_attention", "above_average", "with_scores"]


def aggregate_kpi_metrics(schools: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's row count, mean composite score, count of rows with the top score, and category counts.

    Pre-aggregating by score counts the ties for the top score without a second pass over the schools.
    """
    category = col("score_category")
    counts_by_score = schools.groupBy(*keys, "composite_score").agg(
        count("*").alias("school_rows"),
        count("composite_score").alias("scored_rows"),
        count_if(category == BELOW_AVERAGE).alias("needing_attention"),
        count_if(category == ABOVE_AVERAGE).alias("above_average"),
        count_if(has_scores()).alias("with_scores"),
    )
    return counts_by_score.groupBy(*keys).agg(
        F.sum("school_rows").alias("school_rows"),
        expr(
            "try_divide(sum(composite_score * scored_rows), sum(scored_rows)) AS mean_composite_score"
        ),
        expr("coalesce(max_by(scored_rows, composite_score), 0) AS top_performing"),
        *[F.sum(column).alias(column) for column in _COUNT_COLUMNS[1:]],
    )


def format_kpis(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Format ``aggregate_kpi_metrics`` output: round the mean to a whole number (half-even) and add two percentages."""
    percentages = [
        f"coalesce(try_divide(100D * {column}, with_scores), 0D) AS {column}_pct"
        for column in ("needing_attention", "above_average")
    ]
    average = "rint(mean_composite_score) AS average_composite_score"
    return metrics.fillna(0, _COUNT_COLUMNS).selectExpr(
        *keys, average, *_COUNT_COLUMNS, *percentages
    )


def compute_kpis_by_filter(schools: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return one row of KPIs per saved filter, including filters that match no schools."""
    metrics = aggregate_kpi_metrics(
        apply_saved_filters(schools, saved_filters), ["filter_id"]
    )
    return format_kpis(saved_filters.join(metrics, "filter_id", "left"), ["filter_id"])


def format_kpi_tiles(kpis: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot each row of ``format_kpis`` output into the display text for the four tiles."""
    null_pct = lit(None).cast("string")
    tiles = [
        (
            "Average Composite Score",
            expr("string(try_cast(average_composite_score AS decimal(38, 2)))"),
            null_pct,
        ),
        ("Top Performing Schools", expr("string(top_performing)"), null_pct),
        (
            "Schools Needing Attention",
            expr("string(needing_attention)"),
            _format_percentage("needing_attention"),
        ),
        (
            "Above Average Schools",
            expr("string(above_average)"),
            _format_percentage("above_average"),
        ),
    ]
    tile_structs = [
        struct(lit(tile_no), lit(title), value, pct)
        for tile_no, (title, value, pct) in enumerate(tiles, 1)
    ]
    return kpis.select(
        *keys, inline(array(tile_structs)).alias("tile_no", "title", "figure", "share")
    )


def count_by_category(selected_schools: DataFrame) -> DataFrame:
    """Count each filter's schools by score category and rank the categories. Equal counts share a rank."""
    rank_window = Window.partitionBy("filter_id").orderBy(desc("school_rows"))
    return (
        selected_schools.filter("score_category IS NOT NULL")
        .groupBy("filter_id", "score_category")
        .agg(count("*").alias("school_rows"))
        .withColumn("category_rank", rank().over(rank_window))
    )


def get_top_performers(selected_schools: DataFrame) -> DataFrame:
    """Return all schools tied for each filter's top score. Avoids a ranking window because there can be many ties."""
    scores = selected_schools.select(
        "filter_id", "school_name", "city", "address", "composite_score"
    )
    max_scores = materialize(
        scores.groupBy("filter_id").agg(
            F.max("composite_score").alias("composite_score")
        )
    )
    return salted_join(scores, max_scores, ["filter_id", "composite_score"], "semi")


def build_kpi_cube(schools: DataFrame) -> DataFrame:
    """Aggregate KPI metrics for each combination of city (null for all cities), grade level and school type."""
    exploded = (
        filter_with_coordinates(schools)
        .withColumn(
            "grade_level",
            explode(array_prepend(get_matching_choices(GRADE_FLAGS), ALL)),
        )
        .withColumn(
            "school_type",
            explode(array_prepend(get_matching_choices(SECTOR_FLAGS), ALL)),
        )
        .withColumn("city", expr("explode(array_distinct(array(city, NULL)))"))
    )
    return aggregate_kpi_metrics(exploded, ["city", "grade_level", "school_type"])


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    schools = read_table(spark, data_dir, "dashboard_schools")
    return compute_kpis_by_filter(
        schools, read_table(spark, data_dir, "dashboard_filters")
    )


def dashboard_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the four KPI tiles for each saved filter."""
    return format_kpi_tiles(dashboard_kpis(spark, data_dir), ["filter_id"])


def dashboard_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by score category for each saved filter."""
    return count_by_category(read_selected_schools(spark, data_dir))


def dashboard_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-scoring schools for each saved filter."""
    return get_top_performers(read_selected_schools(spark, data_dir))


def dashboard_kpi_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Precompute and store KPIs for all single-value filter combinations so the dashboard can look them up."""
    cube = build_kpi_cube(read_table(spark, data_dir, "dashboard_schools"))
    return (warehouse or Warehouse.scratch(spark)).replace(KPI_CUBE, cube)


def _format_percentage(count_column: str) -> Column:
    """Format a count as a percentage of schools with scores. Uses decimals so that half-even rounding is exact."""
    percent_sql = f"bround(coalesce(try_divide(CAST(100 * {count_column} AS decimal(19, 0)), with_scores), 0), 2)"
    return expr(f"'(' || string({percent_sql}) || '%)'")
