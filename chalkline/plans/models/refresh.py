"""Incremental refresh of the materialized mart, recomputing only schools with new staging rows.

Each staging load is read once. Its school rows and pre-aggregated review list chunks are written to two
intermediate tables sorted by the hashed ``school_id``. A refresh reads only the changed schools from
these tables, using Parquet statistics to skip all other row groups.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chalkline.functions.keys import SCHOOL, school_id
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import materialize
from chalkline.plans.feeds.loading import load_feeds, seed_staging
from chalkline.plans.feeds.records import FEEDS
from chalkline.plans.feeds.withdrawal import WITHDRAWN_FILES
from chalkline.plans.models.facts import build_review_facts
from chalkline.plans.models.marts import build_mart_from_chunks
from chalkline.plans.models.review_lists import build_bounded_chunks
from chalkline.sources.keyed import KeyedTable
from chalkline.sources.landing import Landing
from chalkline.sources.tables import create_single_row_df
from chalkline.sources.warehouse import LOAD_COLUMN, Warehouse

STORED_MART = "analytics.stored_school_mart"
MART_SCHOOLS = "analytics.stored_mart_schools"
MART_CHUNKS = "analytics.stored_mart_chunks"

# High-water marks, one row per batch: the latest load of each staging table applied to the two tables above.
MART_PROGRESS = "analytics.stored_school_mart_progress"

# Maximum changed schools to push down as an IN filter. Larger sets use a join, as they hit most row groups anyway.
MAX_NAMED_SCHOOLS = 500


def get_or_build_mart(warehouse: Warehouse) -> KeyedTable:
    """Return the materialized mart, fully rebuilding it if missing or if files were withdrawn since its last write."""
    mart = KeyedTable(warehouse, STORED_MART, ["school_id"])
    if mart.stamp() <= _get_latest_stamp(warehouse, WITHDRAWN_FILES):
        _apply_staging_loads(warehouse, start_over=True)
        mart.replace(
            _build_mart_rows(warehouse, lambda rows: rows).sortWithinPartitions(
                "school_id"
            )
        )
    return mart


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Upsert the mart rows of schools with new staging data, and report the changes per school."""
    mart = get_or_build_mart(warehouse)
    _apply_staging_loads(warehouse, start_over=False)
    changed_schools = materialize(_find_changed_schools(warehouse, after=mart.stamp()))
    collected_ids = [
        row.school_id for row in changed_schools.take(MAX_NAMED_SCHOOLS + 1)
    ]

    def filter_to_changed(rows: DataFrame) -> DataFrame:
        if len(collected_ids) <= MAX_NAMED_SCHOOLS:
            return rows.filter(col("school_id").isin(collected_ids))
        return salted_join(
            rows, changed_schools.select("school_id"), ["school_id"], "semi"
        )

    before = after = filter_to_changed(mart.read().select("school_id", "polarity"))
    if collected_ids:
        mart.upsert(_build_mart_rows(warehouse, filter_to_changed))
        after = mart.last_change()
    return (
        _summarize_mart_rows(after, "after")
        .join(_summarize_mart_rows(before, "before"), "school_id", "left")
        .join(changed_schools, "school_id")
        .fillna({"rows_before": 0})
        .select(
            "school_id",
            "rows_before",
            "rows_after",
            "new_reviews",
            "polarity_before",
            "polarity_after",
        )
    )


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new files and refresh the materialized mart for the affected schools."""
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_staging(warehouse, data_dir)
    get_or_build_mart(warehouse)
    load_feeds(warehouse, Landing.of(spark, data_dir))
    return refresh_mart(warehouse)


def _apply_staging_loads(warehouse: Warehouse, start_over: bool) -> None:
    """Append unprocessed staging loads to the school and chunk tables, or rebuild both if ``start_over`` is set."""
    latest_stamps = {
        feed.name: _get_latest_stamp(warehouse, feed.table) for feed in FEEDS
    }
    watermarks = dict.fromkeys(latest_stamps, "")
    if not start_over:
        watermarks = (
            warehouse.read(MART_PROGRESS)
            .select([F.max(name).alias(name) for name in latest_stamps])
            .first()
            .asDict()
        )
        if watermarks == latest_stamps:
            return
    schools, reviews = (
        warehouse.read_loads(feed.table, after=watermarks[feed.name]) for feed in FEEDS
    )
    increments = {
        MART_SCHOOLS: _sort_by_school(
            schools.dropna(subset=SCHOOL)
            .select(school_id(), "*")
            .drop("path", LOAD_COLUMN)
        ),
        MART_CHUNKS: _sort_by_school(
            build_bounded_chunks(
                build_review_facts(reviews).filter("school_id IS NOT NULL")
            )
        ),
        MART_PROGRESS: create_single_row_df(warehouse.spark, **latest_stamps),
    }
    warehouse.load(
        append=increments,
        retire={table: warehouse.stamps(table) for table in increments if start_over},
    )


def _build_mart_rows(
    warehouse: Warehouse, filter_schools: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    chunks = warehouse.read_loads(MART_CHUNKS).withColumn(
        "chunk_no", struct(LOAD_COLUMN, "chunk_no")
    )
    return build_mart_from_chunks(
        filter_schools(warehouse.read(MART_SCHOOLS)), filter_schools(chunks)
    )


def _find_changed_schools(warehouse: Warehouse, after: str) -> DataFrame:
    """Return ``(school_id, new_reviews)`` for schools with data ingested after the given load stamp."""
    schools = warehouse.read_loads(MART_SCHOOLS, after).selectExpr(
        "school_id", "0L AS review_count"
    )
    changes = schools.union(
        warehouse.read_loads(MART_CHUNKS, after).select(schools.columns)
    )
    return changes.groupBy("school_id").agg(F.sum("review_count").alias("new_reviews"))


def _sort_by_school(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by school. The row hash lets a skewed school span multiple partitions."""
    return rows.repartitionByRange(
        "school_id", F.hash(*rows.columns)
    ).sortWithinPartitions("school_id")


def _get_latest_stamp(warehouse: Warehouse, table: str) -> str:
    return max(warehouse.stamps(table), default="")


def _summarize_mart_rows(mart_rows: DataFrame, suffix: str) -> DataFrame:
    return mart_rows.groupBy("school_id").agg(
        count("*").alias(f"rows_{suffix}"),
        F.max("polarity").alias(f"polarity_{suffix}"),
    )
