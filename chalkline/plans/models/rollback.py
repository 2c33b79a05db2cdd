"""Roll back files that were ingested despite header drift because columns are loaded by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from chalkline.functions.keys import school_id
from chalkline.operators.lineage import union_all
from chalkline.plans.feeds.inspection import with_header_status
from chalkline.plans.feeds.loading import load_feeds, seed_staging
from chalkline.plans.feeds.records import REVIEW_FEED, SCHOOL_FEED
from chalkline.plans.feeds.withdrawal import withdraw_files, get_withdrawn_table_name
from chalkline.plans.models.build import KEYED_MART, build_models
from chalkline.plans.models.refresh import MART_PROGRESS, get_or_build_mart
from chalkline.sources.landing import Landing, read_landed_files
from chalkline.sources.warehouse import Warehouse

# Maps each report metric to the table whose rows it counts.
_TABLES_BY_METRIC = {
    "school_rows_removed": get_withdrawn_table_name(SCHOOL_FEED),
    "reviews_removed": get_withdrawn_table_name(REVIEW_FEED),
    "school_rows_left": SCHOOL_FEED.table,
    "reviews_left": REVIEW_FEED.table,
}


def roll_back_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Withdraw the given files by ``path``, rebuild the models, and report on all withdrawals to date.

    The report has one row per school that had rows removed; rows with a null ``school_id`` form one extra group.
    """
    withdraw_files(warehouse, files)
    build_models(
        warehouse,
        warehouse.catalog.name(SCHOOL_FEED.table),
        warehouse.read(REVIEW_FEED.table),
    )
    if warehouse.has(MART_PROGRESS):
        get_or_build_mart(warehouse)

    tagged = union_all(
        warehouse.read(table).select(school_id(), lit(metric).alias("kind"))
        for metric, table in _TABLES_BY_METRIC.items()
    )
    counts = tagged.groupBy("school_id").agg(
        *[count_if(col("kind") == metric).alias(metric) for metric in _TABLES_BY_METRIC]
    )
    mart_stats = warehouse.read(KEYED_MART).groupBy("school_id")
    mart_stats = mart_stats.agg(
        count("*").alias("mart_rows"), F.max("polarity").alias("polarity")
    )
    affected = counts.filter("school_rows_removed + reviews_removed > 0")
    return affected.join(mart_stats, "school_id", "left").fillna({"mart_rows": 0})


def feed_load_rollback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll back staging and mart rows loaded from files with header drift, and report the affected schools."""
    warehouse = warehouse or Warehouse.scratch(spark)
    seed_staging(warehouse, data_dir)
    load_feeds(warehouse, Landing.of(spark, data_dir))
    header_statuses = with_header_status(
        read_landed_files(spark, data_dir, to_parse=False)
    )
    return roll_back_files(
        warehouse, header_statuses.filter("status NOT IN ('ok', 'empty')")
    )
