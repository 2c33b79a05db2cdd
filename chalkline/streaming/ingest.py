"""Streaming ingestion of CSV feeds into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chalkline.plans.feeds.loading import load_feed, read_load_history
from chalkline.plans.feeds.records import FEEDS, REVIEW_FEED, SCHOOL_FEED, Feed
from chalkline.sources.landing import stream_landed_files, find_empty_landed_files
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import Stream, run_streams


def build_feed_stream(warehouse: Warehouse, feed: Feed, data_dir: str) -> Stream:
    """Build the ingestion stream for a feed. The load history prevents redelivered files from loading twice."""

    def write_batch(files: DataFrame, _load_id: str) -> None:
        empty_files = find_empty_landed_files(files.sparkSession, data_dir)
        load_feed(
            warehouse,
            feed,
            (
                files
                if empty_files is None
                else files.unionByName(empty_files.select(files.columns))
            ),
        )

    return Stream(
        warehouse,
        f"{feed.name}_feed",
        feed.files_in(stream_landed_files(warehouse.spark, data_dir)),
        write_batch,
    )


def summarize_daily_ingestion(warehouse: Warehouse) -> DataFrame:
    """Aggregate file, byte and record counts by feed and UTC file modification date."""
    utc_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400))) AS file_day"
    )
    totals = [
        F.sum(column).alias(column)
        for column in ("size_bytes", "rows_loaded", "rows_rejected")
    ]
    return (
        read_load_history(warehouse)
        .groupBy("feed", utc_day)
        .agg(count("*").alias("files"), *totals)
    )


def school_feed_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each landed school file exactly once and return the staging table."""
    return _ingest(warehouse or Warehouse.scratch(spark), SCHOOL_FEED, data_dir, every)


def review_feed_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each landed review file exactly once and return the staging table."""
    return _ingest(warehouse or Warehouse.scratch(spark), REVIEW_FEED, data_dir, every)


def feeds_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest both feeds as independently checkpointed streams and return the daily ingestion summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_streams(
        *[build_feed_stream(warehouse, feed, data_dir) for feed in FEEDS], every=every
    )
    return summarize_daily_ingestion(warehouse)


def _ingest(
    warehouse: Warehouse, feed: Feed, data_dir: str, every: str | None
) -> DataFrame:
    run_streams(build_feed_stream(warehouse, feed, data_dir), every=every)
    return warehouse.read(feed.table)
