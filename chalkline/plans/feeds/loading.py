"""Incrementally load landed files into staging, exactly once per file."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    lit,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from chalkline.operators.concurrency import run_concurrently
from chalkline.operators.lineage import cached, materialize, union_all
from chalkline.plans.feeds.records import (
    FEEDS,
    Feed,
    get_accepted_records,
    summarize_file_status,
    parse_records,
    rejected,
)
from chalkline.schemas import STRING
from chalkline.sources.folders import Folder
from chalkline.sources.landing import Landing
from chalkline.sources.tables import read_table
from chalkline.sources.warehouse import Warehouse

# Approximate input size of one bulk load batch. Bounds both the cached data and the work lost on interruption.
STEP_BYTES = 256 * 2**30
FILES_PER_TASK = 1_000_000


def find_new_files(
    warehouse: Warehouse, history_table: str, files: DataFrame
) -> DataFrame | None:
    """Return the files whose path is not in the history table, or None if the table exists and lists them all.

    Only paths are compared with the history, and contents are not shuffled unless there are very many
    new files. Filtering on the oldest new file's modification time lets the scan skip older files.
    """
    if not warehouse.has(history_table):
        return files
    new_files = materialize(
        files.select("path", "modified_at").join(
            warehouse.read(history_table), "path", "anti"
        )
    )
    (min_modified_micros,) = new_files.select(F.min(unix_micros("modified_at"))).first()
    if min_modified_micros is None:
        return None
    return files.filter(
        col("modified_at") >= timestamp_micros(lit(min_modified_micros))
    ).join(new_files, "path", "semi")


def seed_staging(warehouse: Warehouse, data_dir: str) -> None:
    """Seed both staging tables with the rows loaded before this warehouse existed. Only the first call writes."""
    seed_tables = {
        feed.table: read_table(warehouse.spark, data_dir, feed.source) for feed in FEEDS
    }
    null_path = lit(None).cast("string")
    warehouse.load(
        "staging-seed",
        append={
            table: df.withColumn("path", null_path) for table, df in seed_tables.items()
        },
    )


def load_feed(warehouse: Warehouse, feed: Feed, files: DataFrame) -> None:
    """Create the feed's staging table if needed, and load its files that are not yet in the load history.

    Accepted records, rejected records and history are committed atomically. This makes the load
    idempotent and lets bulk and streaming loads alternate on the same table.
    """
    warehouse.create_table(
        feed.table, StructType([*feed.schema, StructField("path", STRING)])
    )
    new_files = find_new_files(warehouse, feed.history, feed.files_in(files))
    if new_files is None:
        return
    with cached(parse_records(new_files, feed)) as records:
        warehouse.load(
            append={
                feed.table: get_accepted_records(records).drop("modified_at"),
                feed.quarantine: rejected(records),
                feed.history: summarize_file_status(records).withColumn(
                    "loaded_at", current_timestamp()
                ),
            }
        )


def load_feeds(warehouse: Warehouse, landing: Landing) -> None:
    """Load the new files of both feeds, oldest first, in independently committed batches."""

    def load_in_batches(feed: Feed) -> None:
        for batch_predicate in _plan_load_steps(warehouse, feed, landing.listing):
            with Folder.scope():
                load_feed(
                    warehouse,
                    feed,
                    landing.read((col("feed") == feed.name) & batch_predicate),
                )

    run_concurrently(
        warehouse.spark, [partial(load_in_batches, feed) for feed in FEEDS]
    )


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the combined load history of both feeds, one row per file."""
    return union_all(warehouse.read(feed.history) for feed in FEEDS)


def staging_bulk_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all new school and review files into staging, and return the status of every file loaded so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_feeds(warehouse, Landing.of(spark, data_dir))
    return read_load_history(warehouse).select(
        "path", "feed", "status", "rows_parsed", "rows_loaded", "rows_rejected"
    )


def landing_tree_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recursively load both landing folders, and return each file's size, checksum and load status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = Landing.of(spark, data_dir)
    load_feeds(warehouse, landing)
    files = (
        landing.read(col("feed").isin([feed.name for feed in FEEDS]))
        .filter("is_last")
        .select("path", "checksum")
    )
    status_columns = ["status", "rows_parsed", "rows_loaded", "rows_rejected"]
    return (
        read_load_history(warehouse)
        .join(files, "path")
        .select("path", "feed", "size_bytes", "checksum", *status_columns)
    )


def _plan_load_steps(
    warehouse: Warehouse, feed: Feed, listing: DataFrame
) -> list[Column]:
    """Return predicates that split the feed's new files by time and path into batches of about ``STEP_BYTES``."""
    pending_files = feed.files_in(listing)
    if warehouse.has(feed.history):
        pending_files = pending_files.join(warehouse.read(feed.history), "path", "anti")
    file_count, total_bytes = pending_files.select(
        count("*"), zeroifnull(F.sum("size_bytes"))
    ).first()
    if total_bytes <= STEP_BYTES:
        return [lit(True)]

    sort_key = struct(unix_micros("modified_at").alias("micros"), "path").alias("place")
    partitioned = pending_files.select(sort_key, "size_bytes").repartitionByRange(
        file_count // FILES_PER_TASK + 1, "place"
    )
    partitioned = materialize(partitioned.withColumn("task", spark_partition_id()))
    preceding_bytes = F.sum("size_bytes").over(
        Window.partitionBy("task").orderBy("place")
    ) - col("size_bytes")
    batches = partitioned.withColumn(
        "step", floor(preceding_bytes / STEP_BYTES)
    ).groupBy("task", "step")
    return [
        _in_file_range(*bounds)
        for _, _, *bounds in sorted(
            batches.agg(F.min("place"), F.max("place")).collect()
        )
    ]


def _in_file_range(first: Row, last: Row) -> Column:
    modified_at = col("modified_at")
    path = col("path")
    start, end = (timestamp_micros(lit(bound.micros)) for bound in (first, last))
    return (
        modified_at.between(start, end)
        & ((modified_at > start) | (path >= first.path))
        & ((modified_at < end) | (path <= last.path))
    )
