"""Inspect landed files without loading them into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_except, col, expr, struct

from chalkline.functions import delimited
from chalkline.functions.text import sql_array
from chalkline.operators.joins import salted_join
from chalkline.operators.lineage import pushdown_barrier, materialize, union_all
from chalkline.plans.feeds.records import FEEDS, parse_records, rejected
from chalkline.sources.landing import (
    FILE_METADATA_COLUMNS,
    to_landed_files,
    read_landed_files,
)
from chalkline.sources.warehouse import Warehouse

UNLOADABLE_RECORDS = "quarantine.unloadable_records"


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each file's size and MD5, linking duplicates to the earliest identical file in the same feed.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    listing = materialize(
        to_landed_files(files)
        .filter("is_last")
        .select(*FILE_METADATA_COLUMNS, "checksum", "digest")
    )
    earliest_path = F.min(struct("modified_at", "path"))["path"].alias("earliest")
    originals = (
        listing.filter("size_bytes > 0").groupBy("feed", "digest").agg(earliest_path)
    )
    return salted_join(listing, originals, ["feed", "digest"], "left").selectExpr(
        *FILE_METADATA_COLUMNS, "checksum", "nullif(earliest, path) AS copy_of"
    )


def with_header_status(files: DataFrame) -> DataFrame:
    """Validate the file headers of both feeds, adding ``status``, ``missing_columns`` and ``extra_columns``."""
    expected_header_cases = " ".join(
        f"WHEN '{feed.name}' THEN {sql_array(feed.schema.names)}" for feed in FEEDS
    )
    status_sql = """CASE WHEN size(header) = 0 THEN 'empty'
                     WHEN header = declared THEN 'ok'
                     WHEN size(header) != size(declared) THEN 'wrong_width'
                     WHEN size(missing_columns) + size(extra_columns) = 0 THEN 'reordered'
                     ELSE 'renamed' END"""
    return (
        files.filter(col("feed").isin([feed.name for feed in FEEDS]))
        .select("*", pushdown_barrier(header=expr(delimited.parse_header("content"))))
        .withColumn("declared", expr(f"CASE feed {expected_header_cases} END"))
        .withColumn("missing_columns", array_except("declared", "header"))
        .withColumn(
            "extra_columns",
            F.filter("header", lambda name: ~array_contains("declared", name)),
        )
        .withColumn("status", expr(status_sql))
        .drop("header", "declared")
    )


def stage_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files and flag duplicate uploads."""
    return build_file_inventory(read_landed_files(spark, data_dir, to_parse=False))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check file headers for schema drift, which a positional load would not detect."""
    checked_files = with_header_status(
        read_landed_files(spark, data_dir, to_parse=False)
    )
    return checked_files.filter("is_last").select(
        "path", "feed", "status", "missing_columns", "extra_columns"
    )


def feed_rejected_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine every landed record that a load would reject, with its rejection reason and raw text."""
    files = read_landed_files(spark, data_dir)
    rejected_records = union_all(rejected(parse_records(files, feed)) for feed in FEEDS)
    return (
        (warehouse or Warehouse.scratch(spark))
        .replace(UNLOADABLE_RECORDS, rejected_records)
        .drop("record")
    )
