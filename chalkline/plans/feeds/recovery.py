"""Header-based recovery of files that a positional load rejects or maps to the wrong columns."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.lineage import materialize, union_all
from chalkline.plans.feeds.inspection import with_header_status
from chalkline.plans.feeds.records import (
    FEEDS,
    Feed,
    get_accepted_records,
    summarize_file_status,
    parse_records,
    rejected,
)
from chalkline.sources.landing import read_landed_files
from chalkline.sources.warehouse import Warehouse

UNRECOVERED_RECORDS = "quarantine.unrecovered_records"


def get_recovered_table_name(feed: Feed) -> str:
    """Return the table for a feed's recovered records. It is separate from staging, which may hold misparsed copies."""
    return f"quarantine.{feed.name}_recovered"


def recover_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Store the records from files with reordered, extra or missing columns, and return counts per file.

    Columns missing from the header are null, but if both the school name and address are missing,
    the records are rejected. Files with only renamed columns are skipped, since positional mapping
    is more reliable for them.
    """
    drifted_files = with_header_status(files).filter(
        "status IN ('reordered', 'wrong_width')"
    )
    drifted_files = materialize(drifted_files.select(files.columns))
    records_by_feed = {
        feed: parse_records(drifted_files, feed, by_header=True) for feed in FEEDS
    }
    recovered_tables = {
        get_recovered_table_name(feed): get_accepted_records(records_by_feed[feed])
        for feed in FEEDS
    }
    warehouse.load(
        replace={
            **recovered_tables,
            UNRECOVERED_RECORDS: union_all(map(rejected, records_by_feed.values())),
        }
    )
    file_statuses = union_all(
        summarize_file_status(records_by_feed[feed]) for feed in FEEDS
    )
    return file_statuses.selectExpr(
        "path", "feed", "rows_parsed", "rows_loaded AS rows_recovered", "rows_rejected"
    )


def drifted_file_recovery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover records from files with reordered, extra or missing columns by mapping fields by header name."""
    return recover_files(
        warehouse or Warehouse.scratch(spark),
        read_landed_files(spark, data_dir, to_parse=False),
    )
