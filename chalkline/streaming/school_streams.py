"""Streaming upserts that maintain the latest record for each school from the school feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from chalkline.functions.keys import SCHOOL, school_id
from chalkline.operators.lineage import cached
from chalkline.operators.ranking import top_k_per_group
from chalkline.plans.feeds.records import (
    SCHOOL_FEED,
    get_accepted_records,
    parse_records,
    rejected,
)
from chalkline.plans.models.marts import REPRESENTATIVE_ORDER
from chalkline.sources.keyed import KeyedTable
from chalkline.sources.landing import stream_landed_files
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import Stream, run_streams

DELIVERED_SCHOOLS = "staging.school_delivered"
REJECTED_DELIVERIES = "quarantine.school_delivered"

_STATE_COLUMNS = [
    *SCHOOL,
    "city",
    "gso_rating",
    "composite_score",
    "score_category",
    "latitude",
    "longitude",
]


def build_upsert_stream(warehouse: Warehouse, files: DataFrame) -> Stream:
    """Build a stream that upserts the latest row per school, by file modification time rather than arrival order."""
    schools_table = KeyedTable(warehouse, DELIVERED_SCHOOLS, ["school_id"])

    def write_batch(new_files: DataFrame, load_id: str) -> None:
        with cached(parse_records(new_files, SCHOOL_FEED)) as records:
            updates = (
                get_accepted_records(records)
                .dropna(subset=SCHOOL)
                .select(school_id(), *_STATE_COLUMNS, "path", "modified_at")
            )
            schools_table.merge(
                updates,
                _get_latest_per_school,
                load_id,
                also={REJECTED_DELIVERIES: rejected(records)},
            )

    return Stream(warehouse, "school_upsert", SCHOOL_FEED.files_in(files), write_batch)


def school_feed_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each school as school files land."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_streams(
        build_upsert_stream(warehouse, stream_landed_files(spark, data_dir)),
        every=every,
    )
    return warehouse.read(DELIVERED_SCHOOLS)


def _get_latest_per_school(rows: DataFrame) -> DataFrame:
    order_by = [
        desc_nulls_last(column)
        for column in ("modified_at", "path", *REPRESENTATIVE_ORDER)
    ]
    return top_k_per_group(rows, ["school_id"], order_by)
