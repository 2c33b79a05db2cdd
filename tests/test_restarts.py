"""Tests that streaming and incremental jobs match their SQL definitions across multiple deliveries and restarts."""

import random

import pytest

from chalkline.jobs import JOBS
from chalkline.plans.feeds.records import REVIEW_FEED, SCHOOL_FEED
from chalkline.plans.schools import backlog
from chalkline.session import get_shared_folder
from chalkline.sources.folders import Folder
from chalkline.sources.landing import stream_landed_files
from chalkline.streaming.ingest import build_feed_stream
from chalkline.streaming.runner import Stream, run_streams
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file
from tests.support.tables import run_sql_definition, read_input_rows

# Maps each job to its incremental source table, followed by any static tables that are loaded up front.
INCREMENTAL_JOBS = {
    "school_feed_ingest_stream": ["stage_files"],
    "review_feed_ingest_stream": ["stage_files"],
    "feeds_ingest_stream": ["stage_files"],
    "school_feed_upsert_stream": ["stage_files"],
    "city_sentiment_stream": ["stage_files", "geoencoded_schools"],
    "review_scoring_stream": ["raw_school_review", "sentiment_lexicon"],
    "review_summary_stream": ["reviews_sentiment"],
    "staging_incremental_load": ["raw_school_info", "gazetteer"],
    "school_current_upsert": ["raw_school_info"],
}


def split_into_three_deliveries(table: str, rows: list[dict]) -> list[list[dict]]:
    """Split rows into three out-of-order deliveries, keeping each raw school batch together."""
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(
            row["batch_id"] if table == "raw_school_info" else i, []
        ).append(row)
    shuffled = random.Random(8).sample(list(groups.values()), len(groups))
    return [
        [row for group in shuffled[start::3] for row in group] for start in range(3)
    ]


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_restarts_and_late_data_do_not_change_result(
    spark, data_dirs, data, open_warehouse, job
):
    source_table, *static_tables = INCREMENTAL_JOBS[job]
    data.land(
        **{table: read_input_rows(data_dirs["odd"], table) for table in static_tables}
    )
    first, second, third = split_into_three_deliveries(
        source_table, read_input_rows(data_dirs["odd"], source_table)
    )

    with stopped_at_load(1, marked=True):
        JOBS[job](spark, data.land(**{source_table: first}), open_warehouse())
    with stopped_at_load(1, marked=False):
        JOBS[job](spark, data.land(**{source_table: second}), open_warehouse())
    warehouse = open_warehouse()
    JOBS[job](spark, data.land(**{source_table: third}), warehouse)

    assert_same_rows(
        JOBS[job](spark, data.path, warehouse),
        run_sql_definition(data_dirs["odd"], job),
    )


def test_backlog_is_processed_oldest_first_with_load_size_growing_to_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(backlog, "MAX_LOAD_BATCHES", 16)
    raw_df = spark.range(50).selectExpr(
        "string(id) AS batch_id", "timestamp_seconds(id) AS extracted_at"
    )
    warehouse.load(
        append={"staging.ledger": raw_df.filter("batch_id = '7'").select("batch_id")}
    )
    loads = [
        sorted(int(row.batch_id) for row in load_df.collect())
        for load_df, _ in backlog.iter_pending_batches(
            warehouse, "staging.ledger", raw_df
        )
    ]
    assert [len(load) for load in loads] == [4, 8, 16, 16, 5]
    assert [batch for load in loads for batch in load] == [
        batch for batch in range(50) if batch != 7
    ]


def test_failed_stream_does_not_block_other_streams(spark, data, warehouse):
    files_df = stream_landed_files(
        spark,
        data.land(
            stage_files=[make_feed_file(SCHOOL_FEED, "one", [{"school_name": "Oak"}])]
        ),
    )
    failing_stream = Stream(
        warehouse, "broken", files_df, lambda batch_df, load_id: 1 / 0
    )
    with pytest.raises(Exception, match="division by zero"):
        run_streams(
            failing_stream, build_feed_stream(warehouse, SCHOOL_FEED, data.path)
        )
    assert warehouse.read(SCHOOL_FEED.table).count() == 1


def test_running_stream_ingests_new_files_without_leaking_temp_dirs(
    spark, data, warehouse
):
    shared_dir = Folder(spark, get_shared_folder(spark))
    initial_paths = shared_dir.glob("*")
    query = build_feed_stream(warehouse, REVIEW_FEED, data.path).start(
        every="100 milliseconds"
    )
    try:
        for file_count in (1, 2, 3):
            data.land(
                stage_files=[
                    make_feed_file(
                        REVIEW_FEED, f"number-{file_count}", [{"review": "Fine."}]
                    )
                ]
            )
            query.processAllAvailable()
            assert warehouse.read(REVIEW_FEED.table).count() == file_count
            assert shared_dir.glob("*") == initial_paths
    finally:
        query.stop()


def test_scoring_stream_deduplicates_reviews_without_state_store(
    spark, data, warehouse
):
    for text in ("Fine.", "Good.", "Fine."):
        data.land(raw_school_review=[{"school_name": "Oak", "review_text": text}] * 3)
        scored_df = JOBS["review_scoring_stream"](spark, data.path, warehouse)
    assert sorted(row.review for row in scored_df.collect()) == ["Fine.", "Good."]
    assert not Folder(spark, warehouse.root).glob("_checkpoints/*/state")
