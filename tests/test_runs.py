"""End-to-end runs build the expected mart from their sources, including when restarted after an interruption."""

import pytest

from chalkline.definitions import load_sql_definition
from chalkline.plans.crawl.listings import RAW_SCHOOLS_TABLE, extract_school_cards
from chalkline.plans.crawl.reviews import RAW_REVIEWS, extract_school_reviews
from chalkline.plans.feeds.records import REVIEW_FEED
from chalkline.plans.models import refresh, review_lists
from chalkline.plans.runs import crawl_to_mart_run, files_to_mart_run, raw_to_mart_run
from chalkline.sources.tables import read_table
from tests.support.compare import assert_same_mart, collect_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file
from tests.support.plans import NO_PARTITION_COALESCING, NO_BROADCAST, settings
from tests.support.tables import run_sql_definition, read_input_rows

MART = "school_performance_reviews_mart"
SOURCES_FROM_RAW = {
    "geoencoded_schools": load_sql_definition("school_feed_export"),
    "reviews_sentiment": load_sql_definition("review_sentiment_analysis"),
}


def test_crawl_to_mart(spark, data_dirs, data, open_warehouse):
    sample_dir = data_dirs["sample"]
    cards_df = (
        extract_school_cards(read_table(spark, sample_dir, "listing_pages"))
        .filter("school_name IS NOT NULL")
        .drop("page_id")
    )
    reviews_df = extract_school_reviews(
        cards_df, read_table(spark, sample_dir, "review_pages")
    )
    lookups = {
        table: collect_rows(read_table(spark, sample_dir, table))
        for table in ("gazetteer", "sentiment_lexicon")
    }
    data.land(
        raw_school_info=collect_rows(cards_df),
        raw_school_review=collect_rows(reviews_df),
        **lookups,
    )

    for committed in (False, True):
        with stopped_at_load(2, committed):
            crawl_to_mart_run(spark, sample_dir, open_warehouse(), "july")
    warehouse = open_warehouse()

    mart_df = crawl_to_mart_run(spark, sample_dir, warehouse, "july")
    assert_same_mart(mart_df, run_sql_definition(data.path, MART, **SOURCES_FROM_RAW))
    assert (
        len(warehouse.stamps(RAW_SCHOOLS_TABLE))
        == len(warehouse.stamps(RAW_REVIEWS))
        == 1
    )


@pytest.mark.parametrize("stop_at", [1, 3])
def test_raw_to_mart(spark, data_dirs, open_warehouse, stop_at):
    with stopped_at_load(stop_at, marked=False):
        raw_to_mart_run(spark, data_dirs["odd"], open_warehouse(), "july")
    mart_df = raw_to_mart_run(spark, data_dirs["odd"], open_warehouse(), "july")
    assert_same_mart(
        mart_df, run_sql_definition(data_dirs["odd"], MART, **SOURCES_FROM_RAW)
    )


@pytest.mark.parametrize(("tables", "stop_at"), [("sample", 2), ("odd", 4)])
def test_files_to_mart(spark, data_dirs, open_warehouse, tables, stop_at):
    feed_definitions = {
        "geoencoded_schools": "accepted_schools",
        "reviews_sentiment": "accepted_reviews",
    }
    source_queries = {
        source: f"FROM {source} UNION ALL SELECT * EXCLUDE (path, modified_at) FROM ({load_sql_definition(definition)})"
        for source, definition in feed_definitions.items()
    }
    with stopped_at_load(stop_at, marked=True):
        files_to_mart_run(spark, data_dirs[tables], open_warehouse())
    mart_df = files_to_mart_run(spark, data_dirs[tables], open_warehouse())
    assert_same_mart(
        mart_df, run_sql_definition(data_dirs[tables], MART, **source_queries)
    )


def test_new_run_overwrites_previous_run(spark, data_dirs, data, warehouse):
    raw_tables = {
        table: read_input_rows(data_dirs["odd"], table)
        for table in ("raw_school_info", "raw_school_review")
    }
    data.land(**{table: rows[::2] for table, rows in raw_tables.items()})
    first_run_rows = collect_rows(raw_to_mart_run(spark, data.path, warehouse, "june"))
    assert_same_mart(
        raw_to_mart_run(spark, data.path, warehouse, "july"), first_run_rows
    )

    data.land(**{table: rows[1::2] for table, rows in raw_tables.items()})
    updated_mart_df = raw_to_mart_run(spark, data.path, warehouse, "august")
    assert_same_mart(
        updated_mart_df, run_sql_definition(data.path, MART, **SOURCES_FROM_RAW)
    )


@pytest.mark.parametrize("run", [crawl_to_mart_run, raw_to_mart_run])
def test_persistent_warehouse_requires_run_id(spark, data, warehouse, run):
    with pytest.raises(ValueError, match="run_id"):
        run(spark, data.path, warehouse)


def test_sentiment_and_highlight_lists_have_same_order(
    spark, data, warehouse, monkeypatch
):
    monkeypatch.setattr(review_lists, "REVIEWS_PER_CHUNK", 25)
    schools = [{"school_name": name, "address": "1"} for name in ("Small", "Large")]
    list_columns = ("sentiment", "positive_highlights", "negative_highlights")
    reviews = [
        schools[i % 5 > 0] | dict.fromkeys(list_columns, str(i)) for i in range(100)
    ]
    data.land(geoencoded_schools=schools, reviews_sentiment=reviews[:40])
    data.land(
        stage_files=[
            make_feed_file(REVIEW_FEED, str(start), reviews[start::3])
            for start in (40, 41, 42)
        ]
    )

    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        refresh.mart_incremental_refresh(spark, data.path, warehouse)
        rows = collect_rows(
            files_to_mart_run(spark, data.path, warehouse)
        ) + collect_rows(warehouse.read(refresh.STORED_MART))
    assert len(rows) == 4
    for row in rows:
        sentiments = row["sentiments"].split(", ")
        assert (
            sentiments
            == row["positive_highlights"].split()
            == row["negative_highlights"].split()
        )
        assert sorted(sentiments) == sorted(
            review["sentiment"]
            for review in reviews
            if review["school_name"] == row["school_name"]
        )
