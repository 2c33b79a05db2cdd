"""Tests for chaining jobs by redirecting their inputs to tables written by upstream jobs."""

from uuid import uuid4

import pytest

from chalkline import Warehouse
from chalkline.definitions import load_sql_definition
from chalkline.jobs import JOBS
from chalkline.plans.crawl.listings import RAW_SCHOOLS_TABLE
from chalkline.plans.crawl.reviews import RAW_REVIEWS
from chalkline.plans.feeds.records import FEEDS
from chalkline.schemas import SchemaMismatch
from chalkline.sources.tables import read_stream, read_table, redirect_input
from tests.support.compare import assert_same_mart
from tests.support.tables import run_sql_definition


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with an isolated Spark session so input redirects do not leak between tests."""
    return Warehouse(
        spark.newSession(), str(tmp_path), prefix=f"test_{uuid4().hex[:8]}_"
    )


def test_downstream_jobs_read_extracted_rows(data_dirs, warehouse):
    session = warehouse.spark
    sample_dir = data_dirs["sample"]
    card_count = JOBS["school_listing_extract"](session, sample_dir, warehouse).count()
    redirect_input(
        session, "raw_school_info", warehouse.catalog.name(RAW_SCHOOLS_TABLE)
    )
    review_count = JOBS["school_review_extract"](session, sample_dir, warehouse).count()
    redirect_input(session, "raw_school_review", warehouse.catalog.name(RAW_REVIEWS))

    assert (
        JOBS["school_staging_transform"](session, sample_dir, warehouse).count()
        == card_count
        > 0
    )
    assert (
        JOBS["review_sentiment_analysis"](session, sample_dir, warehouse).count()
        == review_count
        > 0
    )


def test_mart_builds_from_loaded_feeds_only(data_dirs, warehouse):
    session = warehouse.spark
    sample_dir = data_dirs["sample"]
    mart_name = "school_performance_reviews_mart"
    JOBS["staging_bulk_load"](session, sample_dir, warehouse)
    for feed in FEEDS:
        redirect_input(session, feed.source, warehouse.catalog.name(feed.table))

    source_overrides = {
        feed.source: load_sql_definition(f"accepted_{feed.name}") for feed in FEEDS
    }
    assert_same_mart(
        JOBS[mart_name](session, sample_dir, warehouse),
        run_sql_definition(sample_dir, mart_name, **source_overrides),
    )


def test_invalid_redirects_raise_errors(data_dirs, warehouse):
    session = warehouse.spark
    session.range(1).createTempView("numbers")
    redirect_input(session, "gazetteer", "numbers")
    with pytest.raises(SchemaMismatch, match="place_id"):
        read_table(session, data_dirs["sample"], "gazetteer")
    with pytest.raises(ValueError, match="cannot follow"):
        read_stream(session, data_dirs["sample"], "gazetteer")
    with pytest.raises(ValueError, match="not one of the inputs"):
        redirect_input(session, "gazeteer", "numbers")
