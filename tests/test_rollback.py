"""Tests that rollback leaves staging and the marts as if the files had never been loaded. All rows are synthetic."""

from hashlib import md5

import pytest

from chalkline.plans.feeds.records import FEEDS, REVIEW_FEED, SCHOOL_FEED
from chalkline.plans.models.marts import SCHOOL_MART
from chalkline.plans.models.refresh import STORED_MART, mart_incremental_refresh
from chalkline.plans.models.rollback import feed_load_rollback
from chalkline.plans.runs import files_to_mart_run
from tests.support.compare import assert_same_mart, collect_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file
from tests.support.tables import DataFolder

OAK = {"school_name": "Oak", "address": "1"}
ELM = {"school_name": "Elm", "address": "2"}
INITIAL_TABLES = {
    "geoencoded_schools": [OAK],
    "reviews_sentiment": [OAK | {"polarity": 1.0}],
}
VALID_FILES = [
    make_feed_file(SCHOOL_FEED, "good", [OAK]),
    make_feed_file(REVIEW_FEED, "good", [OAK | {"polarity": 0.5}, ELM]),
]
SCHEMA_DRIFT_FILES = [
    file | {"content": file["content"].replace("address", "street", 1)}
    for file in (
        make_feed_file(SCHOOL_FEED, "bad", [OAK, ELM]),
        make_feed_file(REVIEW_FEED, "bad", [OAK | {"polarity": 0.5}, {}]),
    )
]


@pytest.mark.parametrize("marked", [False, True])
def test_retried_rollback_is_idempotent_and_removes_only_drifted_files(
    spark, data, tmp_path, open_warehouse, marked
):
    mart_incremental_refresh(
        spark,
        data.land(stage_files=VALID_FILES + SCHEMA_DRIFT_FILES, **INITIAL_TABLES),
        open_warehouse(),
    )
    with stopped_at_load(1, marked):
        feed_load_rollback(spark, data.path, open_warehouse())
    feed_load_rollback(spark, data.path, open_warehouse())

    warehouse = open_warehouse()
    loads_before = [warehouse.stamps(feed.table) for feed in FEEDS]
    assert set(feed_load_rollback(spark, data.path, warehouse).collect()) == {
        (md5(b"Oak-1").hexdigest(), 1, 1, 2, 2, 2, 0.75),
        (md5(b"Elm-2").hexdigest(), 1, 0, 0, 1, 0, None),
        (None, 0, 1, 0, 0, 0, None),
    }
    assert [warehouse.stamps(feed.table) for feed in FEEDS] == loads_before

    expected_mart = collect_rows(
        files_to_mart_run(
            spark,
            DataFolder(tmp_path / "clean").land(
                stage_files=VALID_FILES, **INITIAL_TABLES
            ),
        )
    )
    assert_same_mart(warehouse.read(SCHOOL_MART), expected_mart)
    assert_same_mart(warehouse.read(STORED_MART).drop("school_id"), expected_mart)
