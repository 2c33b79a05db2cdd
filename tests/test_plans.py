"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from chalkline.jobs import JOBS
from chalkline.plans.crawl.listings import extract_school_cards
from chalkline.plans.dashboard.selection import SidebarFilter
from chalkline.plans.feeds.records import (
    SCHOOL_FEED,
    get_accepted_records,
    parse_records,
)
from chalkline.plans.models.facts import build_deduplicated_facts, build_review_facts
from chalkline.plans.sentiment.scoring import build_review_source
from chalkline.sources.tables import read_repartitioned, read_table
from tests.support.plans import NO_BROADCAST, get_physical_plan, settings
from tests.support.tables import read_input_rows


@pytest.fixture
def table(spark, data_dirs):
    return lambda name: read_table(spark, data_dirs["sample"], name)


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_large_columns_are_processed_without_shuffle(spark, data_dirs, table):
    for df in (
        extract_school_cards(table("listing_pages")),
        build_review_source(table("raw_school_review"), table("sentiment_lexicon")),
        parse_records(table("stage_files"), SCHOOL_FEED),
        build_review_facts(table("reviews_sentiment")),
        JOBS["dashboard_map_layer"](spark, data_dirs["sample"]),
    ):
        assert "Exchange" not in get_plan_operators(df)


def test_table_with_many_files_is_not_repartitioned(spark, data_dirs, data):
    reviews = read_input_rows(data_dirs["sample"], "reviews_sentiment")
    for _ in range(spark.sparkContext.defaultParallelism):
        data.land(reviews_sentiment=reviews)
    assert "Exchange" not in get_plan_operators(
        read_repartitioned(spark, data.path, "reviews_sentiment")
    )


def test_filter_does_not_duplicate_parsing(table):
    cards_df = extract_school_cards(table("listing_pages")).filter(
        "school_name IS NOT NULL"
    )
    assert get_plan_operators(cards_df).count("ArrowEvalPython") == 1

    records_df = parse_records(table("stage_files"), SCHOOL_FEED)
    assert get_physical_plan(get_accepted_records(records_df)).count(
        "regexp_extract"
    ) == get_physical_plan(records_df).count("regexp_extract")


def test_duplicate_reviews_are_dropped_before_shuffle(table):
    operators = get_plan_operators(build_deduplicated_facts(table("reviews_sentiment")))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_sidebar_filter_is_pushed_down_to_scan(table):
    filtered_df = SidebarFilter(cities=["Lyme"], score_category="Average").apply(
        table("dashboard_schools")
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", get_physical_plan(filtered_df))
    assert "EqualTo(city,Lyme)" in pushed_filters
    assert "EqualTo(score_category,Average)" in pushed_filters


def test_mart_prunes_review_column_and_pushes_down_filter(spark, data_dirs):
    plan = get_physical_plan(
        JOBS["school_performance_reviews_mart"](spark, data_dirs["sample"]).filter(
            "city = 'Lyme'"
        )
    )
    assert "EqualTo(city,Lyme)" in plan
    assert not re.search("ReadSchema: .*review:string", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [("school_performance_reviews_mart", 6), ("school_review_rollup", 1)],
)
def test_review_lists_of_unskewed_schools_are_shuffled_once(
    spark, data_dirs, job, shuffles
):
    with settings(spark, NO_BROADCAST):
        shuffle_inputs = re.findall(
            r"\) Exchange\n(Input.*)",
            get_physical_plan(JOBS[job](spark, data_dirs["sample"])),
        )
    assert len(shuffle_inputs) == shuffles
    assert (
        sum(bool(re.search("highlights|buf#", columns)) for columns in shuffle_inputs)
        == 1
    )
