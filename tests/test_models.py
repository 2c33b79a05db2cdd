"""Tests for warehouse model builds, incremental loads and refreshes."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from chalkline.plans.feeds.records import REVIEW_FEED, SCHOOL_FEED
from chalkline.plans.models import build, facts, marts, refresh, review_lists
from chalkline.plans.quality.columns import profile_columns, source_column_profile
from chalkline.plans.runs import files_to_mart_run
from chalkline.schemas import SchemaMismatch
from chalkline.sources.tables import read_table, get_table_path
from tests.support.compare import assert_same_mart, assert_same_rows, collect_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file
from tests.support.odd_rows import OAK
from tests.support.plans import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    get_physical_plan,
    settings,
)
from tests.support.tables import run_sql_definition, make_input_df, read_input_rows


def test_models_have_expected_layers_and_table_types(spark, data_dirs, warehouse):
    build.warehouse_model_build(spark, data_dirs["odd"], warehouse)
    table_types = {
        model: spark.catalog.getTable(warehouse.catalog.name(model)).tableType
        for model in build.MODELS
    }
    assert table_types == {
        "dim.location_dim": "VIEW",
        "dim.school_details_dim": "VIEW",
        "dim.school_performance_dim": "VIEW",
        "fact.reviews_fact": "EXTERNAL",
        "analytics.school_performance_reviews_mart": "VIEW",
    }


def test_interrupted_build_preserves_fact_table_and_rerun_overwrites_it(
    spark, data, warehouse
):
    data.land(geoencoded_schools=[OAK], reviews_sentiment=[OAK | {"polarity": 1.0}])
    build.warehouse_model_build(spark, data.path, warehouse)
    data.land(geoencoded_schools=[OAK], reviews_sentiment=[OAK | {"polarity": 0.0}])
    with stopped_at_load(1, marked=False):
        build.warehouse_model_build(spark, data.path, warehouse)

    assert warehouse.read(facts.REVIEWS_FACT).count() == 1
    mart_df = build.school_performance_reviews_mart(spark, data.path, warehouse)
    assert [row.polarity for row in mart_df.collect()] == [0.5, 0.5]


def test_missing_source_column_fails_build(spark, data_dirs, tmp_path, warehouse):
    for name in ("geoencoded_schools", "reviews_sentiment"):
        read_table(spark, data_dirs["odd"], name).drop("polarity").write.parquet(
            get_table_path(str(tmp_path), name)
        )
    with pytest.raises(
        SchemaMismatch, match="polarity should be double but is missing"
    ):
        build.warehouse_model_build(spark, str(tmp_path), warehouse)
    assert not spark.catalog.databaseExists(warehouse.catalog.name("dim"))


def test_column_profile_reports_each_type_of_schema_drift(spark):
    reviews_df = make_input_df(spark, "reviews_sentiment", [OAK, {}])
    drifted_df = reviews_df.selectExpr(
        "* EXCEPT (review, polarity)", "'high' AS Polarity", "1 AS `no. of stars`"
    )
    profile = collect_rows(profile_columns(drifted_df, "reviews_sentiment"))
    assert {
        row["column_name"]: (row["status"], row["null_rows"])
        for row in profile
        if row["status"] != "ok"
    } == {
        "review": ("missing", 2),
        "polarity": ("mistyped", 0),
        "no. of stars": ("extra", 0),
    }


def test_column_profile_counts_nulls_in_both_sources(spark, data_dirs):
    profile = collect_rows(source_column_profile(spark, data_dirs["odd"]))
    assert len(profile) == len(SCHOOL_FEED.schema) + len(REVIEW_FEED.schema)
    for column in profile:
        values = [
            row[column["column_name"]]
            for row in read_input_rows(data_dirs["odd"], column["source_table"])
        ]
        null_count = values.count(None)
        assert (column["status"], column["null_rows"], column["filled_rows"]) == (
            "ok",
            null_count,
            len(values) - null_count,
        )


@pytest.mark.parametrize(
    "job", [build.school_performance_reviews_mart, review_lists.school_review_rollup]
)
def test_review_lists_preserve_order_across_chunks_and_partitions(
    spark, data_dirs, monkeypatch, job
):
    monkeypatch.setattr(review_lists, "REVIEWS_PER_CHUNK", 3)
    with settings(spark, NO_PARTITION_COALESCING):
        assert_same_rows(
            job(spark, data_dirs["odd"]),
            run_sql_definition(data_dirs["odd"], job.__name__),
        )


def test_mart_preserves_duplicate_school_rows_and_spreads_them_across_partitions(
    spark, data
):
    duplicates = [OAK | {"gso_rating": 7.0}] * (20 * marts.COPIES_PER_BLOCK + 1) + [
        OAK
    ] * marts.COPIES_PER_BLOCK
    data.land(
        geoencoded_schools=[*duplicates, OAK | {"city": "Lyme"}],
        reviews_sentiment=[OAK | {"sentiment": "neutral"}],
    )
    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        mart_df = build.school_performance_reviews_mart(spark, data.path)
        assert_same_rows(
            mart_df, run_sql_definition(data.path, "school_performance_reviews_mart")
        )
        assert mart_df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_deduplicated_fact_keeps_top_ranked_row_with_unique_id(
    spark, data_dirs, tables
):
    fact_df = facts.reviews_fact_deduplicated(spark, data_dirs[tables])
    assert_same_rows(
        fact_df.drop("review_fact_id"),
        run_sql_definition(data_dirs[tables], "deduplicated_reviews"),
    )
    ids = [row["review_fact_id"] for row in collect_rows(fact_df)]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch("[0-9a-f]{32}", review_fact_id) for review_fact_id in ids)


def test_incremental_fact_load_is_idempotent_with_stable_ids(
    spark, data_dirs, data, open_warehouse
):
    files = sorted(
        read_input_rows(data_dirs["odd"], "stage_files"),
        key=lambda file: (file["modified_at"], file["path"]),
    )
    data.land(reviews_sentiment=read_input_rows(data_dirs["odd"], "reviews_sentiment"))
    midpoint = len(files) // 2
    initial_rows = collect_rows(
        facts.reviews_fact_incremental(
            spark, data.land(stage_files=files[:midpoint]), open_warehouse()
        )
    )
    with stopped_at_load(1, marked=False):
        facts.reviews_fact_incremental(
            spark, data.land(stage_files=files[midpoint:]), open_warehouse()
        )
    facts.reviews_fact_incremental(spark, data.path, open_warehouse())
    fact_df = facts.reviews_fact_incremental(spark, data.path, open_warehouse())

    assert_same_rows(
        fact_df.drop("review_id"),
        run_sql_definition(data_dirs["odd"], "first_delivered_reviews"),
    )
    rows_by_id = {row["review_id"]: row for row in collect_rows(fact_df)}
    assert len(initial_rows) < len(rows_by_id) == fact_df.count()
    assert all(rows_by_id[row["review_id"]] == row for row in initial_rows)


@pytest.mark.parametrize(("stop_at", "named"), [(3, 500), (5, 500), (7, 0)])
def test_refresh_rewrites_only_affected_schools_and_matches_full_rebuild(
    spark, data_dirs, data, open_warehouse, monkeypatch, stop_at, named
):
    monkeypatch.setattr(refresh, "MAX_NAMED_SCHOOLS", named)
    tables = ("geoencoded_schools", "reviews_sentiment", "stage_files")
    data.land(**{table: read_input_rows(data_dirs["odd"], table) for table in tables})
    with stopped_at_load(stop_at, marked=False):
        refresh.mart_incremental_refresh(spark, data.path, open_warehouse())
    warehouse = open_warehouse()
    report_df = refresh.mart_incremental_refresh(spark, data.path, warehouse)
    assert_same_rows(
        report_df, run_sql_definition(data.path, "mart_incremental_refresh")
    )

    data.land(
        stage_files=[
            make_feed_file(
                REVIEW_FEED,
                "one-more",
                [OAK | {"polarity": 1.0, "sentiment": "positive"}],
            )
        ]
    )
    (change,) = refresh.mart_incremental_refresh(spark, data.path, warehouse).collect()
    assert change.new_reviews == 1
    assert change.polarity_after > change.polarity_before
    assert (
        refresh.get_or_build_mart(warehouse).last_change().count()
        == change.rows_after
        == change.rows_before
    )

    assert refresh.mart_incremental_refresh(spark, data.path, warehouse).isEmpty()
    assert_same_mart(
        warehouse.read(refresh.STORED_MART).drop("school_id"),
        files_to_mart_run(spark, data.path),
    )


def test_refresh_does_not_scan_previous_staging_loads(spark, data, warehouse, tmp_path):
    data.land(
        geoencoded_schools=[OAK],
        reviews_sentiment=[OAK | {"polarity": 1.0, "sentiment": "positive"}],
    )
    refresh.mart_incremental_refresh(spark, data.path, warehouse)
    # Deliberately corrupt the files from previous loads so that any scan of them fails.
    previous_files = [*tmp_path.glob("warehouse/staging/reviews_sentiment/*/*.parquet")]
    previous_files += tmp_path.glob("warehouse/staging/geoencoded_schools/*/*.parquet")
    assert previous_files
    for file in previous_files:
        file.write_bytes(b"not Parquet")

    data.land(
        stage_files=[
            make_feed_file(
                REVIEW_FEED, "new", [OAK | {"polarity": 0.0, "sentiment": "neutral"}]
            )
        ]
    )
    report_df = refresh.mart_incremental_refresh(spark, data.path, warehouse)
    assert re.search(
        r"PushedFilters: .*EqualTo\(school_id,", get_physical_plan(report_df)
    )
    assert report_df.drop("school_id").collect() == [(1, 1, 1, 1.0, 0.5)]
    assert warehouse.read(refresh.STORED_MART).first().sentiments == "positive, neutral"


def test_only_large_schools_are_split_into_bounded_chunks(spark, data, monkeypatch):
    monkeypatch.setattr(review_lists, "REVIEWS_PER_CHUNK", 10)
    names = [
        "Large" if i % 3 == 0 or 100 < i < 150 else f"No. {i % 40}" for i in range(300)
    ]
    data.land(
        reviews_sentiment=[
            OAK | {"school_name": name, "sentiment": str(i)}
            for i, name in enumerate(names)
        ]
    )
    by_school = review_lists.school_review_chunks(spark, data.path).groupBy("school_id")
    school_chunks = by_school.agg(
        expr("sort_array(collect_list(struct(chunk_no, sentiments))).sentiments")
    ).collect()
    *small_schools, large_school = sorted(
        ([chunk.split(", ") for chunk in chunks] for _, chunks in school_chunks),
        key=len,
    )
    assert {len(chunks) for chunks in small_schools} == {1}
    assert max(map(len, large_school)) < 20
    assert sum(large_school, []) == [
        str(i) for i, name in enumerate(names) if name == "Large"
    ]
