"""Tests that landing files on disk are ingested regardless of depth, name or size. All files are synthetic."""

import os
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    input_file_name,
    octet_length,
    sort_array,
)

from chalkline.plans.feeds import loading
from chalkline.plans.feeds.inspection import feed_header_check, stage_file_listing
from chalkline.plans.feeds.records import REVIEW_FEED
from chalkline.sources import landing
from chalkline.streaming.ingest import feeds_ingest_stream
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file
from tests.support.tables import day, run_sql_definition

FILE_NAMES = [
    "ok.csv",
    "UP.CSV",
    "2024/nested.csv",
    "2024/bare",
    "year=2024/a+b %41 é/part 1.csv",
]


def reviews(*texts: str) -> str:
    return make_feed_file(REVIEW_FEED, "", [{"review": text} for text in texts])[
        "content"
    ]


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes files under the landing directory and returns the parent data directory."""

    def write_landing_files(files: dict[str, str]) -> str:
        for name, content in files.items():
            path = tmp_path / "data folder" / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
            os.utime(path, (day(1).timestamp(),) * 2)
        return str(tmp_path / "data folder")

    return write_landing_files


def test_every_file_is_listed_checked_and_loaded(spark, land, warehouse):
    files = {f"reviews/{name}": reviews(name) for name in FILE_NAMES} | {
        "reviews/a b/empty.csv": "",
        "schools/empty": "",
    }
    data_dir = land(
        files
        | {"reviews/_SUCCESS": "", "reviews/.unfinished": "x", "README": "in no feed"}
    )
    checksums = {
        path: md5(content.encode()).hexdigest() for path, content in files.items()
    }

    listing = collect_rows(stage_file_listing(spark, data_dir))
    metadata_by_path = {
        row["path"]: (row["modified_at"], row["checksum"]) for row in listing
    }
    assert metadata_by_path == {
        path: (day(1), checksum) for path, checksum in checksums.items()
    }
    statuses = dict(
        feed_header_check(spark, data_dir).select("path", "status").collect()
    )
    assert statuses == {
        path: "ok" if content else "empty" for path, content in files.items()
    }

    for _ in range(2):
        assert sorted(
            loading.landing_tree_load(spark, data_dir, warehouse).collect()
        ) == [
            (path, path.partition("/")[0], len(content.encode()), checksums[path])
            + (("loaded", 1, 1, 0) if content else ("empty", 0, 0, 0))
            for path, content in sorted(files.items())
        ]
    loading.staging_bulk_load(
        spark, land({"reviews/new/folder/late": reviews("late")}), warehouse
    )
    assert sorted(
        row.review for row in warehouse.read(REVIEW_FEED.table).collect()
    ) == sorted([*FILE_NAMES, "late"])


def test_streaming_ingest_counts_nested_and_empty_files(spark, land, warehouse):
    feeds_ingest_stream(
        spark,
        land({f"reviews/{name}": reviews(name) for name in FILE_NAMES}),
        warehouse,
    )
    summary_df = feeds_ingest_stream(
        spark, land({"reviews/2025/empty.csv": "", "schools/empty.csv": ""}), warehouse
    )
    assert sorted(summary_df.select("feed", "files", "rows_loaded").collect()) == [
        ("reviews", 6, 5),
        ("schools", 1, 0),
    ]


@pytest.mark.parametrize("job", [loading.staging_bulk_load, feeds_ingest_stream])
def test_large_file_is_read_in_chunks_and_counted_once(
    spark, land, warehouse, monkeypatch, job
):
    monkeypatch.setattr(landing, "PART_BYTES", 500)
    texts = [f'é, "{i}"\n' * (i % 7) + "." for i in range(400)]
    content = reviews(*texts) + 'a 5" disk,too short'
    data_dir = land(
        {"reviews/large one.csv": content, "reviews/small.csv": reviews("small")}
    )
    assert (
        landing.read_landed_files(spark, data_dir)
        .select(F.max(octet_length("content")))
        .first()[0]
        < 1000
    )

    job(spark, data_dir, warehouse)
    assert sorted(
        row.review for row in warehouse.read(REVIEW_FEED.table).collect()
    ) == sorted([*texts, "small"])
    large_file_filter = "path LIKE '%large one.csv'"
    history_df = (
        warehouse.read(REVIEW_FEED.history)
        .filter(large_file_filter)
        .select("size_bytes", "rows_loaded", "rows_rejected")
    )
    assert history_df.collect() == [(len(content.encode()), 400, 1)]
    assert [
        row.checksum
        for row in stage_file_listing(spark, data_dir)
        .filter(large_file_filter)
        .collect()
    ] == [md5(content.encode()).hexdigest()]
    assert [row.status for row in feed_header_check(spark, data_dir).collect()] == [
        "ok",
        "ok",
    ]


@pytest.mark.parametrize(
    "job", [loading.staging_bulk_load, loading.landing_tree_load, feeds_ingest_stream]
)
def test_file_chunks_are_distributed_across_tasks(
    spark, land, warehouse, monkeypatch, job
):
    monkeypatch.setattr(landing, "PART_BYTES", 500)
    job(spark, land({"reviews/large.csv": reviews(*map(str, range(1000)))}), warehouse)
    rows_per_file = [
        row_count
        for _, row_count in warehouse.read(REVIEW_FEED.table)
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 1000
    assert max(rows_per_file) < 1000 / 3


def test_backlog_is_committed_in_size_limited_batches(
    spark, land, open_warehouse, monkeypatch
):
    monkeypatch.setattr(loading, "STEP_BYTES", 2 * len(reviews("0")))
    data_dir = land({f"reviews/{i}.csv": reviews(str(i)) for i in range(6)})
    with stopped_at_load(3, marked=False):
        loading.staging_bulk_load(spark, data_dir, open_warehouse())
    warehouse = open_warehouse()
    assert warehouse.read(REVIEW_FEED.table).count() in (2, 4)

    loading.staging_bulk_load(spark, data_dir, warehouse)
    loads_df = (
        warehouse.read_loads(REVIEW_FEED.table)
        .groupBy("load")
        .agg(sort_array(collect_list("review")))
    )
    assert [texts for _, texts in sorted(loads_df.collect())] == [
        ["0", "1"],
        ["2", "3"],
        ["4", "5"],
    ]


def test_batched_load_from_stage_files_table_matches_sql_definition(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(loading, "STEP_BYTES", 150_000)
    sample_dir = data_dirs["sample"]
    assert_same_rows(
        loading.staging_bulk_load(spark, sample_dir),
        run_sql_definition(sample_dir, "staging_bulk_load"),
    )
