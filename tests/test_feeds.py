"""Tests for CSV round trips and exactly-once loading of feed files."""

import os
import random

import pytest

from chalkline.plans.feeds.inspection import stage_file_listing
from chalkline.plans.feeds.loading import staging_bulk_load
from chalkline.plans.feeds.records import (
    FEEDS,
    REVIEW_FEED,
    SCHOOL_FEED,
    get_accepted_records,
    parse_records,
    rejected,
)
from chalkline.plans.feeds.recovery import (
    UNRECOVERED_RECORDS,
    recover_files,
    get_recovered_table_name,
)
from chalkline.schemas import BOOLEAN, DOUBLE, LABELS, STRING
from chalkline.sources.csv_files import export_csv
from chalkline.sources.landing import read_landing_folder
from chalkline.streaming.ingest import review_feed_ingest_stream
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_at_load
from tests.support.feeds import make_feed_file, make_stage_file
from tests.support.tables import run_sql_definition, make_input_df, read_input_rows

# Random strings are built from fragments that are likely to break CSV parsing.
TEXT_FRAGMENTS = [*"aé🙂 ,\"'\\\n\r\t#]\0\N{BYTE ORDER MARK}", '""', "\r\n", "null"]


def generate_random_rows(schema, num_rows: int) -> list[dict]:
    rng = random.Random(6)

    def generate_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 5)))

    generators_by_type = {
        STRING: generate_text,
        DOUBLE: lambda: rng.choice([0.0, 1e-300, -1.5e300, rng.random()]),
        BOOLEAN: lambda: rng.random() < 0.5,
        LABELS: lambda: [generate_text() for _ in range(rng.randrange(3))],
    }
    return [
        {
            field.name: (
                generators_by_type[field.dataType]() if rng.random() < 0.8 else None
            )
            for field in schema
        }
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_csv_round_trip_preserves_rows(spark, tmp_path, feed):
    null_row = dict.fromkeys(feed.schema.names)
    rows = [
        *generate_random_rows(feed.schema, 500),
        null_row,
        null_row | {"school_name": 'long, "text"\n' * 50_000},
    ]
    round_trip_df = export_csv(
        make_input_df(spark, feed.source, rows), str(tmp_path / feed.name)
    )
    loaded_df = get_accepted_records(
        parse_records(read_landing_folder(spark, str(tmp_path)), feed)
    )

    assert_same_rows(round_trip_df, rows)
    assert_same_rows(loaded_df.drop("path", "modified_at"), rows)


def test_rejected_record_preserves_raw_text(spark):
    record = '"Oak, ""the""\nold",b,c,d,7/10,n/a,,,,'
    files_df = make_input_df(
        spark, "stage_files", [make_stage_file("reviews", "bad", f"header\n{record}\n")]
    )
    (row,) = rejected(parse_records(files_df, REVIEW_FEED)).collect()
    assert (row.record, row.bad_column, row.bad_value) == (record, "polarity", "7/10")


def test_recovery_maps_reordered_columns_by_header(spark, warehouse):
    files = [
        make_stage_file(
            "reviews",
            "moved",
            " Polarity,note,school_name\n0.5,x,Oak\nhigh,x,Elm\n0.5,Ash\n",
        )
    ]
    summary = recover_files(
        warehouse, make_input_df(spark, "stage_files", files)
    ).first()
    assert (summary.rows_recovered, summary.rows_rejected) == (1, 2)
    recovered_df = warehouse.read(get_recovered_table_name(REVIEW_FEED))
    assert recovered_df.select("school_name", "address", "polarity").collect() == [
        ("Oak", None, 0.5)
    ]


def test_recovery_rejects_file_without_key_column(spark, warehouse):
    files_df = make_input_df(
        spark,
        "stage_files",
        [make_stage_file("reviews", "junk", "foo,bar\n1,2\n3,4\n")],
    )
    assert recover_files(warehouse, files_df).collect() == [
        ("reviews/junk.csv", "reviews", 2, 0, 2)
    ]
    assert warehouse.read(get_recovered_table_name(REVIEW_FEED)).isEmpty()
    assert [row.reason for row in warehouse.read(UNRECOVERED_RECORDS).collect()] == [
        "no_key_column"
    ] * 2


@pytest.mark.parametrize("marked", [False, True])
def test_bulk_load_ingests_each_file_exactly_once_after_failure(
    spark, data_dirs, data, open_warehouse, marked
):
    files = read_input_rows(data_dirs["odd"], "stage_files")
    with stopped_at_load(2, marked):
        staging_bulk_load(spark, data.land(stage_files=files[::2]), open_warehouse())
    staging_bulk_load(spark, data.land(stage_files=files[1::2]), open_warehouse())

    warehouse = open_warehouse()
    loads_before_rerun = warehouse.stamps(SCHOOL_FEED.table)
    expected_history = run_sql_definition(data.path, "staging_bulk_load")
    assert_same_rows(staging_bulk_load(spark, data.path, warehouse), expected_history)
    assert warehouse.stamps(SCHOOL_FEED.table) == loads_before_rerun
    for feed in FEEDS:
        feed_history = [row for row in expected_history if row["feed"] == feed.name]
        assert warehouse.read(feed.table).count() == sum(
            row["rows_loaded"] for row in feed_history
        )
        assert warehouse.read(feed.quarantine).count() == sum(
            row["rows_rejected"] for row in feed_history
        )


def test_landing_files_are_listed_and_loaded_across_batch_and_streaming_runs(
    spark, tmp_path, warehouse
):
    data_dir = tmp_path / "data"

    def write_landing_file(name: str, days_old: int) -> None:
        file = make_feed_file(REVIEW_FEED, name, [{"review": name}], at=-days_old)
        path = data_dir / "landing" / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)

    write_landing_file("first", days_old=0)
    review_feed_ingest_stream(spark, str(data_dir), warehouse)
    write_landing_file("second", days_old=1)
    staging_bulk_load(spark, str(data_dir), warehouse)
    write_landing_file("weeks-late", days_old=60)
    staged_rows = collect_rows(
        review_feed_ingest_stream(spark, str(data_dir), warehouse)
    )

    assert sorted(row["review"] for row in staged_rows) == [
        "first",
        "second",
        "weeks-late",
    ]
    assert {
        row["path"] for row in collect_rows(stage_file_listing(spark, str(data_dir)))
    } == {row["path"] for row in staged_rows}
