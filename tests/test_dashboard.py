"""Tests for the interactive dashboard and saved filter edge cases not covered by the sample data."""

from dataclasses import asdict

import pytest

from chalkline.definitions import load_sql_definition
from chalkline.plans.dashboard import serving
from chalkline.plans.dashboard.interactive import Dashboard
from chalkline.plans.dashboard.panels import dashboard_filtered_schools
from chalkline.plans.dashboard.selection import SidebarFilter
from chalkline.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import run_sql_definition, make_input_df, read_input_rows


def test_interactive_filter_matches_equivalent_saved_filter(spark, data_dirs):
    sample_dir = data_dirs["sample"]
    saved_filter = next(
        row
        for row in read_input_rows(sample_dir, "dashboard_filters")
        if len(row["grade_levels"]) > 1
    )
    filter_id = saved_filter.pop("filter_id")

    with Dashboard(read_table(spark, sample_dir, "dashboard_schools")) as dashboard:
        panels = {
            "dashboard_kpis": dashboard.kpis,
            "dashboard_kpi_tiles": dashboard.tiles,
            "dashboard_map_layer": dashboard.map_layer,
            "dashboard_filtered_schools": dashboard.detail_table,
        }
        for job, panel in panels.items():
            expected = [
                row
                for row in run_sql_definition(sample_dir, job)
                if row.pop("filter_id") == filter_id
            ]
            assert expected
            assert_same_rows(panel(SidebarFilter(**saved_filter)), expected)
        assert_same_rows(
            dashboard.choices(),
            run_sql_definition(sample_dir, "dashboard_filter_options"),
        )
        assert dashboard.kpis(SidebarFilter(cities=[])).collect() == [
            (None, 0, 0, 0, 0, 0.0, 0.0)
        ]


def test_tiles_round_half_to_even(spark):
    categories = ["Below Average"] + ["Above Average"] * 3 + [None] * 28
    rows = [
        {"lat": 0.0, "lon": 0.0, "composite_score": 2.5, "score_category": category}
        for category in categories
    ]
    tiles_df = Dashboard(make_input_df(spark, "dashboard_schools", rows)).tiles(
        SidebarFilter()
    )
    expected = [("2.00", None), ("32", None), ("1", "(3.12%)"), ("3", "(9.38%)")]
    assert tiles_df.orderBy("tile_no").select("figure", "share").collect() == expected


def test_many_saved_filters_use_single_scan(spark, data_dirs, data):
    saved_filters = read_input_rows(data_dirs["odd"], "dashboard_filters")
    data.land(
        dashboard_filters=[
            saved_filters[i % len(saved_filters)] | {"filter_id": i} for i in range(400)
        ],
        dashboard_schools=read_input_rows(data_dirs["odd"], "dashboard_schools"),
    )
    filtered_df = dashboard_filtered_schools(spark, data.path)
    assert get_physical_plan(filtered_df).count("ReadSchema") == 1
    assert_same_rows(
        filtered_df, run_sql_definition(data.path, "dashboard_filtered_schools")
    )


@pytest.mark.parametrize(
    ("query", "found"),
    [
        ("[[:digit:]]", [1]),
        ("^[[:alpha:][:space:]]+$", [0, 3]),
        ("^[^[:^alpha:]]+$", [3]),
        ("(?P<first_word>ACADEMY)", [0]),
        ("academy(?#a comment [)", [0]),
        ("(?P<x>l)(?P=x)", [3]),
        (r"(?'x'l)\k{x}|(\d)\g2", [1, 3]),
        ("[[]", [2]),
        ("[q&&z]", [2]),
        ("{a}", [2]),
        (r"^\p{L}{,2}le$", [3]),
        (r"\Q[b]\E", [2]),
        ("[[:unknown:]]", []),
        ("[a", []),
    ],
)
def test_name_filter_uses_perl_regex_syntax(spark, query, found):
    names = ["Oak Academy", "PS 11", "{A} & [B]", "Élle"]
    schools_df = make_input_df(
        spark,
        "dashboard_schools",
        [{"school_name": name, "lat": 0.0, "lon": 0.0} for name in names],
    )
    assert (
        sorted(
            names.index(row.school_name)
            for row in SidebarFilter(query).apply(schools_df).collect()
        )
        == found
    )


def test_dashboard_is_served_from_latest_export(spark, data_dirs, warehouse):
    export_sql = load_sql_definition("dashboard_export")
    round_trip_sql = f"SELECT * REPLACE (nullif(school_types, '') AS school_types) FROM ({export_sql})"
    data_dir = data_dirs["odd"]
    source_overrides = {"dashboard_schools": round_trip_sql}
    first_run_rows = collect_rows(
        serving.raw_to_dashboard_run(spark, data_dir, warehouse)
    )
    old_folder = warehouse.read(serving.CURRENT_EXPORT).first().folder
    assert_same_rows(
        serving.raw_to_dashboard_run(spark, data_dir, warehouse), first_run_rows
    )
    assert [
        row.folder > old_folder
        for row in warehouse.read(serving.CURRENT_EXPORT).collect()
    ] == [True]

    expected_details = run_sql_definition(
        data_dir, "dashboard_filtered_schools", **source_overrides
    )
    assert_same_rows(warehouse.read(serving.DETAIL_TABLE), expected_details)
    assert_same_rows(
        warehouse.read(serving.MAP_LAYER),
        run_sql_definition(data_dir, "dashboard_map_layer", **source_overrides),
    )
    assert sum(row["school_rows"] for row in first_run_rows) == len(expected_details)


def test_scores_within_rounding_error_are_tied(spark, tmp_path, warehouse):
    (tmp_path / "export" / "dashboard").mkdir(parents=True)
    (tmp_path / "export" / "dashboard" / "schools.csv").write_text(
        "Composite Score,lon,lat\n0.7,1,1\n0.7000000000001,1,1\n0.1000000000001,1,1\n"
    )
    default_filter_df = make_input_df(
        spark, "dashboard_filters", [{"filter_id": 1} | asdict(SidebarFilter())]
    )
    kpis = serving.publish_dashboard_export(
        warehouse, str(tmp_path / "export"), default_filter_df
    ).first()
    assert (kpis.top_performing, kpis.average_composite_score) == (2, 0.0)
