"""Tests for running jobs by name."""

from pathlib import Path

import pytest

from chalkline import cli
from chalkline.definitions import has_sql_definition
from chalkline.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql_definition

# Expected row counts for jobs that emit summary rows even when their input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_review_counts": 1,
    "composite_weight_fit": 1,
    "source_column_profile": 33,
}


def test_cli_writes_warehouse_table_and_output(
    spark, data_dirs, tmp_path, open_warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    path_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(
        [
            "address_geocode",
            "--data",
            data_dirs["odd"],
            *path_args,
            "--prefix",
            "from_command_line_",
        ]
    )

    expected = run_sql_definition(data_dirs["odd"], "address_geocode")
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
    assert_same_rows(open_warehouse().read("staging.address_geocode"), expected)


def test_stateful_job_requires_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["staging_bulk_load", "--data", "anywhere"])
    assert "--warehouse" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("job", [name for name in JOBS if not has_sql_definition(name)])
def test_jobs_without_sql_definition_run_on_empty_tables(spark, data_dirs, job):
    assert len(
        JOBS[job](spark, data_dirs["empty"]).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
