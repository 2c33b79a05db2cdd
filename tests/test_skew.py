"""Salted jobs return correct results when one school has a third of all rows and broadcast joins are disabled."""

import pytest

from chalkline.jobs import JOBS
from chalkline.schemas import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import OAK
from tests.support.plans import NO_BROADCAST, settings
from tests.support.tables import DataFolder, run_sql_definition, read_input_rows

SALTED_JOBS = [
    "school_staging_transform",
    "crawl_batch_changes",
    "school_identity_resolution",
    "stage_file_listing",
    "dashboard_top_performers",
    "school_position_audit",
    "mart_incremental_refresh",
]


@pytest.fixture(scope="module")
def skewed(data_dirs, tmp_path_factory) -> str:
    tables = {name: read_input_rows(data_dirs["odd"], name) for name in SCHEMAS}
    for name in ("raw_school_info", "reviews_sentiment", "dashboard_schools"):
        tables[name] += [row | OAK for row in tables[name][::2]]
    return DataFolder(tmp_path_factory.mktemp("skewed")).land(**tables)


@pytest.mark.parametrize("job", SALTED_JOBS)
def test_salting_preserves_results(spark, skewed, job):
    with settings(spark, NO_BROADCAST):
        assert_same_rows(JOBS[job](spark, skewed), run_sql_definition(skewed, job))
