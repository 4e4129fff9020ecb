"""Tests that jobs match their reference SQL, where it exists, on sample, edge-case and empty datasets."""

import pytest

from cartage.catalog import JOBS
from cartage.definitions import list_definitions
from tests.support import assert_same_rows, run_reference_sql, collect_dicts

# Tolerances for jobs that approximate a count their reference SQL computes exactly,
# given as (column, absolute tolerance, relative tolerance).
ACTIVE_TRUCKS_TOLERANCE = ("camiones_activos", 3, 0.25)
APPROX_TOLERANCES = {
    "approx_distinct_buyers": ("buyers", 2, 0.05),
    "live_fleet_kpis": ACTIVE_TRUCKS_TOLERANCE,
    "live_kpi_board": ACTIVE_TRUCKS_TOLERANCE,
    "live_kpi_history_restart": ACTIVE_TRUCKS_TOLERANCE,
    "live_kpis_closed_windows": ACTIVE_TRUCKS_TOLERANCE,
}
EXACT_JOBS = [
    job for job in JOBS if job in list_definitions() and job not in APPROX_TOLERANCES
]
JOBS_WITHOUT_REFERENCE_SQL = [job for job in JOBS if job not in list_definitions()]
DATASETS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module")
def folders(sample, awkward, empty) -> dict[str, str]:
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def compute(spark, folders):
    return lambda job, data: collect_dicts(JOBS[job](spark, folders[data]))


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(job, data, folders, outcome):
    assert_same_rows(outcome, run_reference_sql(job, folders[data]))
    assert (
        outcome or data != "awkward"
    ), "the awkward tables should give every job something to report"


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_without_reference_sql_handles_empty_tables(job, data, outcome):
    assert [row for row in outcome if row.get("n_rows") != 0] == []
