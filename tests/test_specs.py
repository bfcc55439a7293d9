"""Tests that every job with a SQL spec returns exactly the same rows as its spec."""

import pytest

from routeledger.catalog import JOBS
from routeledger.specs import has_spec
from tests.support import assert_matches_spec, connect_duckdb

MAIN_REPORTS = [
    "plan_fact_report",
    "completion_report",
    "damage_report",
    "route_mileage_report",
]
CASES = [(name, "awkward") for name in JOBS if has_spec(name)]
CASES += [(name, "sample") for name in [*MAIN_REPORTS, "ingest_daily_exports"]]


@pytest.fixture(scope="module")
def comparisons(start_cases, spark, awkward_dir, sample_dir):
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}

    def compare_with_spec(name, data):
        return assert_matches_spec(
            JOBS[name](spark, data_dirs[data]), name, connect_duckdb(data_dirs[data])
        )

    return start_cases("test_job_matches_its_statement", compare_with_spec)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_its_statement(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0
