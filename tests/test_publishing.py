"""Tests for publishing multiple reports in one job."""

from threading import Barrier

from routeledger.plans.publishing import Publisher
from routeledger.plans.reports import publish_report_files
from tests.example import EXAMPLE_TABLES
from tests.support import assert_matches_spec, connect_duckdb, write_tables


def test_reports_are_published_concurrently(spark, tmp_path, monkeypatch):
    start_barrier = Barrier(3, timeout=120)

    def wrap_with_barrier(publish):
        def wait_and_publish(*args):
            start_barrier.wait()
            publish(*args)

        return wait_and_publish

    for report in ("plan_fact", "completion", "mileage"):
        monkeypatch.setattr(
            Publisher, report, wrap_with_barrier(getattr(Publisher, report))
        )
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES)
    lines = publish_report_files(spark, data_dir)
    assert (
        assert_matches_spec(lines, "publish_report_files", connect_duckdb(data_dir)) > 0
    )
