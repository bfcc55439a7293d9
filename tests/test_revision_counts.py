"""Tests that pre-revision metrics are computed from pre-aggregated trip counts."""

from routeledger.catalog import JOBS
from tests.example import EXAMPLE_TABLES
from tests.support import get_physical_plan, collect_sorted_rows, write_tables


def test_pre_revision_metrics_do_not_rescan_individual_trips(spark, tmp_path):
    restated = JOBS["restate_with_route_revisions"](
        spark, write_tables(tmp_path, **EXAMPLE_TABLES)
    )
    assert "planned_start" not in get_physical_plan(restated)
    old_costs, new_costs = zip(
        *collect_sorted_rows(restated, "old_fact_cost", "fact_cost")
    )
    assert old_costs == new_costs
