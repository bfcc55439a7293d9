"""Batch jobs for loading, reporting, publishing and restating, plus views of intermediate results.

Every job takes a SparkSession and the input table directory. Jobs that write tables also take a
`store_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from routeledger.plans.damage_refresh import refresh_damage
from routeledger.plans.incident_details import (
    attribute_incidents,
    damage_by_category,
    extract_priced_incidents,
    unclassified_incidents,
)
from routeledger.plans.loading import (
    ingest_daily_csv,
    ingest_daily_exports,
    merge_exports_into_trips,
)
from routeledger.plans.refreshing import (
    morning_refresh,
    refresh_stale_reports,
    stale_reports,
)
from routeledger.plans.reports import (
    completion_report,
    damage_report,
    plan_fact_report,
    prepare_trips,
    publish_report_files,
    route_mileage_report,
    run_monthly_reports,
    run_reports_from_workbooks,
    run_stages,
    site_completion_summary,
)
from routeledger.plans.restating import (
    backfill_plan_fact,
    restate_one_month,
    restate_with_route_revisions,
)
from routeledger.plans.revisions import merge_distance_versions, upsert_route_rates
from routeledger.plans.snapshot import snapshot_database
from routeledger.plans.trip_details import (
    completion_subtotals,
    match_trip_allocations,
    plan_fact_full_loss,
    trip_distances_as_of,
)
from routeledger.plans.workbook_loads import (
    load_reference_workbooks,
    read_trip_workbooks,
)

__all__ = [
    "attribute_incidents",
    "backfill_plan_fact",
    "completion_report",
    "completion_subtotals",
    "damage_by_category",
    "damage_report",
    "extract_priced_incidents",
    "ingest_daily_csv",
    "ingest_daily_exports",
    "load_reference_workbooks",
    "match_trip_allocations",
    "merge_distance_versions",
    "merge_exports_into_trips",
    "morning_refresh",
    "plan_fact_full_loss",
    "plan_fact_report",
    "prepare_trips",
    "publish_report_files",
    "read_trip_workbooks",
    "refresh_damage",
    "refresh_stale_reports",
    "restate_one_month",
    "restate_with_route_revisions",
    "route_mileage_report",
    "run_monthly_reports",
    "run_reports_from_workbooks",
    "run_stages",
    "site_completion_summary",
    "snapshot_database",
    "stale_reports",
    "trip_distances_as_of",
    "unclassified_incidents",
    "upsert_route_rates",
]
