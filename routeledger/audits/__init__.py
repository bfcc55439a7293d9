"""Data quality audits that explain dropped rows, double counting and report discrepancies."""

from routeledger.audits.allocations import allocation_site_mismatches, duty_roster_audit
from routeledger.audits.exports import export_delivery_audit, export_revision_diff
from routeledger.audits.incidents import (
    incident_coverage_funnel,
    incident_price_check,
    price_link_audit,
    responsibility_rule_hits,
)
from routeledger.audits.reconciliation import (
    lost_trips_vs_incidents,
    match_acts_to_forecasts,
    site_company_reconciliation,
)
from routeledger.audits.repairs import plan_fact_repair_impact
from routeledger.audits.route_sheets import (
    missing_route_data,
    reference_conflicts,
    trip_coverage_funnel,
)
from routeledger.audits.trips import (
    deduplicate_trips,
    late_trip_restatement,
    validate_trips,
)

__all__ = [
    "allocation_site_mismatches",
    "deduplicate_trips",
    "duty_roster_audit",
    "export_delivery_audit",
    "export_revision_diff",
    "incident_coverage_funnel",
    "incident_price_check",
    "late_trip_restatement",
    "lost_trips_vs_incidents",
    "match_acts_to_forecasts",
    "missing_route_data",
    "plan_fact_repair_impact",
    "price_link_audit",
    "reference_conflicts",
    "responsibility_rule_hits",
    "site_company_reconciliation",
    "trip_coverage_funnel",
    "validate_trips",
]
