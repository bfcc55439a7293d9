"""Intermediate report steps, exposed as standalone jobs over the full input tables.

Use them to debug an unexpected report value by tracing it back through the pipeline.
"""

from routeledger.steps.damage import (
    acts_not_withdrawn,
    acts_with_prices,
    company_damage,
    damage_in_long_form,
    damage_in_wide_form,
    damage_report_cells,
    damage_with_blank_days,
    entry_categories,
    entry_damages,
    entry_departments,
    entry_sites,
    forecasts_with_prices,
    incidents_of_month,
    penalty_explained,
)
from routeledger.steps.trip_reports import (
    company_plan_fact,
    completed_per_route_day,
    completion_by_day_of_month,
    completion_per_route,
    completion_per_route_day,
    completion_per_site,
    completion_per_site_in_order,
    mileage_file_lines,
    mileage_per_route,
    plan_fact_per_route_day,
    planned_per_route_day,
    price_group_penalties,
    price_group_work,
    routes_and_column_totals,
    stored_mileage,
)
from routeledger.steps.trips import (
    fallback_allocations,
    lengths_by_direction,
    trip_columns,
    trips_at_reported_sites,
    trips_on_reported_routes,
    trips_that_ran,
    trips_with_allocation,
    trips_with_capacity,
    trips_with_distance,
    trips_with_tariff,
)
from routeledger.steps.values import (
    allocations_listing_duty,
    column_label_readings,
    day_readings,
    incident_months,
    notes_matching,
    reason_readings,
    service_day_labels,
    tariff_route_readings,
)

__all__ = [
    "acts_not_withdrawn",
    "acts_with_prices",
    "allocations_listing_duty",
    "column_label_readings",
    "company_damage",
    "company_plan_fact",
    "completed_per_route_day",
    "completion_by_day_of_month",
    "completion_per_route",
    "completion_per_route_day",
    "completion_per_site",
    "completion_per_site_in_order",
    "damage_in_long_form",
    "damage_in_wide_form",
    "damage_report_cells",
    "damage_with_blank_days",
    "day_readings",
    "entry_categories",
    "entry_damages",
    "entry_departments",
    "entry_sites",
    "fallback_allocations",
    "forecasts_with_prices",
    "incident_months",
    "incidents_of_month",
    "lengths_by_direction",
    "mileage_file_lines",
    "mileage_per_route",
    "notes_matching",
    "penalty_explained",
    "plan_fact_per_route_day",
    "planned_per_route_day",
    "price_group_penalties",
    "price_group_work",
    "reason_readings",
    "routes_and_column_totals",
    "service_day_labels",
    "stored_mileage",
    "tariff_route_readings",
    "trip_columns",
    "trips_at_reported_sites",
    "trips_on_reported_routes",
    "trips_that_ran",
    "trips_with_allocation",
    "trips_with_capacity",
    "trips_with_distance",
    "trips_with_tariff",
]
