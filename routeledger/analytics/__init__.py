"""Management analytics on the reporting data: loss drivers and trends."""

from routeledger.analytics.fleet import (
    approx_active_duties,
    duty_assignment_history,
    fleet_column_scorecard,
    worst_routes_per_column,
)
from routeledger.analytics.incidents import (
    confirmed_damage_development,
    estimate_missing_prices,
)
from routeledger.analytics.losses import (
    frequent_loss_causes,
    loss_by_weekday_and_hour,
    loss_reason_pareto,
    lost_trip_cost_quantiles,
)
from routeledger.analytics.reliability import (
    departure_punctuality,
    duty_outages,
    low_completion_streaks,
    rolling_route_completion,
    route_day_anomalies,
    service_gaps,
)
from routeledger.analytics.revenue import (
    distance_revision_impact,
    month_to_date_plan_fact,
    revenue_by_tariff_period,
    route_revenue_bridge,
)
from routeledger.analytics.spelling import reason_spelling_groups
from routeledger.analytics.spikes import explain_loss_spikes
from routeledger.analytics.themes import incident_note_themes

__all__ = [
    "approx_active_duties",
    "confirmed_damage_development",
    "departure_punctuality",
    "distance_revision_impact",
    "duty_assignment_history",
    "duty_outages",
    "estimate_missing_prices",
    "explain_loss_spikes",
    "fleet_column_scorecard",
    "frequent_loss_causes",
    "incident_note_themes",
    "loss_by_weekday_and_hour",
    "loss_reason_pareto",
    "lost_trip_cost_quantiles",
    "low_completion_streaks",
    "month_to_date_plan_fact",
    "reason_spelling_groups",
    "revenue_by_tariff_period",
    "rolling_route_completion",
    "route_day_anomalies",
    "route_revenue_bridge",
    "service_gaps",
    "worst_routes_per_column",
]
