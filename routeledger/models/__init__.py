"""Models fitted to historical data. Predictive models train only on dates before a cutoff."""

from routeledger.models.incident_outcomes import (
    act_withdrawal_chance,
    suggest_responsibility,
)
from routeledger.models.loss_factors import route_column_loss_factors
from routeledger.models.trip_losses import (
    forecast_site_losses,
    route_loss_clusters,
    trip_loss_risk,
)

__all__ = [
    "act_withdrawal_chance",
    "forecast_site_losses",
    "route_column_loss_factors",
    "route_loss_clusters",
    "suggest_responsibility",
    "trip_loss_risk",
]
