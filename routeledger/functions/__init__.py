"""Column expressions for the transit operator's dates, free text and money. No Python UDFs."""

from routeledger.functions.columns import (
    ColumnOrName,
    computed_once,
    ratio,
    to_column,
    total,
)
from routeledger.functions.dates import (
    day_label,
    iso_weekday,
    minute_of_day,
    month_bounds,
    month_label,
    month_name,
    parse_day,
    period_labels,
    start_hour,
)
from routeledger.functions.measures import (
    completion_pct,
    damage_share,
    directional_km,
    max_damage,
    times,
    trip_cost,
    work_measures,
)
from routeledger.functions.text import (
    clean_reason,
    column_number,
    duty_number,
    folder_name,
    has_duty,
    loss_cause,
    route_key,
    text_matches,
    tidy_route,
)

__all__ = [
    "ColumnOrName",
    "clean_reason",
    "column_number",
    "completion_pct",
    "computed_once",
    "damage_share",
    "day_label",
    "directional_km",
    "duty_number",
    "folder_name",
    "has_duty",
    "iso_weekday",
    "loss_cause",
    "max_damage",
    "minute_of_day",
    "month_bounds",
    "month_label",
    "month_name",
    "parse_day",
    "period_labels",
    "ratio",
    "route_key",
    "start_hour",
    "text_matches",
    "tidy_route",
    "times",
    "to_column",
    "total",
    "trip_cost",
    "work_measures",
]
