"""Plan completion rates by route, fleet column and site.

At every level, completion is total actual trips over total planned, never a mean of percentages.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions import completion_pct, month_label
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import having

COMPLETION_KEY = ("route", "fleet_column", "site", "service_date")
DAYS_OF_MONTH = range(1, 32)


def day_column(day: int) -> str:
    """Return the matrix column name for a day of the month."""
    return f"d{day:02d}"


def completion_aggregates() -> list[Column]:
    """Return aggregate expressions for planned trips, actual trips and completion percentage."""
    planned = F.sum("plan_trips")
    actual = F.sum("fact_trips")
    return [
        planned.alias("plan_trips"),
        actual.alias("fact_trips"),
        completion_pct(actual, planned).alias("completion_pct"),
    ]


def route_day_completion(prepared_trips: DataFrame) -> DataFrame:
    """Compute counts and completion of allocated trips per route, fleet column, site and day."""
    counts = aggregate_trip_counts(
        having(prepared_trips, *COMPLETION_KEY), COMPLETION_KEY
    )
    return counts.select(
        *COMPLETION_KEY,
        "plan_trips",
        "fact_trips",
        completion_pct().alias("completion_pct"),
    )


def completion_subtotals(completion: DataFrame) -> DataFrame:
    """Aggregate each fleet column's completion by route and day, by day, by route and by month."""
    base_keys = ["report_month", "fleet_column"]
    levels = [["route", "service_date"], ["service_date"], ["route"], []]
    row_level = F.concat_ws(
        "_",
        F.when(F.grouping("route") == 0, "route").otherwise("column"),
        F.when(F.grouping("service_date") == 0, "day").otherwise("month"),
    )
    return (
        completion.withColumn("report_month", month_label("service_date"))
        .groupingSets([base_keys + level for level in levels], *base_keys, *levels[0])
        .agg(row_level.alias("row_level"), *completion_aggregates())
        .select(
            *base_keys,
            "row_level",
            *levels[0],
            "plan_trips",
            "fact_trips",
            "completion_pct",
        )
    )


def completion_matrix(
    subtotals: DataFrame, days: Iterable[int] = DAYS_OF_MONTH
) -> DataFrame:
    """Pivot subtotals into daily and month-total columns, with route and fleet column total rows."""
    pivot_key = F.coalesce(F.date_format("service_date", "'d'dd"), F.lit("month_total"))
    cells = subtotals.select(
        "report_month",
        "fleet_column",
        F.substring_index("row_level", "_", 1).alias("row_level"),
        F.coalesce("route", F.lit(rules.COLUMN_TOTAL_LABEL)).alias("route"),
        pivot_key.alias("cell"),
        "completion_pct",
    )
    group_keys = ["report_month", "fleet_column", "row_level", "route"]
    aggregates = (
        F.expr(f"max(if(cell = '{name}', completion_pct, NULL)) AS {name}")
        for name in [*map(day_column, days), "month_total"]
    )
    # Repartition first, or partial aggregation would make every task shuffle wide, sparse rows.
    return cells.repartition(*group_keys).groupBy(*group_keys).agg(*aggregates)


def site_summary(completion: DataFrame) -> DataFrame:
    """Aggregate monthly completion by site and fleet column, with a subtotal per site."""
    site_keys = ["report_month", "site"]
    row_level = F.when(F.grouping("fleet_column") == 0, "column").otherwise("site")
    measures = ["plan_trips", "fact_trips", "completion_pct"]
    return (
        completion.withColumn("report_month", month_label("service_date"))
        .groupingSets(
            [[*site_keys, "fleet_column"], site_keys], *site_keys, "fleet_column"
        )
        .agg(row_level.alias("row_level"), *completion_aggregates())
        .select("report_month", "row_level", "site", "fleet_column", *measures)
    )
