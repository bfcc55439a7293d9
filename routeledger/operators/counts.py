"""Count planned, completed and lost trips.

Four additive counters describe any set of trips:

- `trip_count`: all rows
- `plan_trips`: rows with a planned start
- `fact_trips`: completed trips, planned or not
- `lost_trips`: planned trips that did not run

Report operators accept either individual trips or pre-aggregated rows with these counters.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions import ColumnOrName
from routeledger.operators.filters import having

COUNTERS = {
    "trip_count": "count(*)",
    "plan_trips": "count(planned_start)",
    "fact_trips": "count_if(reason IS NULL)",
    "lost_trips": "count_if(planned_start IS NOT NULL AND reason IS NOT NULL)",
}


def _is_aggregated(rows: DataFrame) -> bool:
    return COUNTERS.keys() <= set(rows.columns)


def aggregate_trip_counts(trips: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Compute the counters per key from service trips or finer-grained counts. Keeps null keys."""
    counters = (
        {name: f"sum({name})" for name in COUNTERS}
        if _is_aggregated(trips)
        else COUNTERS
    )
    return trips.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in counters.items())
    )


def planned_counts(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `plan_trips` per key, excluding keys that contain a null."""
    return aggregate_trip_counts(having(trips, *keys), keys).select(*keys, "plan_trips")


def completed_counts(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `fact_trips` per key, excluding keys that contain a null or have no completed trips."""
    return (
        aggregate_trip_counts(having(trips, *keys), keys)
        .filter("fact_trips > 0")
        .select(*keys, "fact_trips")
    )


def plan_fact_counts(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count planned and completed trips in a single pass, without a join.

    `fact_trips` is null for keys with no completed trips, matching an outer join of the two counts.
    """
    counts = aggregate_trip_counts(having(trips, *keys), keys)
    return counts.selectExpr(*keys, "plan_trips", "nullif(fact_trips, 0) AS fact_trips")


def scoped_plan_fact_counts(
    trips: DataFrame, keys: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute `plan_fact_counts` for each `scope`, over the trips that match its condition.

    Scopes may overlap. All are computed in one aggregation, so each key is shuffled only once.
    """
    planned, actual = F.isnotnull("planned_start").cast("int"), F.isnull("reason").cast(
        "int"
    )
    if _is_aggregated(trips):
        planned, actual = F.col("plan_trips"), F.col("fact_trips")
    scope_aggregates = (
        F.struct(
            F.lit(scope).alias("scope"),
            F.sum(F.when(condition, planned)).alias("plan_trips"),
            F.sum(F.when(condition & (actual > 0), actual)).alias("fact_trips"),
        )
        for scope, condition in scopes.items()
    )
    counts = (
        having(trips, *keys)
        .groupBy(*keys)
        .agg(F.array(*scope_aggregates).alias("scopes"))
    )
    return having(counts.select(*keys, F.inline("scopes")), "plan_trips")
