"""Column expressions for distance, cost and percentage measures.

Distances and monetary amounts stay exact decimals, so sums do not depend on partitioning and
offsetting losses sum to exactly 0. The casts keep each product within Spark's 38-digit precision
limit, beyond which it would be rounded.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions.columns import ColumnOrName, ratio, to_column

_TRIP_COUNT_TYPE = "decimal(14,0)"
_COST_TOTAL_TYPE = "decimal(31,7)"


def directional_km(
    direction: ColumnOrName, forward: ColumnOrName, reverse: ColumnOrName
) -> Column:
    """Return the forward distance if outbound, otherwise the reverse. Null if direction is null."""
    is_outbound = to_column(direction).isin(*rules.FORWARD_DIRECTIONS)
    return F.when(is_outbound, to_column(forward)).when(
        ~is_outbound, to_column(reverse)
    )


def trip_cost(
    km: ColumnOrName = "distance_km",
    tariff: ColumnOrName = "tariff",
    capacity: ColumnOrName = "capacity",
) -> Column:
    """Compute the revenue for one trip. The tariff is a price per passenger place per km."""
    return to_column(km) * to_column(tariff) * to_column(capacity)


def times(trip_count: ColumnOrName, per_trip: ColumnOrName) -> Column:
    """Multiply a trip count by a per-trip amount without losing decimal precision."""
    return to_column(trip_count).cast(_TRIP_COUNT_TYPE) * to_column(per_trip)


def work_measures(
    plan: ColumnOrName,
    fact: ColumnOrName,
    km: ColumnOrName = "distance_km",
    tariff: ColumnOrName = "tariff",
    capacity: ColumnOrName = "capacity",
) -> dict[str, Column]:
    """Return plan, fact and delta in trips, km and cost, for trips of equal distance and price."""
    plan = to_column(plan)
    fact = to_column(fact)
    km = to_column(km)
    counts = {"plan": plan, "fact": fact, "delta": plan - fact}
    measures = {f"{prefix}_trips": count for prefix, count in counts.items()}
    for unit, per_trip in (("km", km), ("cost", trip_cost(km, tariff, capacity))):
        measures |= {
            f"{prefix}_{unit}": times(count, per_trip)
            for prefix, count in counts.items()
        }
    return measures


def max_damage(
    lost_trips: ColumnOrName,
    lost_cost: ColumnOrName,
    fee: int = rules.PENALTY_FEE,
    rate: Decimal = rules.PENALTY_RATE,
) -> Column:
    """Compute the maximum penalty: lost trip cost plus a proportional surcharge and per-trip fee.

    Trips run in excess of the plan count as negative losses, so the result may be negative.
    """
    return to_column(lost_trips) * fee + to_column(lost_cost).cast(
        _COST_TOTAL_TYPE
    ) * F.lit(1 + rate)


def completion_pct(
    fact: ColumnOrName = "fact_trips", plan: ColumnOrName = "plan_trips"
) -> Column:
    """Return fact as a percentage of plan, or null if plan is null or 0.

    The double is scaled and then rounded half to even, so 1 of 32 is 3.12. Spark's `round` and
    `bround` operate on decimal digits and can differ from this in the last digit.
    """
    return F.rint(F.try_divide(fact, plan) * 100 * 100) / 100


def damage_share(damage: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return damage as a fraction of the maximum penalty.

    The result is 0 if either input is null or damage is 0, and null if only the maximum is 0.
    """
    damage = to_column(damage)
    limit = to_column(limit)
    return F.when((damage != 0) & limit.isNotNull(), ratio(damage, limit)).otherwise(
        0.0
    )
