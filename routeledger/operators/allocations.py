"""Match each trip to the fleet column and site that operated it.

A busy route has many allocations per day, so trips are never joined directly to all candidates.
Allocations are deduplicated into two lookups with unique keys, each applied with an equi-join.
Lookups that are too large to broadcast are combined first, so trips are shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions import column_number, duty_number
from routeledger.operators.filters import collect_distinct_days, having, filter_by_days
from routeledger.operators.joins import join_lookup, estimate_sort_partitions
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.operators.ordering import first_per_key
from routeledger.session import fits_broadcast, materialize, repartition_if_small

DUTY_DAY = [*ROUTE_DAY, "duty_number"]

# Duties are bucketed into blocks of 64 consecutive numbers.
_BLOCK_BITS = 6
_BLOCK_DAY = [*ROUTE_DAY, "duty_block"]
# Duty arrays are stored compactly, but the lookup explodes them into one row per element.
_LOOKUP_SIZE_FACTOR = 10


def normalize_allocations(allocations: DataFrame) -> DataFrame:
    """Drop allocations with a null route or date and parse the label into `fleet_column`."""
    keys = ["route", "alloc_date"]
    return repartition_if_small(having(allocations, *keys), *keys).select(
        "route",
        F.col("alloc_date").alias("service_date"),
        "src_order",
        column_number("column_label").alias("fleet_column"),
        "site",
        "duties",
    )


def explode_duties(allocations: DataFrame) -> DataFrame:
    """Explode each allocation into one row per parseable `duty_number`."""
    exploded = normalize_allocations(allocations).withColumn(
        "duties", F.explode("duties")
    )
    parsed = exploded.withColumn("duty_number", duty_number("duties")).drop("duties")
    return having(parsed, "duty_number")


def _first_allocations(
    candidates: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return the first candidate per key in source order, as a struct to keep its fields together."""
    deduplicated = first_per_key(candidates, keys, ["src_order"])
    return deduplicated.select(
        *keys, F.struct("src_order", "fleet_column", "site").alias(output_column)
    )


def _day_allocations(allocations: DataFrame) -> DataFrame:
    return _first_allocations(
        normalize_allocations(allocations), ROUTE_DAY, "day_allocation"
    )


def _duty_block(duty_num: Column) -> Column:
    """Return a duty number's block. Unparseable duties map to -1, which matches no allocation."""
    return F.coalesce(F.shiftright(duty_num, _BLOCK_BITS), F.lit(-1))


def _repartition_by_block(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    return (
        rows.repartition(num_partitions, *_BLOCK_DAY)
        if num_partitions
        else rows.repartition(*_BLOCK_DAY)
    )


def _block_allocations(allocations: DataFrame, num_partitions: int | None) -> DataFrame:
    """Build `duty_allocations`, a map of duty to first allocation, per route, day and block."""
    duties = explode_duties(allocations).withColumn(
        "duty_block", _duty_block(F.col("duty_number"))
    )
    repartitioned = _repartition_by_block(duties, num_partitions)
    deduplicated = _first_allocations(
        repartitioned, [*_BLOCK_DAY, "duty_number"], "allocation"
    )
    entries = F.collect_list(F.struct("duty_number", "allocation"))
    return deduplicated.groupBy(*_BLOCK_DAY).agg(
        F.map_from_entries(entries).alias("duty_allocations")
    )


def _resolve_allocation(trips: DataFrame) -> DataFrame:
    """Coalesce `duty_allocation` and `day_allocation` and flatten the result into columns."""
    allocation = F.coalesce("duty_allocation", "day_allocation")
    match_kind = (
        F.when(F.isnotnull("duty_allocation"), "duty")
        .when(F.isnotnull("day_allocation"), "fallback")
        .otherwise("none")
    )
    return trips.withColumns(
        {
            "match_kind": match_kind,
            "allocation_src_order": allocation["src_order"],
            "fleet_column": allocation["fleet_column"],
            "site": allocation["site"],
        }
    ).drop("duty_allocation", "day_allocation")


def attach_day_allocation(rows: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add `day_allocation`, the first allocation for the route and day, regardless of duty."""
    return join_lookup(rows, _day_allocations(allocations), ROUTE_DAY)


def prefer_duty_allocation(trips: DataFrame, allocations: DataFrame) -> DataFrame:
    """Use the first allocation that lists the trip's duty, falling back to `day_allocation`."""
    duty_lookup = _first_allocations(
        explode_duties(allocations), DUTY_DAY, "duty_allocation"
    )
    joined = join_lookup(
        trips.withColumn("duty_number", duty_number("duty")), duty_lookup, DUTY_DAY
    )
    return _resolve_allocation(joined.drop("duty_number"))


def allocate_by_block(
    trips: DataFrame,
    allocations: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Implement `attach_allocation` for allocations of any size, shuffling the input trips once.

    Day-level and duty-level allocations are combined into one lookup row per route, day and block
    that has trips. Each row holds at most 64 duties, regardless of how many the route has.
    `lookup_fn` may add columns that depend only on route and day; the same join attaches them.

    Trip counts per block are computed eagerly. They determine the join's partition count and which
    allocation dates to read.
    """
    duty_num = duty_number("duty")
    trips_with_block = trips.withColumn("duty_block", _duty_block(duty_num))
    counts = materialize(trips_with_block.groupBy(*_BLOCK_DAY).count(), "duty-blocks")
    num_partitions = estimate_sort_partitions(counts)
    blocks = counts.drop("count")
    allocations = filter_by_days(
        allocations, "alloc_date", collect_distinct_days(blocks, "service_date")
    )
    by_day = (lookup_fn(blocks) if lookup_fn else blocks).join(
        _day_allocations(allocations).hint("merge"), ROUTE_DAY, "left"
    )
    by_duty = _block_allocations(allocations, num_partitions).hint("merge")
    if num_partitions:
        lookup = _repartition_by_block(by_day, num_partitions).join(
            by_duty, _BLOCK_DAY, "left"
        )
        joined = _repartition_by_block(trips_with_block, num_partitions).join(
            lookup.hint("merge"), _BLOCK_DAY, "left"
        )
    else:
        joined = join_lookup(
            trips_with_block, by_day.join(by_duty, _BLOCK_DAY, "left"), _BLOCK_DAY
        )
    matched = joined.withColumn(
        "duty_allocation", F.try_element_at("duty_allocations", duty_num)
    )
    return _resolve_allocation(matched.drop("duty_block", "duty_allocations"))


def attach_allocation(trips: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add `fleet_column`, `site`, `match_kind` and `allocation_src_order` to dated trips.

    Uses the first allocation for the route and day that lists the duty (`duty`), or else the
    route's first allocation that day (`fallback`). Trips are never dropped or duplicated.
    """
    if fits_broadcast(allocations, growth=_LOOKUP_SIZE_FACTOR):
        return prefer_duty_allocation(
            attach_day_allocation(trips, allocations), allocations
        )
    return allocate_by_block(trips, allocations)
