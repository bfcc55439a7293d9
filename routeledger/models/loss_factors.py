"""Estimate the separate effects of routes and fleet columns on trip losses.

The loss rate of a planned trip is modelled as the overall rate times a route factor times a fleet
column factor. Each factor is its unit's ratio of observed to expected lost trips, with PRIOR_LOSSES
added to both to shrink small units towards 1.

Each set of factors has a closed-form solution given the other. Plain alternating updates converge
slowly, because a fleet column's factor is highly confounded with those of its own routes. Each step
is therefore scaled up to offset the part that the route factors would absorb, and recent steps are
combined by Anderson acceleration. The factors stay distributed; only the inner products of the last
few steps are collected to the driver to compute the mixing weights.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.operators.allocations import attach_allocation
from routeledger.operators.counts import aggregate_trip_counts
from routeledger.operators.filters import having, service_trips
from routeledger.operators.joins import join_lookup
from routeledger.operators.lookups import ROUTE_DAY
from routeledger.session import materialize
from routeledger.sources.dataset import Dataset

PRIOR_LOSSES = 20
_HISTORY_SIZE = 8
_MAX_ITERATIONS = 300


def _with_route_factors(
    cells: DataFrame, column_factors: DataFrame, loss_rate: float
) -> DataFrame:
    """Add each cell's `route_factor`, given the current `log_factor` of the fleet columns."""
    route_window = Window.partitionBy("route")
    expected = F.col("plan_trips") * F.exp("log_factor") * loss_rate
    route_expected = F.sum(expected).over(route_window) + PRIOR_LOSSES
    log_factors = column_factors.select("fleet_column", "log_factor")
    return join_lookup(cells, log_factors, ["fleet_column"]).withColumns(
        {
            "route_factor": (F.sum("lost_trips").over(route_window) + PRIOR_LOSSES)
            / route_expected,
            "own_share": expected / route_expected,
            "prior_share": PRIOR_LOSSES / route_expected,
        }
    )


def _run_iteration(
    cells: DataFrame, column_factors: DataFrame, loss_rate: float
) -> DataFrame:
    """Prepend each fleet column's next step to its history and bound its current `error`."""
    exposure = "plan_trips * route_factor"
    totals = (
        _with_route_factors(cells, column_factors, loss_rate)
        .groupBy("fleet_column")
        .agg(
            F.expr(f"sum(lost_trips) + {PRIOR_LOSSES} AS lost"),
            F.expr(f"sum({exposure}) * {loss_rate}D + {PRIOR_LOSSES} AS expected"),
            F.expr(f"sum({exposure} * own_share) * {loss_rate}D AS own_echo"),
            F.expr(f"sum({exposure} * (1 - prior_share)) * {loss_rate}D AS full_echo"),
        )
    )
    return (
        column_factors.join(totals, "fleet_column")
        .withColumn("gap", F.expr("ln(lost / expected) - log_factor"))
        .withColumn("step", F.expr("tanh(gap / (1 - own_echo / expected))"))
        .selectExpr(
            "fleet_column",
            "log_factor",
            "abs(gap) / (1 - full_echo / expected) AS error",
            f"slice(array_prepend(steps, step), 1, {_HISTORY_SIZE}) AS steps",
            f"slice(array_prepend(targets, log_factor + step), 1, {_HISTORY_SIZE}) AS targets",
        )
    )


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Step towards the mean of recent targets, weighted to minimise the combined step's norm."""
    scale = np.sqrt(np.diag(gram_matrix))
    regularised = gram_matrix / np.outer(scale, scale) + 1e-10 * np.eye(
        len(gram_matrix)
    )
    weights = np.linalg.solve(regularised, 1 / scale) / scale
    weights /= weights.sum()
    target = " + ".join(
        f"{weight:.17e}D * targets[{lag}]" for lag, weight in enumerate(weights)
    )
    return F.expr(f"log_factor + tanh({target} - log_factor)")


def fit_column_factors(
    cells: DataFrame, loss_rate: float, tolerance: float
) -> DataFrame:
    """Iterate until each fleet column's `log_factor` is within `tolerance` of the solution."""
    column_factors = (
        cells.select("fleet_column")
        .distinct()
        .selectExpr("*", "0D AS log_factor", "array() AS steps", "array() AS targets")
    )
    depth, best_error = 0, np.inf
    for _ in range(_MAX_ITERATIONS):
        column_factors = materialize(
            _run_iteration(cells, column_factors, loss_rate), "column-factors"
        )
        depth = min(depth + 1, _HISTORY_SIZE)
        gram_exprs = (
            f"sum(steps[{i}] * steps[{j}])" for i in range(depth) for j in range(depth)
        )
        error, gram_matrix = column_factors.selectExpr(
            "max(error)", f"array({', '.join(gram_exprs)})"
        ).first()
        if error is None or error < tolerance:
            return column_factors
        gram_matrix = np.reshape(gram_matrix, (depth, depth))
        if error > 2 * best_error:
            depth, best_error = 1, error
        best_error = min(best_error, error)
        column_factors = column_factors.withColumn(
            "log_factor", _anderson_mix(gram_matrix[:depth, :depth])
        )
    raise RuntimeError(f"the loss factors did not settle in {_MAX_ITERATIONS} sweeps")


def fit_loss_factors(cells: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Fit route and fleet column loss factors from the planned and lost trips of each pair."""
    (loss_rate,) = cells.selectExpr(
        "coalesce(sum(lost_trips) / sum(plan_trips), 0)"
    ).first()
    fitted = _with_route_factors(
        cells, fit_column_factors(cells, loss_rate, tolerance), loss_rate
    )
    unpivoted = fitted.selectExpr(
        "stack(2, 'route', route, route_factor, 'column', fleet_column, exp(log_factor))"
        " AS (unit_kind, unit_name, factor)",
        "plan_trips",
        "lost_trips",
    )
    return unpivoted.groupBy("unit_kind", "unit_name").agg(
        F.sum("plan_trips").alias("plan_trips"),
        F.sum("lost_trips").alias("lost_trips"),
        F.max("factor").alias("loss_factor"),
    )


def route_column_loss_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trip loss factor of each route and fleet column, controlling for the other."""
    dataset = Dataset(spark, data_dir)
    duties = aggregate_trip_counts(
        service_trips(having(dataset["trips"], "planned_start")), [*ROUTE_DAY, "duty"]
    )
    allocated = having(
        attach_allocation(duties, dataset["route_allocations"]), "fleet_column"
    )
    return fit_loss_factors(
        materialize(
            aggregate_trip_counts(allocated, ["route", "fleet_column"]), "loss-cells"
        )
    )
