"""Refresh the damage report from stored snapshots of the operations database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.operators.damage import CATEGORY_MEASURES
from routeledger.plans.freshness import ORPHANED, FreshnessChecker
from routeledger.plans.lineage import CurrentInputs
from routeledger.plans.report_run import FIGURE_STAGES, ReportRun
from routeledger.plans.warehouse import DAMAGE_MATRIX_SCHEMA
from routeledger.schemas import cast_decimals_to_double, conform_to_schema
from routeledger.session import materialize
from routeledger.sources.store import find_changed_partitions

_CELL_KEY = ["scope", "date_event", "category"]
_AMOUNTS = ("forecast_count", "forecast_damage", "confirmed_damage")
_MONTHLY_MATRIX_SCHEMA = {**DAMAGE_MATRIX_SCHEMA, "report_month": "string"}


def _unpivot_categories(matrix: DataFrame) -> DataFrame:
    """Unpivot the damage report to one row per scope, date and category."""
    category_structs = (
        F.struct(
            F.lit(category).alias("category"),
            *(
                F.col(f"{prefix}_{measure}").alias(measure)
                for measure in CATEGORY_MEASURES
            ),
        )
        for prefix, category in rules.CATEGORIES.items()
    )
    return matrix.select("scope", "date_event", F.inline(F.array(*category_structs)))


def find_changed_cells(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the cells whose count or damage differs between two reports, treating nulls as 0."""
    old_cells = _unpivot_categories(old_report).selectExpr(
        *_CELL_KEY, *(f"{name} AS old_{name}" for name in _AMOUNTS)
    )
    amount_columns = [*_AMOUNTS, *(f"old_{name}" for name in _AMOUNTS)]
    return (
        _unpivot_categories(new_report)
        .join(old_cells, _CELL_KEY, "full")
        .withColumns({name: F.zeroifnull(name) for name in amount_columns})
        .filter(" OR ".join(f"{name} != old_{name}" for name in _AMOUNTS))
    )


def refresh_damage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    period: str = rules.DEFAULT_PERIOD,
    stored: Sequence[str] = (),
) -> DataFrame:
    """Refresh the damage report from the database snapshots and return the changed cells.

    Allocations, incidents, acts and prices, including late-arriving records, are read only from
    the output of `snapshot_database`. The full report is materialized before any of it is
    overwritten, so a missing or unreadable snapshot leaves the previous report intact. Only changed
    months are written. Daily figures are rebuilt first if allocations or trips have changed.
    """
    inputs = CurrentInputs.of(spark, data_dir, store_dir, ["database", *stored])
    checker = FreshnessChecker(inputs, period)
    run = ReportRun(inputs)
    warehouse = inputs.warehouse
    checker.rebuild(
        outdated
        for outdated in checker.lags(FIGURE_STAGES)
        if outdated.state != ORPHANED
    )
    old_report = conform_to_schema(
        warehouse.damage_matrix.read(), _MONTHLY_MATRIX_SCHEMA
    )
    new_report = materialize(
        conform_to_schema(run.damage_rows(), _MONTHLY_MATRIX_SCHEMA), "damage-report"
    )
    backlog = warehouse.backlog("changed-damage-months")
    backlog.add(find_changed_partitions(old_report, new_report, "report_month"))
    with backlog.working_off() as months:
        if months:
            ReportRun(inputs, months).store_damage(
                new_report.filter(F.col("report_month").isin(*months))
            )
    run.note_damage(warehouse.daily_figures.units())
    return cast_decimals_to_double(find_changed_cells(old_report, new_report))
