"""Snapshot the operations database into stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.functions import month_label, total
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import INPUT_SCHEMAS
from routeledger.sources.database import read_database
from routeledger.sources.store import Snapshots


@dataclass(frozen=True)
class _ControlExpressions:
    """SQL expressions used to compute a table's control totals."""

    key: str
    amount: str
    day: str = "CAST(NULL AS date)"
    text: str = "''"


DATABASE_TABLES = {
    "route_allocations": _ControlExpressions(
        "src_order", "array_size(duties)", "alloc_date", "column_label"
    ),
    "forecast_incidents": _ControlExpressions(
        "id", "potential_damage", "date_event", "reason_event"
    ),
    "forecast_prices": _ControlExpressions("cds_id", "flight_price"),
    "confirmed_acts": _ControlExpressions(
        "id", "potential_damage", "date_event", "reason_event"
    ),
    "act_prices": _ControlExpressions("acts_id", "flight_price"),
}


def control_figures(name: str, rows: DataFrame) -> DataFrame:
    """Compute monthly control totals for detecting missing, duplicated or truncated rows."""
    controls = DATABASE_TABLES[name]
    month = month_label(F.expr(controls.day))
    return (
        rows.withColumns({"table_name": F.lit(name), "report_month": month})
        .groupBy("table_name", "report_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(controls.key).alias("distinct_keys"),
            total(F.expr(controls.amount)).cast("double").alias("amount_total"),
            total(F.length(F.expr(controls.text))).alias("text_length"),
        )
    )


def _database_snapshots(warehouse: Warehouse) -> Snapshots:
    return warehouse.snapshots(
        "database", **{name: INPUT_SCHEMAS[name] for name in DATABASE_TABLES}
    )


def store_database_copies(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> None:
    """Atomically replace the stored snapshot of all five tables."""
    _database_snapshots(warehouse).write(**tables)


def database_copies(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: _database_snapshots(warehouse).read(name) for name in DATABASE_TABLES}


def snapshot_database(
    spark: SparkSession,
    url: str,
    store_dir: str | None = None,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Snapshot allocations, incidents, acts and prices over JDBC and return control totals.

    The previous snapshot is replaced only if all five tables are read in full. `source_names`
    maps a table to its name in the source database, where the two differ.
    """
    sources = {
        name: read_database(
            spark,
            url,
            (source_names or {}).get(name, name),
            INPUT_SCHEMAS[name],
            split_on=controls.key,
            connections=connections,
            properties=properties,
        )
        for name, controls in DATABASE_TABLES.items()
    }
    warehouse = Warehouse(spark, store_dir)
    store_database_copies(warehouse, sources)
    return reduce(
        DataFrame.union, starmap(control_figures, database_copies(warehouse).items())
    )
