"""Names, schemas and partitioning of all tables written by the batch jobs."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from routeledger.functions import month_label
from routeledger.operators.completion import DAYS_OF_MONTH, day_column
from routeledger.operators.damage import MATRIX_CELLS
from routeledger.schemas import (
    CAPACITY_TYPE,
    KM_TYPE,
    TARIFF_TYPE,
    TRIP_COLUMNS,
    Schema,
)
from routeledger.session import scratch_dir
from routeledger.sources.folders import Backlog, Folder
from routeledger.sources.store import NULL_PARTITION, PartitionedTable, Snapshots

KM_TOTAL_TYPE = "decimal(38,3)"
COST_TOTAL_TYPE = "decimal(38,7)"
DAMAGE_TOTAL_TYPE = "decimal(38,9)"

RAW_TRIP_SCHEMA = dict.fromkeys(TRIP_COLUMNS, "string")
DATED_TRIP_SCHEMA = {**RAW_TRIP_SCHEMA, "service_date": "date"}

LOADED_TRIP_SCHEMA = {
    **DATED_TRIP_SCHEMA,
    "origin": "string",
    "file_id": "bigint",
    "exported_at": "timestamp_ntz",
}
PREPARED_TRIP_SCHEMA = {
    **DATED_TRIP_SCHEMA,
    "distance_km": KM_TYPE,
    "capacity": CAPACITY_TYPE,
    "tariff": TARIFF_TYPE,
    "fleet_column": "string",
    "site": "string",
    "tariff_period": "string",
}
DAILY_FIGURES_SCHEMA = {
    "scope": "string",
    "service_date": "date",
    "tariff_period": "string",
    **dict.fromkeys(["plan_trips", "fact_trips", "delta_trips"], "bigint"),
    **dict.fromkeys(["plan_km", "fact_km", "delta_km"], KM_TOTAL_TYPE),
    **dict.fromkeys(["plan_cost", "fact_cost", "delta_cost"], COST_TOTAL_TYPE),
    "max_damage": DAMAGE_TOTAL_TYPE,
}
COMPLETION_MATRIX_SCHEMA = {
    **dict.fromkeys(["fleet_column", "row_level", "route"], "string"),
    **dict.fromkeys([*map(day_column, DAYS_OF_MONTH), "month_total"], "double"),
}
SITE_SUMMARY_SCHEMA = {
    **dict.fromkeys(["row_level", "site", "fleet_column"], "string"),
    **dict.fromkeys(["plan_trips", "fact_trips"], "bigint"),
    "completion_pct": "double",
}
ROUTE_MILEAGE_SCHEMA = {
    "route": "string",
    **dict.fromkeys(["plan_trips", "fact_trips"], "bigint"),
    **dict.fromkeys(["plan_km", "fact_km"], KM_TOTAL_TYPE),
}
_DAMAGE_CELL_TYPES = {"count": "bigint", "damage": DAMAGE_TOTAL_TYPE, "share": "double"}
DAMAGE_MATRIX_SCHEMA = {
    "scope": "string",
    "date_event": "date",
    **{cell: _DAMAGE_CELL_TYPES[cell.rpartition("_")[2]] for cell in MATRIX_CELLS},
}

_FILE_SCHEMA = {
    "file_id": "bigint",
    "file_path": "string",
    "exported_at": "timestamp_ntz",
}
_CELL_SCHEMA = {"sheet_row": "int", "sheet_column": "int"}
EXPORT_REJECT_SCHEMA = {
    **_FILE_SCHEMA,
    "report_day": "date",
    "line_no": "int",
    "cause": "string",
    "line": "string",
}
WORKBOOK_REJECT_SCHEMA = {
    **_FILE_SCHEMA,
    **_CELL_SCHEMA,
    "cause": "string",
    "text": "string",
}
WORKBOOK_TRIP_SCHEMA = {"file_id": "bigint", "sheet_row": "int", **RAW_TRIP_SCHEMA}
ROUTE_MEASURE_SCHEMA = {
    **_FILE_SCHEMA,
    **_CELL_SCHEMA,
    "measure": "string",
    "route": "string",
    "valid_from": "date",
    "valid_to": "date",
    "amount": "double",
}


def with_month(df: DataFrame, day: str = "service_date") -> DataFrame:
    """Add the `report_month` partition column, derived from the `day` column."""
    return df.withColumn("report_month", month_label(day))


def month_of(day: str) -> str:
    """Return the month partition that contains the given ISO date partition."""
    return day if day == NULL_PARTITION else day.rpartition("-")[0]


def distinct_months(days: Iterable[str]) -> list[str]:
    return sorted(set(map(month_of, days)))


class Warehouse:
    """Catalog of the tables under one root directory. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(store_dir).rstrip("/") if store_dir else scratch_dir(spark, "store")
        )

        self.trips = replace(
            self.by_day("trips", LOADED_TRIP_SCHEMA), clustered=False, unshuffled=True
        )
        self.exported_trips = self.by_day("exported_trips", LOADED_TRIP_SCHEMA)
        self.export_rejects = self.by_day(
            "export_rejects", EXPORT_REJECT_SCHEMA, "report_day"
        )
        self.workbook_trips = self.by_value(
            "workbook_trips", WORKBOOK_TRIP_SCHEMA, "load"
        )
        self.route_measures = self.by_value(
            "route_measures", ROUTE_MEASURE_SCHEMA, "load"
        )
        self.workbook_rejects = self.by_value(
            "workbook_rejects", WORKBOOK_REJECT_SCHEMA, "load"
        )
        self.prepared_trips = self.by_month("prepared_trips", PREPARED_TRIP_SCHEMA)
        self.daily_figures = self.by_month_and_scope(
            "daily_figures", DAILY_FIGURES_SCHEMA
        )
        self.completion_matrix = self.by_month(
            "completion_matrix", COMPLETION_MATRIX_SCHEMA
        )
        self.site_summary = self.by_month("site_summary", SITE_SUMMARY_SCHEMA)
        self.route_mileage = self.by_month("route_mileage", ROUTE_MILEAGE_SCHEMA)
        self.damage_matrix = self.by_month_and_scope(
            "damage_matrix", DAMAGE_MATRIX_SCHEMA
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def by_value(self, name: str, schema: Schema, column: str) -> PartitionedTable:
        """Return a table partitioned by the given string column."""
        columns = {column: "string", **schema}
        return PartitionedTable(self.spark, self.path(name), columns, [column], column)

    def by_month(self, name: str, schema: Schema) -> PartitionedTable:
        return self.by_value(name, schema, "report_month")

    def by_month_and_scope(self, name: str, schema: Schema) -> PartitionedTable:
        """Return a table partitioned by month and scope, and overwritten by month."""
        partition_by = ["report_month", "scope_folder"]
        columns = {**schema, **dict.fromkeys(partition_by, "string")}
        return PartitionedTable(
            self.spark, self.path(name), columns, partition_by, "report_month", True
        )

    def by_day(
        self, name: str, schema: Schema, day: str = "service_date"
    ) -> PartitionedTable:
        """Return a table partitioned by month and day, and overwritten by day."""
        columns = {**schema, "report_month": "string"}
        return PartitionedTable(
            self.spark,
            self.path(name),
            columns,
            ["report_month", day],
            day,
            clustered=True,
        )

    def snapshots(self, name: str, **schemas: Schema) -> Snapshots:
        return Snapshots(self.spark, self.path(name), schemas)

    def progress(self, job: str) -> Folder:
        """Return the checkpoint folder where a job marks completed steps to skip on restart."""
        return Folder.at(self.spark, self.path(f"progress/{job}"))

    def backlog(self, name: str) -> Backlog:
        return Backlog(self.progress(name))
