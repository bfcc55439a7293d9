"""Incremental workbook loads. Each workbook is parsed once and kept after it leaves the inbox."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.plans.warehouse import Warehouse
from routeledger.session import cached, run_concurrently
from routeledger.sources import workbooks
from routeledger.sources.dataset import Dataset
from routeledger.sources.store import PartitionedTable, Snapshots

LOADED_WORKBOOK_SCHEMA = {
    "file_id": "bigint",
    "content_hash": "bigint",
    "load": "string",
}


def _ledger(warehouse: Warehouse, table: PartitionedTable) -> Snapshots:
    return warehouse.snapshots(f"{table.name}_files", files=LOADED_WORKBOOK_SCHEMA)


def get_load_version(warehouse: Warehouse, table: PartitionedTable) -> int:
    """Return a workbook table's version, which increases on every change; 0 if never loaded."""
    return _ledger(warehouse, table).number()


def read_loaded_rows(warehouse: Warehouse, table: PartitionedTable) -> DataFrame:
    """Read the rows from the latest version of each workbook loaded into a table."""
    files = _ledger(warehouse, table).read("files")
    return table.read().join(files, ["file_id", "load"], "semi").drop("load")


def _load(
    inbox: DataFrame,
    warehouse: Warehouse,
    table: PartitionedTable,
    layouts: Mapping[str, workbooks.Layout],
    parse_rows: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Load new and changed workbooks into a table and return the rows of all loaded workbooks.

    `parse_rows` turns sheet rows into valid table rows and rejects. The ledger maps each file to
    its load and is committed last, so an interrupted load is ignored and retried on the next run.
    """
    ledger = _ledger(warehouse, table)
    load_id = f"{table.name}-{ledger.number() + 1}"
    files = inbox.filter(F.col("file_kind").isin(*layouts)).withColumns(
        {"content_hash": F.xxhash64("exported_at", "body"), "load": F.lit(load_id)}
    )
    loaded = (
        ledger.read("files")
        if ledger.exists()
        else files.select(*LOADED_WORKBOOK_SCHEMA).limit(0)
    )
    pending = files.join(loaded, ["file_id", "content_hash"], "anti")
    if not ledger.exists() or not pending.isEmpty():
        with cached(workbooks.read_sheet_rows(pending, layouts)) as rows:
            valid_rows, rejects = (
                df.withColumn("load", F.lit(load_id)) for df in parse_rows(rows)
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.replace(valid_rows, [load_id]),
                lambda: warehouse.workbook_rejects.replace(rejects, [load_id]),
            )
        ledger.write(
            files=loaded.join(pending, "file_id", "anti").union(
                pending.select(*LOADED_WORKBOOK_SCHEMA)
            )
        )
    return read_loaded_rows(warehouse, table)


def load_workbook_trips(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Store the trips from the monthly workbooks and record any rejected workbooks."""

    def parse_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return workbooks.workbook_trips(rows), workbooks.rejected_workbooks(rows)

    table = warehouse.workbook_trips
    return _load(
        data["inbox_files"], warehouse, table, workbooks.TRIP_LAYOUTS, parse_rows
    )


def load_route_measures(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Store the planners' workbooks in long format and record rejected files and invalid cells."""

    def parse_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        cells = workbooks.unpivot_route_cells(rows)
        rejects = workbooks.rejected_workbooks(rows).unionByName(
            workbooks.invalid_cells(cells)
        )
        return workbooks.route_measures(cells), rejects

    table = warehouse.route_measures
    return _load(
        data["inbox_files"], warehouse, table, workbooks.ROUTE_LAYOUTS, parse_rows
    )


def read_trip_workbooks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read the trip sheet of every monthly workbook, quarantining malformed workbooks."""
    return load_workbook_trips(Dataset(spark, data_dir), Warehouse(spark, store_dir))


def load_reference_workbooks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the planners' distance, capacity and tariff workbooks into a typed long-format table."""
    measures = load_route_measures(
        Dataset(spark, data_dir), Warehouse(spark, store_dir)
    )
    return measures.drop("file_path", "exported_at")
