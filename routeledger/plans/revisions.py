"""Merge the planners' revised workbooks into the stored distances, capacities and tariffs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.operators.filters import having
from routeledger.operators.lookups import (
    current_capacity,
    distance_versions,
    unpivot_tariffs,
    normalize_tariffs,
)
from routeledger.operators.ordering import first_per_key, union_levels
from routeledger.periods import TariffPeriod, find_period_columns
from routeledger.plans.warehouse import Warehouse
from routeledger.plans.workbook_loads import load_route_measures
from routeledger.schemas import CAPACITY_TYPE, KM_TYPE, TARIFF_TYPE, to_ddl
from routeledger.sources.dataset import Dataset
from routeledger.sources.store import PartitionedTable, Snapshots

_VALIDITY_SCHEMA = {"valid_from": "date", "valid_to": "date"}
_DISTANCE_SCHEMA = {"km_forward": "double", "km_reverse": "double"}
DISTANCE_HISTORY_SCHEMA = {
    "route": "string",
    **_VALIDITY_SCHEMA,
    **_DISTANCE_SCHEMA,
    "merge_action": "string",
}
QUARANTINED_VERSION_SCHEMA = {
    "file_id": "bigint",
    "src_order": "bigint",
    "route": "string",
    "valid_from": "date",
    **_DISTANCE_SCHEMA,
}
ROUTE_RATE_SCHEMA = {
    "measure": "string",
    "route": "string",
    **_VALIDITY_SCHEMA,
    "amount": "double",
    "previous_amount": "double",
    "merge_action": "string",
}

_VERSION_KEY = ["route", "valid_from"]
_RATE_KEY = ["measure", "route", "valid_from", "valid_to"]


def _distance_history(warehouse: Warehouse) -> Snapshots:
    return warehouse.snapshots("distance_history", versions=DISTANCE_HISTORY_SCHEMA)


def _route_rates(warehouse: Warehouse) -> Snapshots:
    return warehouse.snapshots(
        "route_rates", rates=ROUTE_RATE_SCHEMA, periods=_VALIDITY_SCHEMA
    )


def workbook_versions(measures: DataFrame) -> DataFrame:
    """Pivot the distance cells of `route_measures` back into one version per sheet row."""
    return (
        measures.filter(F.col("measure").isin(*_DISTANCE_SCHEMA))
        .groupBy(
            "file_id",
            "exported_at",
            F.col("sheet_row").alias("src_order"),
            *_VERSION_KEY,
        )
        .agg(
            *(
                F.max(F.when(F.col("measure") == c, F.col("amount"))).alias(c)
                for c in _DISTANCE_SCHEMA
            )
        )
    )


def merge_versions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into a history, ending each version the day before the next one starts.

    Revisions are deduplicated by route and date, keeping the first row of the latest file.
    """
    newest_first = [F.desc("exported_at"), F.desc("file_id"), "src_order"]
    latest = first_per_key(having(revisions, *_VERSION_KEY), _VERSION_KEY, newest_first)
    joined = latest.select(
        *_VERSION_KEY, F.struct(*_DISTANCE_SCHEMA).alias("revised")
    ).join(
        history.select(*_VERSION_KEY, F.struct(*_DISTANCE_SCHEMA).alias("stored")),
        _VERSION_KEY,
        "full",
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("route").orderBy("valid_from")
    )
    action = (
        F.when(F.isnull("revised"), "kept")
        .when(F.isnull("stored"), "inserted")
        .otherwise("updated")
    )
    return joined.select(
        *_VERSION_KEY,
        F.date_sub(next_start, 1).alias("valid_to"),
        *(F.coalesce("revised", "stored")[c].alias(c) for c in _DISTANCE_SCHEMA),
        action.alias("merge_action"),
    )


def _history_from_sheet(distances: DataFrame) -> DataFrame:
    return distance_versions(distances).selectExpr(
        "route",
        "effective_date AS valid_from",
        "date_sub(next_date, 1) AS valid_to",
        *_DISTANCE_SCHEMA,
        "'kept' AS merge_action",
    )


def quarantined_versions(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for distance versions with a missing route or date."""
    return warehouse.by_value("unplaced_versions", QUARANTINED_VERSION_SCHEMA, "source")


def merge_distance_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert revised route distances into the history, with a validity range for each version.

    The history is seeded from the input sheet. Versions without a route or a date are quarantined.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    sheet = data["route_distances"]
    revisions = workbook_versions(load_route_measures(data, warehouse))

    versions = union_levels(
        sheet.withColumns(
            {"valid_from": F.col("effective_date"), "source": F.lit("sheet")}
        ),
        revisions.withColumn("source", F.lit("workbook")),
    )
    quarantined_versions(warehouse).replace(
        versions.filter("route IS NULL OR valid_from IS NULL"),
        covering=["sheet", "workbook"],
    )

    snapshots = _distance_history(warehouse)
    if not snapshots.exists():
        snapshots.write(versions=_history_from_sheet(sheet))
    snapshots.write(versions=merge_versions(snapshots.read("versions"), revisions))
    return snapshots.read("versions")


def merge_rates(rates: DataFrame, measures: DataFrame) -> DataFrame:
    """Upsert capacities and tariffs from `route_measures`, keeping the latest value per key."""
    updates = having(
        measures.filter("measure IN ('capacity', 'tariff')"), "amount"
    ).select(
        *_RATE_KEY,
        F.col("amount").alias("sent_amount"),
        F.struct("exported_at", "file_id", "sheet_row", "sheet_column").alias(
            "sent_order"
        ),
    )
    merged = (
        union_levels(updates, rates.select(*_RATE_KEY, "amount"))
        .groupBy(*_RATE_KEY)
        .agg(
            F.max_by("sent_amount", "sent_order").alias("sent"),
            F.max("amount").alias("stored"),
        )
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("sent") != F.col("stored"), "updated")
        .otherwise("kept")
    )
    return merged.select(
        *_RATE_KEY,
        F.coalesce("sent", "stored").alias("amount"),
        F.col("stored").alias("previous_amount"),
        action.alias("merge_action"),
    )


def _rates_from_sheets(capacity: DataFrame, tariffs: DataFrame) -> DataFrame:
    route_capacities = current_capacity(capacity).selectExpr(
        "'capacity' AS measure", "route", "capacity AS amount"
    )
    route_tariffs = (
        normalize_tariffs(tariffs)
        .select("route", unpivot_tariffs(list(find_period_columns(tariffs.columns))))
        .groupBy(F.lit("tariff").alias("measure"), "route", *_VALIDITY_SCHEMA)
        .agg(F.max("tariff").alias("amount"))
    )
    rates = having(union_levels(route_tariffs, route_capacities), "amount")
    return rates.withColumn("amount", F.col("amount").cast("double"))


def _periods_from_sheet(tariffs: DataFrame) -> DataFrame:
    bounds = [
        (period.first_day, period.last_day)
        for period in find_period_columns(tariffs.columns)
    ]
    return tariffs.sparkSession.createDataFrame(bounds, to_ddl(_VALIDITY_SCHEMA))


def upsert_route_rates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert workbook revisions into the table of current capacities and per-period tariffs.

    The table is seeded from the input sheets. It is in long format, so new periods add rows.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, store_dir)
    snapshots = _route_rates(warehouse)
    measures = load_route_measures(data, warehouse)
    if snapshots.exists():
        rates = snapshots.read("rates")
        periods = snapshots.read("periods")
    else:
        rates = _rates_from_sheets(data["route_capacity"], data["route_tariffs"])
        periods = _periods_from_sheet(data["route_tariffs"])
    new_periods = measures.filter("measure = 'tariff'").select(*_VALIDITY_SCHEMA)
    snapshots.write(
        rates=merge_rates(rates, measures),
        periods=periods.union(new_periods).distinct(),
    )
    return snapshots.read("rates")


def _to_route_sheets(
    history: DataFrame, rates: DataFrame, periods: Iterable[TariffPeriod]
) -> dict[str, DataFrame]:
    """Reshape a distance history and rates into the three route sheets, without duplicates.

    Amounts are rounded to each sheet's precision. Values that overflow it become null.
    """

    def tariff_column(period: TariffPeriod) -> Column:
        in_period = F.expr(
            f"valid_from = '{period.first_day}' AND valid_to = '{period.last_day}'"
        )
        return (
            F.max(F.when(in_period, F.col("amount")))
            .try_cast(TARIFF_TYPE)
            .alias(period.name)
        )

    return {
        "route_distances": history.selectExpr(
            "0L AS src_order",
            "route",
            "valid_from AS effective_date",
            *(f"try_cast({c} AS {KM_TYPE}) AS {c}" for c in _DISTANCE_SCHEMA),
        ),
        "route_capacity": rates.filter("measure = 'capacity'").selectExpr(
            "0L AS src_order",
            "route",
            f"try_cast(amount AS {CAPACITY_TYPE}) AS capacity",
        ),
        "route_tariffs": rates.groupBy("route").agg(
            F.count("*"), *map(tariff_column, periods)
        ),
    }


def revised_sheets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the route sheets with all merged revisions and a column per known tariff period."""
    rates = _route_rates(warehouse)
    periods = sorted(
        TariffPeriod(*bounds) for bounds in rates.read("periods").collect()
    )
    return _to_route_sheets(
        _distance_history(warehouse).read("versions"), rates.read("rates"), periods
    )


def unrevised_sheets(
    data: Dataset, periods: Iterable[TariffPeriod]
) -> dict[str, DataFrame]:
    """Return the baseline for `revised_sheets`: the given periods with no workbook revisions."""
    rates = _rates_from_sheets(data["route_capacity"], data["route_tariffs"])
    return _to_route_sheets(
        _history_from_sheet(data["route_distances"]), rates, periods
    )
