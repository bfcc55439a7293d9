"""Tests for operators on caller-supplied DataFrames and for their invariants."""

from decimal import Decimal

import pytest

from routeledger.operators.allocations import attach_allocation
from routeledger.operators.filters import with_service_day
from routeledger.operators.incidents import classify_responsibility
from routeledger.operators.lookups import attach_capacity, attach_distance
from routeledger.operators.plan_fact import daily_plan_fact
from routeledger.operators.prepare import prepare_trips
from routeledger.plans.inputs import TRIP_TABLES
from routeledger.rules import ResponsibilityRule
from routeledger.sources.dataset import Dataset
from tests.example import EXAMPLE_TABLES
from tests.support import collect_sorted_rows, trip, write_tables


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_accepts_numeric_routes_typed_dates_and_spreadsheet_period_headers(
    spark, tmp_path
):
    dataset = Dataset(spark, write_tables(tmp_path, **EXAMPLE_TABLES))
    distances, capacity, _ = dataset.route_sheets
    trips = spark.sql(
        "SELECT 10 AS route, DATE '2025-04-01' AS service_date, string(NULL) AS reason,"
        " 'от КП' AS direction, '6:00' AS planned_start, 2 AS duty, 'ignored' AS vehicle_no"
    )
    tariffs = spark.sql("SELECT 10 AS route, 2.5 AS `01.04.2025-30.06.2025`")

    prepared = prepare_trips(
        trips, distances, capacity, tariffs, dataset["route_allocations"]
    )

    assert collect_sorted_rows(
        prepared, "route", "duty", "distance_km", "tariff", "site"
    ) == [("10", "2", 12, Decimal("2.5"), "Горская")]


def test_null_distance_does_not_fall_back_to_older_version(spark, tmp_path):
    versions = [(0, "10", "2025-01-01", 5, 6), (1, "10", "2025-03-01", None, 7)]
    trips = [trip(), trip(direction="от КП")]
    dataset = Dataset(
        spark, write_tables(tmp_path, trips=trips, route_distances=versions)
    )
    enriched = attach_distance(
        with_service_day(dataset["trips"]), dataset["route_distances"]
    )
    assert collect_sorted_rows(enriched, "direction", "distance_km") == [
        ("от КП", 7),
        ("от НП", None),
    ]


def test_lookup_joins_do_not_drop_or_duplicate_trips(data):
    trips = with_service_day(data["trips"])
    enriched = (
        trips.transform(attach_distance, data["route_distances"])
        .transform(attach_capacity, data["route_capacity"])
        .transform(attach_allocation, data["route_allocations"])
    )
    assert collect_sorted_rows(enriched, *trips.columns) == collect_sorted_rows(trips)


def test_full_losses_equal_plan_minus_fact_regardless_of_partitioning(data):
    def collect_daily_rows(num_partitions):
        prepared = prepare_trips(
            *(data[name].repartition(num_partitions) for name in TRIP_TABLES)
        )
        return (
            daily_plan_fact(prepared, count_lost_groups=True)
            .sort("service_date")
            .collect()
        )

    single_partition_rows = collect_daily_rows(1)
    assert single_partition_rows and single_partition_rows == collect_daily_rows(7)
    for row in single_partition_rows:
        for measure in ("trips", "km", "cost"):
            assert (
                row[f"delta_{measure}"]
                == row[f"plan_{measure}"] - row[f"fact_{measure}"]
            )


def test_accepts_custom_responsibility_rules(spark):
    rows = [("Мойка", None), ("Мойка", "нет воды"), ("Мойка 2", None)]
    entries = spark.createDataFrame(rows, "department string, reason_event string")
    custom_rules = [
        ResponsibilityRule("Уборка", "Мойка", "воды"),
        ResponsibilityRule("Сети", "Мойка"),
    ]
    assert collect_sorted_rows(classify_responsibility(entries, custom_rules)) == [
        ("Мойка", "нет воды", "Сети"),
        ("Мойка", None, "Уборка"),
        ("Мойка 2", None, "Неизвестно"),
    ]
