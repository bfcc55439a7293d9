"""Tests for the four reports against an example dataset with hand-calculated results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from routeledger import steps
from routeledger.operators.damage import MATRIX_CELLS
from routeledger.operators.plan_fact import MEASURES, plan_fact_by_scope
from routeledger.plans.inputs import allocated_trip_counts
from routeledger.plans.report_run import STAGES, ReportRun
from routeledger.sources.dataset import Dataset
from tests.example import EXAMPLE_TABLES
from tests.support import collect_sorted_rows, trip, write_tables

FIRST, SECOND = date(2025, 4, 1), date(2025, 4, 2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    report_run = ReportRun.of(
        spark, data_dir, store_dir, "04_2025", "01.04.2025-30.06.2025"
    )
    return report_run.run(*STAGES).warehouse


def read_published_report(warehouse, report_name, scope_folder="all"):
    partition_dir = Path(warehouse.root, "reports", report_name, "report_month=2025-04")
    (csv_path,) = partition_dir.glob(f"scope_folder={scope_folder}/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file, delimiter=";"))


def test_prepared_trips(stored):
    columns = ["route", "service_date", "planned_start", "reason"]
    columns += ["distance_km", "capacity", "tariff", "fleet_column", "site"]
    assert collect_sorted_rows(stored.prepared_trips.read(), *columns) == [
        ("10", FIRST, "06:00", None, 10, 100, 2, "1", "Витебский"),
        ("10", FIRST, "07:00", "Сход", 10, 100, 2, "1", "Витебский"),
        ("10", FIRST, "08:00", None, 12, 100, 2, "3", "Горская"),
        ("10", FIRST, "09:00", None, 12, 100, 2, "1", "Витебский"),
        ("10", SECOND, "06:00", None, 11, 100, 2, "1", "Витебский"),
        ("10", SECOND, None, None, 11, 100, 2, "1", "Витебский"),
        ("20", FIRST, "06:00", "Сход", 5, 50, 3, "1", "Витебский"),
        ("2а", FIRST, "06:00", None, 4, 50, None, None, None),
        ("30", FIRST, "06:00", None, None, 50, 1, None, None),
    ]


def test_company_plan_fact(stored):
    company_df = stored.daily_figures.read().filter("scope = 'ALL'")
    assert collect_sorted_rows(company_df, "service_date", *MEASURES) == [
        (FIRST, 5, 3, 1, 49, 34, 10, 9550, 6800, 2000, 3020),
        (SECOND, 1, 2, -1, 11, 22, -11, 2200, 4400, -2200, -3222),
    ]


def test_count_lost_groups_includes_groups_with_no_completed_trips(spark, data_dir):
    daily_df = steps.company_plan_fact(spark, data_dir, count_lost_groups=True)
    losses = collect_sorted_rows(
        daily_df, "service_date", "delta_trips", "delta_km", "delta_cost", "max_damage"
    )
    assert losses[0] == (FIRST, 2, 15, 2750, 4777.5)


def test_group_split_across_sites_reports_loss_only_at_company_scope(spark, tmp_path):
    trips = [trip(duty="1"), trip(duty="2", reason="Сход")]
    dataset = Dataset(
        spark, write_tables(tmp_path, **EXAMPLE_TABLES | {"trips": trips})
    )
    daily_df = plan_fact_by_scope(allocated_trip_counts(dataset))
    assert collect_sorted_rows(daily_df, "scope", "delta_trips") == [
        ("ALL", 1),
        ("Витебский", 0),
        ("Горская", 0),
    ]


def test_route_mileage(stored):
    assert collect_sorted_rows(stored.route_mileage.read().drop("report_month")) == [
        ("10", 6, 5, 66, 56),
        ("20", 1, 0, 5, 0),
        ("2а", 1, 1, 4, 4),
    ]


def test_completion_csv_shows_days_with_trips_and_sorts_subtotals_last(stored):
    assert read_published_report(stored, "completion_report") == [
        [
            "№",
            "Месяц",
            "Охват",
            "Колонна",
            "Маршрут",
            "01.04",
            "02.04",
            "Итог за месяц",
        ],
        ["1", "Апрель", "ALL", "1", "10", "66.67", "200.0", "100.0"],
        ["2", "Апрель", "ALL", "1", "20", "0.0", "", "0.0"],
        ["3", "Апрель", "ALL", "1", "Итог по колонне", "50.0", "200.0", "80.0"],
        ["4", "Апрель", "ALL", "3", "10", "100.0", "", "100.0"],
        ["5", "Апрель", "ALL", "3", "Итог по колонне", "100.0", "", "100.0"],
    ]


def test_site_summary_csv(stored):
    assert [
        row[3:] for row in read_published_report(stored, "site_completion_summary")[1:]
    ] == [
        ["Витебский", "1", "5", "4", "80.0"],
        ["Витебский", "", "5", "4", "80.0"],
        ["Горская", "3", "1", "1", "100.0"],
        ["Горская", "", "1", "1", "100.0"],
    ]


def test_company_damage(stored):
    rows = stored.damage_matrix.read().filter("scope = 'ALL'").collect()
    nonzero_cells_by_day = {
        row["date_event"].day: {
            cell: row[cell] for cell in MATRIX_CELLS if row[cell] != 0
        }
        for row in rows
        if any(row[cell] is not None for cell in MATRIX_CELLS)
    }
    assert len(rows) == 30
    assert nonzero_cells_by_day == {
        1: {
            "no_driver_forecast_count": 1,
            "repair_forecast_count": 2,
            "repair_forecast_damage": 3020,
            "repair_forecast_share": 1,
            "repair_confirmed_damage": 1500,
            "operations_forecast_count": 1,
            "operations_forecast_damage": 755,
            "operations_forecast_share": 0.25,
            "other_forecast_count": 1,
            "other_forecast_damage": 604,
            "other_forecast_share": 0.2,
        },
        3: {"oedo_forecast_count": 1, "oedo_forecast_damage": 100},
    }


def test_site_damage_csv_is_sorted_by_date(stored):
    rows = read_published_report(stored, "damage_report", "gorskaa")[1:]
    assert [row[2:4] for row in rows] == [
        ["Горская", f"{day:02d}.04"] for day in range(1, 31)
    ]
