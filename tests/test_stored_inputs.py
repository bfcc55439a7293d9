"""Tests for reports built from stored workbooks, route revisions and database snapshots."""

from datetime import date
from pathlib import Path

import pytest

from routeledger import plans
from routeledger.plans.lineage import (
    ALL_SOURCES,
    Lineage,
    BuildConfig,
    serialize_lineages,
    read_lineages,
)
from routeledger.plans.snapshot import DATABASE_TABLES, store_database_copies
from routeledger.plans.warehouse import Warehouse
from routeledger.sources.dataset import Dataset
from tests.example import EXAMPLE_TABLES
from tests.support import (
    PERIODS,
    list_data_files,
    make_inbox_file,
    collect_sorted_rows,
    trip,
    trip_workbook,
    make_workbook,
    write_tables,
)

WINTER, SPRING, SUMMER = PERIODS
AUTUMN_PERIOD = "01.10.2025-31.12.2025"


def test_workbooks_persist_across_loads_and_are_replaced_when_changed(
    spark, tmp_path, store_dir
):
    first, second, changed = (
        trip_workbook([route]) for route in ("first", "second", "changed")
    )
    inboxes = [[first], [], [second], [(first[0], *changed[1:])]]
    data_dirs = [
        write_tables(tmp_path / str(i), inbox_files=f) for i, f in enumerate(inboxes)
    ]
    loaded = [
        collect_sorted_rows(plans.read_trip_workbooks(spark, d, store_dir), "route")
        for d in data_dirs
    ]
    assert [[route for (route,) in rows] for rows in loaded] == [
        ["first"],
        ["first"],
        ["first", "second"],
        ["changed", "second"],
    ]


def test_all_reports_are_built_for_workbook_month_only(spark, tmp_path, store_dir):
    completed_trip, lost_trip = (
        ["10", "01.04.2025", reason, "от НП", "06:00", 1] for reason in (None, "Сход")
    )
    inbox = [
        trip_workbook(completed_trip, completed_trip, completed_trip, lost_trip),
        make_inbox_file("trip_workbook", b"not a workbook"),
    ]
    data_dir = write_tables(
        tmp_path / "data", **EXAMPLE_TABLES | {"inbox_files": inbox}
    )
    with pytest.raises(ValueError, match="unknown tariff period"):
        plans.run_reports_from_workbooks(spark, data_dir, store_dir, period=None)
    assert not Path(store_dir).exists()

    rows = plans.run_reports_from_workbooks(
        spark, data_dir, store_dir, period=WINTER
    ).collect()

    assert {row.report_month for row in rows} == {"2025-04"}
    company_totals = {
        (row.report, row.measure): row[-3:] for row in rows if row.scope == "ALL"
    }
    assert company_totals["prepare_trips", "capacity"] == (4, 4, 400)
    assert company_totals["plan_fact_report", "fact_cost"] == (1, 1, 3 * 10 * 9 * 100)
    assert company_totals["completion_report", "d01"] == (2, 2, 150)
    assert company_totals["completion_report", "d02"] == (2, 0, 0)
    assert company_totals["site_completion_summary", "plan_trips"] == (2, 2, 8)
    assert company_totals["route_mileage_report", "fact_km"] == (1, 1, 30)
    assert company_totals["damage_report", "other_forecast_share"] == (
        30,
        2,
        pytest.approx(604 / 10090),
    )
    assert len(company_totals) == 3 + 10 + 32 + 3 + 4 + 20


def test_restatement_applies_revised_distances_capacities_and_new_tariff_period(
    spark, tmp_path, store_dir
):
    sheets = {
        "distance": [
            ["Маршрут", "Дата", "от НП", "от КП"],
            ["10", "01.04.2025", 20, 21],
        ],
        "capacity": [["20", 60]],
        "tariff": [["Маршрут", AUTUMN_PERIOD], ["10", 5]],
    }
    inbox = [
        make_inbox_file(f"{k}_workbook", make_workbook({"Sheet1": rows}))
        for k, rows in sheets.items()
    ]
    trips = [trip("10", "1.4.2025"), trip("20", "31.3.2025"), trip("10", "1.10.2025")]
    tariffs = [*EXAMPLE_TABLES["route_tariffs"], ("10", 1, 1, 1)]
    overrides = {"trips": trips, "inbox_files": inbox, "route_tariffs": tariffs}
    data_dir = write_tables(tmp_path / "data", **EXAMPLE_TABLES | overrides)

    periods = {"04_2025": SPRING, "10_2025": AUTUMN_PERIOD}
    report_df = plans.restate_with_route_revisions(
        spark, data_dir, store_dir, periods=periods
    )

    columns = ["service_date", "fact_km", "old_fact_km", "fact_cost", "old_fact_cost"]
    assert collect_sorted_rows(report_df.filter("scope = 'ALL'"), *columns) == [
        (date(2025, 3, 31), 5, 5, 5 * 3 * 60, 5 * 3 * 50),
        (date(2025, 4, 1), 20, 10, 20 * 2 * 100, 10 * 2 * 100),
        (date(2025, 10, 1), 11, None, 11 * 5 * 100, None),
    ]
    april_df = plans.plan_fact_report(
        spark, data_dir, store_dir, "04_2025", AUTUMN_PERIOD, ["routes"]
    )
    assert set(collect_sorted_rows(april_df, "fact_cost")) == {(20 * 5 * 100,)}
    for invalid_periods in ({}, {"04_2025": "p20990101_20990331"}):
        with pytest.raises(ValueError, match="tariff period"):
            plans.restate_with_route_revisions(
                spark, data_dir, store_dir, periods=invalid_periods
            )


def test_refresh_prices_each_month_from_sources_in_its_lineage(
    spark, tmp_path, store_dir
):
    inbox = [
        make_inbox_file("capacity_workbook", make_workbook({"Sheet1": [["20", 60]]}))
    ]
    trips = [trip("20", "31.3.2025"), trip("20", "1.4.2025")]
    initial_dir, updated_dir = (
        write_tables(
            tmp_path / str(n),
            **EXAMPLE_TABLES | {"trips": trips * n, "inbox_files": inbox},
        )
        for n in (1, 2)
    )
    plans.restate_with_route_revisions(
        spark, initial_dir, store_dir, periods={"04_2025": SPRING}
    )
    plans.restate_one_month(spark, initial_dir, store_dir, "03_2025", SPRING)

    report_df = plans.morning_refresh(spark, updated_dir, store_dir, SPRING)

    assert collect_sorted_rows(
        report_df.filter("scope = 'ALL'"), "service_date", "fact_cost"
    ) == [
        (date(2025, 3, 31), 2 * 5 * 3 * 50),
        (date(2025, 4, 1), 2 * 5 * 3 * 60),
    ]


def test_read_lineages_returns_latest_lineage_per_month(spark, store_dir):
    table = Warehouse(spark, store_dir).prepared_trips
    for stored_inputs in [{"routes", "database"}, set(), {"routes"}] * 4:
        config = BuildConfig(None, ALL_SOURCES, frozenset(stored_inputs))
        latest = {"2025-04": Lineage(config, {"trips": 2**90})}
        table.annotate(serialize_lineages(latest))
        assert read_lineages(table) == latest


def test_damage_refreshes_incrementally_from_database_snapshots(
    spark, tmp_path, store_dir
):
    empty_tables = dict.fromkeys(DATABASE_TABLES, [])
    data_dir = write_tables(tmp_path / "data", **EXAMPLE_TABLES | empty_tables)

    def snapshot_and_refresh(name, **overrides):
        database = Dataset(
            spark, write_tables(tmp_path / name, **EXAMPLE_TABLES | overrides)
        )
        store_database_copies(
            Warehouse(spark, store_dir), {t: database[t] for t in empty_tables}
        )
        return collect_sorted_rows(plans.refresh_damage(spark, data_dir, store_dir))

    with pytest.raises(FileNotFoundError):
        plans.refresh_damage(spark, data_dir, store_dir)
    assert snapshot_and_refresh("early", confirmed_acts=[], route_allocations=[])

    assert snapshot_and_refresh("whole") == [
        (scope, date(2025, 4, 1), "Ремзона", 2, 3020, 1, 1500, 2, 3020, 0)
        for scope in ("ALL", "Витебский")
    ]
    report_files = {
        name for name in list_data_files(store_dir) if not name.startswith("database")
    }
    assert snapshot_and_refresh("same") == []
    assert {
        name for name in list_data_files(store_dir) if not name.startswith("database")
    } == report_files
