"""Incremental refreshes: every month stays complete, and only new data is processed."""

import logging
import os
import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from routeledger import plans
from routeledger.plans.report_run import REPORT_NAMES, stage_tables
from routeledger.plans.warehouse import Warehouse
from tests.example import EXAMPLE_TABLES
from tests.support import (
    PERIODS,
    append_rows,
    list_data_files,
    make_export_file,
    collect_sorted_rows,
    stopping_at,
    trip,
    trip_workbook,
    write_tables,
)

WINTER, SPRING, SUMMER = PERIODS
MARCH, APRIL, MAY, JULY = (f"2025-0{number}" for number in (3, 4, 5, 7))
ALL_REPORTS = sorted(REPORT_NAMES.values())

# Each route 20 trip is 5 km with a capacity of 50, at a tariff of 9 in winter and 3 in spring.
WINTER_TRIP, SPRING_TRIP = 5 * 50 * 9, 5 * 50 * 3
TABLES = EXAMPLE_TABLES | {
    "trips": [trip("20", "1.4.2025"), trip("20", "5.5.2025")],
    "inbox_files": [
        trip_workbook(*[["20", "29.03.2025", None, "от НП", "06:00", 1]] * 3),
        make_export_file(
            "2025-07-01", "2025-07-02 06:00", "01.07.2025;10;1;;от НП;;06:00;"
        ),
    ],
}

# Jobs that write daily figures, mapped to the expected March trip count and revenue.
WRITERS = {
    "plan_fact_report": (1, SPRING_TRIP),
    "damage_report": (1, SPRING_TRIP),
    "run_monthly_reports": (1, SPRING_TRIP),
    "publish_report_files": (1, SPRING_TRIP),
    "restate_one_month": (1, SPRING_TRIP),
    "restate_with_route_revisions": (1, SPRING_TRIP),
    "morning_refresh": (1, SPRING_TRIP),
    "refresh_stale_reports": (4, 4 * SPRING_TRIP),
    "run_reports_from_workbooks": (4, 4 * WINTER_TRIP),
    "backfill_plan_fact": (4, 4 * WINTER_TRIP),
}


def get_monthly_totals(report_df, measure):
    company_df = report_df.filter("scope = 'ALL'").selectExpr(
        "left(service_date, 7) AS month", measure
    )
    return dict(collect_sorted_rows(company_df.groupBy("month").sum(measure)))


def list_paths_recursively(directory):
    return set(Path(directory).rglob("*"))


@contextmanager
def unreadable(*files):
    """Temporarily zero out Parquet files so that scans fail, preserving footers and mtimes."""
    originals = [(file, file.read_bytes(), file.stat().st_mtime_ns) for file in files]
    assert originals

    def rewrite_files(transform):
        for file, content, mtime_ns in originals:
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    def zero_out_data(content):
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        return bytes(len(content) - footer_size) + content[-footer_size:]

    rewrite_files(zero_out_data)
    yield
    rewrite_files(lambda content: content)


@pytest.fixture(scope="module")
def refreshed_after(start_cases, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("writers")

    def run_job_and_refresh(job):
        data_dir = write_tables(root / job, **TABLES)
        store_dir = f"{root}/{job}-store"
        getattr(plans, job)(spark, data_dir, store_dir)
        append_rows(
            data_dir, "trips", [trip("20", "30.3.2025"), trip("20", "20.5.2025")]
        )
        return plans.morning_refresh(spark, data_dir, store_dir)

    return start_cases(
        "test_a_refresh_keeps_every_month_and_trip_after_any_job", run_job_and_refresh
    )


@pytest.mark.parametrize("job", WRITERS)
def test_a_refresh_keeps_every_month_and_trip_after_any_job(refreshed_after, job):
    report_df, (march_trips, march_cost) = (
        refreshed_after[(job,)].result(),
        WRITERS[job],
    )
    assert get_monthly_totals(report_df, "plan_trips") == {
        MARCH: march_trips,
        APRIL: 1,
        MAY: 2,
        JULY: 1,
    }
    assert get_monthly_totals(report_df, "fact_cost")[MARCH] == march_cost
    changed_df = report_df.filter("change_kind != 'unchanged'")
    assert set(collect_sorted_rows(changed_df, "service_date")) <= {(date(2025, 7, 1),)}


def test_refresh_reads_only_new_data(spark, tmp_path, store_dir):
    data_dir = write_tables(tmp_path / "the day's 100% ввод", **TABLES)
    plans.run_reports_from_workbooks(spark, data_dir, store_dir)
    plans.morning_refresh(spark, data_dir, store_dir)
    trip_tables = [
        "trips",
        "exported_trips",
        "export_lines",
        "workbook_trips",
        "prepared_trips",
    ]
    trip_files = [
        file for name in trip_tables for file in Path(store_dir, name).rglob("part-*")
    ]
    paths_before = list_paths_recursively(store_dir)

    with unreadable(*trip_files, *Path(data_dir, "trips.parquet").iterdir()):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            spark.read.parquet(f"{data_dir}/trips.parquet").collect()
        noop_df = plans.morning_refresh(spark, data_dir, store_dir)
        plans.merge_exports_into_trips(spark, data_dir, store_dir)
        assert collect_sorted_rows(noop_df.select("change_kind").distinct()) == [
            ("unchanged",)
        ]
        assert list_paths_recursively(store_dir) == paths_before

        append_rows(data_dir, "trips", [trip("20", "6.6.2025")])
        refreshed_df = plans.morning_refresh(
            spark, data_dir, store_dir, against_stored=True
        )
    changed_df = refreshed_df.filter("change_kind != 'unchanged'")
    assert collect_sorted_rows(changed_df, "service_date", "change_kind") == [
        (date(2025, 6, 6), "added")
    ]
    assert plans.merge_exports_into_trips(spark, data_dir, store_dir).count() == 4


@pytest.fixture(scope="module")
def fresh_store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("fresh")
    data_dir = write_tables(root / "data", **TABLES)
    store_dir = str(root / "store")
    plans.refresh_stale_reports(
        spark, data_dir, store_dir, SPRING, {MARCH: WINTER, APRIL: SPRING}
    )
    return store_dir


@pytest.mark.parametrize(
    "table, more_rows, months, reports",
    [
        ("trips", [trip("557", "6.5.2025"), trip("20", "31.4.2025")], [], []),
        ("trips", [trip("20", "5.5.2025"), trip("10", "1.7.2025")], [MAY], ALL_REPORTS),
        ("route_distances", [(9, "20", "2025-05-31", 1, 1)], [MAY, JULY], ALL_REPORTS),
        (
            "route_allocations",
            [(9, "20", "2025-03-29", None, "1", "x")],
            [MARCH],
            ALL_REPORTS,
        ),
        ("act_prices", [(21, 5), (999, 5)], [APRIL], ["damage_report"]),
    ],
    ids=["uncounted", "trip", "distance", "allocation", "price"],
)
def test_input_change_marks_only_affected_months_stale(
    spark, tmp_path, fresh_store, table, more_rows, months, reports
):
    data_dir = write_tables(
        tmp_path, **TABLES | {table: [*more_rows, *reversed(TABLES[table])]}
    )
    published_files = list_data_files(f"{fresh_store}/reports")
    stale_df = plans.stale_reports(spark, data_dir, fresh_store)
    assert collect_sorted_rows(stale_df.drop("tariff_period")) == [
        (report, month, "stale", [table]) for report in reports for month in months
    ]
    assert list_data_files(f"{fresh_store}/reports") == published_files


def test_staleness_check_skips_unchanged_inputs_and_detects_late_price(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(tmp_path / "data", **TABLES | {"inbox_files": []})
    plans.refresh_stale_reports(spark, data_dir, store_dir, SPRING)
    input_files = [
        file
        for file in Path(data_dir).rglob("part-*")
        if "inbox" not in file.parent.name
    ]
    with unreadable(*input_files):
        assert plans.stale_reports(spark, data_dir, store_dir).isEmpty()

    append_rows(data_dir, "act_prices", [(21, 5)])
    stale_df = plans.stale_reports(spark, data_dir, store_dir).drop("tariff_period")
    assert collect_sorted_rows(stale_df) == [
        ("damage_report", APRIL, "stale", ["act_prices"])
    ]


def test_tariff_change_affects_only_months_in_its_period(spark, tmp_path, fresh_store):
    tariffs = [
        (route, 8, *later_rates) for route, _, *later_rates in TABLES["route_tariffs"]
    ]
    data_dir = write_tables(tmp_path, **TABLES | {"route_tariffs": tariffs})
    stale_df = (
        plans.stale_reports(spark, data_dir, fresh_store).drop("report").distinct()
    )
    assert collect_sorted_rows(stale_df) == [
        (MARCH, "stale", WINTER, ["route_tariffs"])
    ]


def test_conflicting_period_is_rejected_before_any_write(spark, tmp_path, fresh_store):
    data_dir = write_tables(tmp_path, **TABLES)
    paths_before = list_paths_recursively(fresh_store)
    error_pattern = re.escape(
        f"{MARCH} is stored under tariff period {WINTER}, not {SPRING}"
    )
    with pytest.raises(ValueError, match=error_pattern):
        plans.refresh_stale_reports(
            spark, data_dir, fresh_store, named_periods={APRIL: SPRING}
        )
    with pytest.raises(ValueError, match=error_pattern):
        plans.damage_report(spark, data_dir, fresh_store, period=SPRING)
    assert list_paths_recursively(fresh_store) == paths_before


def test_interrupted_refresh_resumes_and_matches_full_rebuild(
    spark, tmp_path, store_dir
):
    periods = {MARCH: WINTER, APRIL: SPRING, JULY: SUMMER}
    initial_trips = [*TABLES["trips"], trip("20", "6.6.2025")]
    initial_tables = TABLES | {
        "trips": initial_trips,
        "inbox_files": TABLES["inbox_files"][:1],
    }
    updated_tables = TABLES | {"trips": [*TABLES["trips"], trip("20", "30.3.2025")]}
    initial_dir = write_tables(tmp_path / "early", **initial_tables)
    updated_dir = write_tables(tmp_path / "late", **updated_tables)
    plans.refresh_stale_reports(spark, initial_dir, store_dir, named_periods=periods)
    unaffected_files = [list_data_files(store_dir, month) for month in (APRIL, MAY)]

    with stopping_at(f"{store_dir}/route_mileage", after_writing=True):
        plans.refresh_stale_reports(spark, updated_dir, store_dir, SUMMER, months=MARCH)
    stale_df = plans.stale_reports(spark, updated_dir, store_dir, months=MARCH)
    assert collect_sorted_rows(stale_df, "report") == [("route_mileage_report",)]
    result = plans.refresh_stale_reports(
        spark, updated_dir, store_dir, SUMMER
    ).collect()

    mileage = (
        r
        for r in result
        if (r.report, r.measure) == ("route_mileage_report", "fact_km")
    )
    assert sorted(
        (row.report_month, *row[4:6], row.total, row.old_total) for row in mileage
    ) == [
        (MARCH, "current", WINTER, 20, 20),
        (APRIL, "current", SPRING, 5, 5),
        (MAY, "current", SPRING, 5, 5),
        ("2025-06", "removed", SPRING, None, 5),
        (JULY, "new", SUMMER, 11, None),
    ]
    assert [
        list_data_files(store_dir, month) for month in (APRIL, MAY)
    ] == unaffected_files
    full_rebuild = plans.refresh_stale_reports(
        spark, updated_dir, named_periods=periods
    ).collect()
    assert {row[:4] + row[5:9] for row in result if row.row_count} == {
        row[:4] + row[5:9] for row in full_rebuild
    }
    for table in stage_tables(Warehouse(spark, store_dir)).values():
        assert table.units() == [MARCH, APRIL, MAY, JULY]


def test_report_rebuilds_stale_month_with_warning_and_preserves_restatement(
    spark, tmp_path, store_dir, caplog
):
    initial_dir = write_tables(tmp_path / "1", **TABLES)
    plans.plan_fact_report(spark, initial_dir, store_dir, period=WINTER)
    updated_dir = write_tables(
        tmp_path / "2", **TABLES | {"trips": [trip("20", "5.5.2025")] * 2}
    )

    with caplog.at_level(logging.WARNING, "routeledger"):
        mileage_df = plans.route_mileage_report(spark, updated_dir, store_dir)
    assert collect_sorted_rows(mileage_df, "report_month", "plan_trips") == [
        (APRIL, 1),
        (MAY, 2),
    ]
    assert f"{MAY} is stale (trips changed) and is rebuilt first" in caplog.text
    assert (
        f"{APRIL} is orphaned (trips changed) and is reported as stored" in caplog.text
    )

    plans.damage_report(spark, updated_dir, store_dir, months=MAY)
    figures_df = Warehouse(spark, store_dir).daily_figures.read()
    assert get_monthly_totals(figures_df, "fact_cost") == {
        APRIL: WINTER_TRIP,
        MAY: 2 * WINTER_TRIP,
    }


def test_restatement_preserves_workbook_trips(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data", **TABLES | {"trips": [trip("20", "30.3.2025")]}
    )
    plans.backfill_plan_fact(spark, data_dir, store_dir)
    restated_df = plans.restate_one_month(spark, data_dir, store_dir, MARCH, SPRING)
    assert get_monthly_totals(restated_df, "fact_cost")[MARCH] == 4 * SPRING_TRIP
    rerun_df = plans.plan_fact_report(spark, data_dir, store_dir, period=WINTER)
    assert get_monthly_totals(rerun_df, "fact_cost")[MARCH] == 4 * WINTER_TRIP
