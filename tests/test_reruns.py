"""Tests for report job reruns: single-month restatement, failure recovery and invalid arguments."""

from datetime import date
from pathlib import Path

import pytest

from routeledger import cli, plans
from routeledger.operators.plan_fact import MEASURES
from routeledger.periods import TariffPeriod
from routeledger.plans.warehouse import Warehouse
from routeledger.schemas import cast_decimals_to_double
from routeledger.specs import build_spec_sql
from tests.example import EXAMPLE_TABLES
from tests.support import (
    PERIODS,
    append_rows,
    assert_matches_spec,
    list_data_files,
    connect_duckdb,
    make_export_file,
    collect_sorted_rows,
    stopping_at,
    trip,
    use_merged_trips,
    write_tables,
)

WINTER, SPRING, SUMMER = PERIODS


@pytest.fixture
def data_dir(tmp_path):
    """Write the example tables plus a May trip that has only winter and spring tariffs."""
    exports = [
        make_export_file(
            "2025-04-02", "2025-04-04 06:00", "02.04.2025;20;1;;от НП;;06:00;"
        ),
        make_export_file(
            "2025-07-01", "2025-07-02 06:00", "01.07.2025;10;1;;от НП;;06:00;"
        ),
    ]
    trips = [*EXAMPLE_TABLES["trips"], trip("20", "5.5.2025")]
    return write_tables(
        tmp_path / "data", **EXAMPLE_TABLES | {"trips": trips, "inbox_files": exports}
    )


@pytest.mark.parametrize(
    "arguments", [{"months": "13_2025"}, {"period": "p20990101_20990331"}]
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, data_dir, store_dir, arguments
):
    with pytest.raises(ValueError):
        plans.run_monthly_reports(spark, data_dir, store_dir, **arguments)
    assert not Path(store_dir).exists()


def test_interrupted_run_skips_later_stages_and_completes_on_restart(
    spark, data_dir, store_dir
):
    with stopping_at(f"{store_dir}/daily_figures", after_writing=True):
        plans.run_monthly_reports(spark, data_dir, store_dir)
    written_tables = {path.name for path in Path(store_dir).iterdir()}
    assert written_tables == {"input_files", "prepared_trips", "daily_figures"}

    manifest = collect_sorted_rows(
        plans.run_monthly_reports(spark, data_dir, store_dir)
    )
    assert manifest == sorted(
        connect_duckdb(data_dir).sql(build_spec_sql("run_monthly_reports")).fetchall()
    )


def test_restatement_removes_stale_rows(spark, data_dir, store_dir):
    before = collect_sorted_rows(plans.plan_fact_report(spark, data_dir, store_dir))
    april_files = {name for name in list_data_files(store_dir) if "2025-04" in name}

    after = plans.restate_one_month(
        spark, data_dir, store_dir, month="05_2025", period=SUMMER
    )

    assert any(row[1].month == 5 for row in before)
    assert collect_sorted_rows(after.drop("tariff_period")) == [
        row for row in before if row[1].month == 4
    ]
    assert {
        name for name in list_data_files(store_dir) if "2025-04" in name
    } == april_files


def test_morning_refresh_reports_changes_once_and_skips_unaffected_months(
    spark, data_dir, store_dir
):
    changes = plans.morning_refresh(spark, data_dir, store_dir)
    columns = ["service_date", "scope", "change_kind", "old_fact_trips", "fact_cost"]
    assert collect_sorted_rows(changes, *columns) == [
        (date(2025, 4, 1), "ALL", "unchanged", 3, 6800),
        (date(2025, 4, 1), "Витебский", "unchanged", 2, 4400),
        (date(2025, 4, 1), "Горская", "unchanged", 1, 2400),
        (date(2025, 4, 2), "ALL", "restated", 2, 750),
        (date(2025, 4, 2), "Витебский", "removed", 2, None),
        (date(2025, 5, 5), "ALL", "unchanged", 1, 750),
        (date(2025, 7, 1), "ALL", "added", None, 2200),
    ]
    plans.restate_one_month(spark, data_dir, store_dir, month="07_2025", period=SUMMER)
    files = set(Path(store_dir).rglob("*"))

    rerun_changes = plans.morning_refresh(spark, data_dir, store_dir)
    assert collect_sorted_rows(rerun_changes, "change_kind") == [("unchanged",)] * 6
    assert set(Path(store_dir).rglob("*")) == files

    spring_files = {
        name for name in list_data_files(store_dir) if "2025-07" not in name
    }
    next_day_export = make_export_file(
        "2025-07-02", "2025-07-03 06:00", "02.07.2025;10;1;;от НП;;06:00;"
    )
    append_rows(data_dir, "inbox_files", [next_day_export])
    with stopping_at(f"{store_dir}/prepared_trips"):
        plans.morning_refresh(spark, data_dir, store_dir)
    july_changes = plans.morning_refresh(spark, data_dir, store_dir).filter(
        "month(service_date) = 7"
    )
    assert collect_sorted_rows(july_changes, "change_kind", "fact_cost") == [
        ("added", 4400),
        ("unchanged", 4400),
    ]
    assert {
        name for name in list_data_files(store_dir) if "2025-07" not in name
    } == spring_files


def test_reports_preserve_previously_merged_exports(spark, data_dir, store_dir):
    plans.merge_exports_into_trips(spark, data_dir, store_dir)
    prepared = plans.prepare_trips(spark, data_dir, store_dir, months="04_2025")
    assert collect_sorted_rows(
        prepared.filter("service_date = '2025-04-02'"), "route"
    ) == [("20",)]

    append_rows(data_dir, "trips", [trip("late", "2.4.2025"), trip("late", "9.4.2025")])
    for job in (plans.prepare_trips, plans.merge_exports_into_trips):
        late_trips = job(spark, data_dir, store_dir).filter("route = 'late'")
        assert collect_sorted_rows(late_trips, "service_date") == [(date(2025, 4, 9),)]


def test_reports_reuse_stored_months_and_compute_only_missing_months(
    spark, data_dir, store_dir
):
    def list_may_files():
        tables = ("prepared_trips", "daily_figures")
        return [list_data_files(f"{store_dir}/{table}", "2025-05") for table in tables]

    plans.plan_fact_report(spark, data_dir, store_dir, months="05_2025", period=WINTER)
    files_before = list_may_files()
    plans.damage_report(spark, data_dir, store_dir, months="05_2025")
    reports = ("route_mileage_report", "damage_report", "completion_report")
    for name in (*reports, "site_completion_summary"):
        assert_matches_spec(
            getattr(plans, name)(spark, data_dir, store_dir),
            name,
            connect_duckdb(data_dir),
        )
    assert list_may_files() == files_before and all(files_before)


def test_new_backfill_preserves_merged_exports_and_picks_up_changed_inputs(
    spark, data_dir, store_dir, tmp_path
):
    plans.backfill_plan_fact(spark, data_dir, store_dir)
    trips = [*EXAMPLE_TABLES["trips"], trip("20", "6.6.2025")]
    empty_inbox_dir = write_tables(
        tmp_path / "later", **EXAMPLE_TABLES | {"trips": trips}
    )
    daily_metrics = plans.backfill_plan_fact(spark, empty_inbox_dir, store_dir).filter(
        "scope = 'ALL'"
    )
    assert collect_sorted_rows(daily_metrics, "service_date", "fact_cost") == [
        (date(2025, 4, 1), 6800),
        (date(2025, 4, 2), 750),
        (date(2025, 6, 6), 750),
        (date(2025, 7, 1), 4400),
    ]


def test_backfill_preserves_completed_months_after_interruption(
    spark, data_dir, store_dir
):
    with stopping_at(f"{store_dir}/daily_figures", skip=1):
        plans.backfill_plan_fact(spark, data_dir, store_dir, months_per_step=2)
    completed_files = list_data_files(f"{store_dir}/daily_figures")

    daily_metrics = plans.backfill_plan_fact(spark, data_dir, store_dir).filter(
        "scope = 'ALL'"
    )

    assert completed_files and completed_files < list_data_files(
        f"{store_dir}/daily_figures"
    )
    assert collect_sorted_rows(
        daily_metrics, "service_date", "tariff_period", "fact_cost"
    ) == [
        (date(2025, 4, 1), SPRING, 6800),
        (date(2025, 4, 2), SPRING, 750),
        (date(2025, 5, 5), SPRING, 750),
        (date(2025, 7, 1), SUMMER, 4400),
    ]


def test_incremental_refresh_matches_full_recompute(spark, awkward_dir, store_dir):
    plans.morning_refresh(spark, awkward_dir, store_dir)
    stored_metrics = Warehouse(spark, store_dir).daily_figures.read()
    connection = connect_duckdb(awkward_dir)
    use_merged_trips(connection)
    report = cast_decimals_to_double(
        stored_metrics.select("scope", "service_date", *MEASURES)
    )
    assert_matches_spec(report, "plan_fact_report", connection)


def test_backfill_matches_report_computed_per_tariff_period(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    connection.register(
        "in_workbooks", plans.read_trip_workbooks(spark, awkward_dir).toArrow()
    )
    use_merged_trips(connection, "FROM in_workbooks")
    connection.execute("CREATE TABLE all_tariffs AS FROM route_tariffs")
    expected = []
    for period in map(TariffPeriod.named_by, PERIODS):
        connection.execute(
            "CREATE OR REPLACE VIEW route_tariffs AS"
            f" SELECT * REPLACE ({period.name} AS {SPRING}) FROM all_tariffs"
        )
        expected += [
            (scope, day, period.name, *measures)
            for scope, day, *measures in connection.sql(
                build_spec_sql("plan_fact_report")
            ).fetchall()
            if period.first_day <= day <= period.last_day
        ]

    daily_metrics = plans.backfill_plan_fact(spark, awkward_dir)
    assert collect_sorted_rows(
        daily_metrics, "scope", "service_date", "tariff_period", *MEASURES
    ) == sorted(expected)


def test_cli_runs_stage_on_stored_trips_and_reports_failure(
    spark, data_dir, store_dir, tmp_path
):
    dir_args = ["--data-dir", data_dir, "--store-dir", store_dir]
    command = ["run_stages", *dir_args, "--period", SPRING, "--stages"]
    output_path = str(tmp_path / "manifest")

    with pytest.raises(SystemExit):
        cli.main(["plan_fact_report", *dir_args])
    assert cli.main([*command, "mileage"]) == 1
    assert cli.main([*command, "prepare"]) == 0
    assert (
        cli.main([*command, "mileage", "--months", "05_2025", "--output", output_path])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("route_mileage_report", "2025-05", 1, 5)
    ]
