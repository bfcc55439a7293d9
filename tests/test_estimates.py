"""Tests for sketch accuracy and for detection of injected patterns by the two exploratory jobs."""

import math
from datetime import date

import pytest

from routeledger import analytics
from routeledger.specs import build_spec_sql
from tests.example import EXAMPLE_TABLES
from tests.support import connect_duckdb, collect_sorted_rows, trip, write_tables

SCOPES_SQL = "unnest(if(site IN ('Витебский', 'Горская', 'Зеленогорск'), ['ALL', site], ['ALL']))"


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_duty_estimates_are_within_two_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH run AS (
            SELECT *, {SCOPES_SQL} AS scope FROM ({build_spec_sql("allocated_trips")})
            WHERE route IS NOT NULL AND duty IS NOT NULL AND reason IS NULL
        )
        SELECT scope, kind, date_trunc(kind, service_date)::DATE, count(*),
               count(DISTINCT route), count(DISTINCT (route, duty))
        FROM (SELECT *, unnest(['week', 'month']) AS kind FROM run)
        GROUP BY ALL
        """)
    estimates = collect_sorted_rows(analytics.approx_active_duties(spark, data_dir))
    for estimate, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.02)


def test_cost_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT scope, report_month, list(cost::TEXT::DOUBLE ORDER BY cost)
        FROM (SELECT *, {SCOPES_SQL} AS scope FROM ({build_spec_sql("priced_trips")}))
        WHERE cost IS NOT NULL AND reason IS NOT NULL AND planned_start IS NOT NULL
        GROUP BY ALL
        """)
    estimates = collect_sorted_rows(analytics.lost_trip_cost_quantiles(spark, data_dir))
    for row, (scope, month, costs) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        size = len(costs)
        assert (*row[:4], row[-1]) == (scope, month, size, costs[0], costs[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:7]):
            min_rank = math.floor((quantile - 0.001) * size)
            max_rank = math.ceil((quantile + 0.001) * size)
            assert costs[max(min_rank, 1) - 1] <= estimate <= costs[max_rank - 1]


def test_injected_spike_is_attributed_to_both_contributing_segments(spark, tmp_path):
    trips = []
    for day in (f"{day_of_month}.4.2025" for day_of_month in range(7, 28)):
        for route in ("10", "20"):
            trips += [
                trip(route, day),
                trip(route, day, "Сход"),
                trip(route, day, "Затор"),
            ]
    trips += [
        trip("10", "15.4.2025", "Затор, у моста", start=f"{hour}:00")
        for hour in range(20)
    ]
    trips += [trip("20", "15.4.2025", "СХОД", start=f"{hour}:00") for hour in range(10)]
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES | {"trips": trips})

    spikes_df = analytics.explain_loss_spikes(spark, data_dir)

    assert collect_sorted_rows(
        spikes_df, "segment_rank", "service_date", "route", "cause", "start_hour"
    ) == [
        (1, date(2025, 4, 15), "10", "затор", None),
        (2, date(2025, 4, 15), "20", "сход", None),
    ]
    assert sum(
        share for (share,) in collect_sorted_rows(spikes_df, "share_of_rise")
    ) == pytest.approx(1)


def test_detects_overlapping_cause_and_hour_segments_without_double_counting(
    spark, tmp_path
):
    routes, spike_day = ("10", "20"), "15.4.2025"
    trips = []
    for day in (f"{day_of_month}.4.2025" for day_of_month in range(7, 28)):
        trips += [
            trip(route, day, reason) for route in routes for reason in (None, "Сход")
        ]
    trips += [
        trip(route, spike_day, "Снег", start=f"{h}:00")
        for route in routes
        for h in range(24)
    ]
    trips += [
        trip(route, spike_day, c * 3, start="17:00")
        for route in routes
        for c in "абвгдежзик"
    ]
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES | {"trips": trips})

    spikes_df = analytics.explain_loss_spikes(spark, data_dir)

    assert collect_sorted_rows(
        spikes_df, "segment_rank", "cause", "start_hour", "share_of_rise"
    ) == [
        (1, "снег", None, pytest.approx(24 / 34)),
        (2, None, "17", pytest.approx(10 / 34)),
    ]


def test_spike_damage_matches_reported_penalty(spark, awkward_dir):
    report = (
        connect_duckdb(awkward_dir)
        .sql(build_spec_sql("plan_fact_report"))
        .filter("scope = 'ALL'")
    )
    penalties = set(report.select("service_date, max_damage").fetchall())
    spikes_df = analytics.explain_loss_spikes(spark, awkward_dir)
    spikes = collect_sorted_rows(spikes_df, "service_date", "day_damage")
    assert spikes and set(spikes) <= penalties


def test_note_themes_ignore_boilerplate(spark, tmp_path):
    # The notes are synthetic. Only the last group has a department that matches a rule.
    entries = [
        ("Грязь", f"Салон грязный, фото приложены; заявка {n}", "Мойка")
        for n in range(5)
    ]
    entries += [("Спор", "фото приложены; " * 300 + "ждали охрану", None)] * 4
    entries += [("Прочее", "один раз", None), ("Прочее", None, None)]
    entries += [("Грязь", "салон грязный", "ОЭ")] * 2
    incidents = [
        (incident_id, "2025-04-01", "10", None, "1", *entry, 100, None)
        for incident_id, entry in enumerate(entries)
    ]
    prices = [(0, 1), *((incident_id, 1) for incident_id in range(len(entries)))]
    data_dir = write_tables(
        tmp_path, forecast_incidents=incidents, forecast_prices=prices
    )

    themes_df = analytics.incident_note_themes(spark, data_dir)

    assert collect_sorted_rows(
        themes_df, "theme", "entries", "damage", "usual_event", "suggested_category"
    ) == [
        ("(other)", 1, 100, "Прочее", None),
        ("ждали охрану", 4, 400, "Спор", None),
        ("салон грязный", 5, 600, "Грязь", "ОЭ"),
    ]
