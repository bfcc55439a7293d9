"""Check job output against hand-calculated rows covering ties, nulls, duplicates and boundaries."""

from datetime import date
from itertools import product

import pytest

from routeledger import audits
from routeledger.catalog import JOBS
from tests.example import EXAMPLE_TABLES
from tests.support import (
    make_export_file,
    make_inbox_file,
    collect_sorted_rows,
    trip,
    write_tables,
)

APRIL_1, APRIL_2, APRIL_3, APRIL_4 = (date(2025, 4, day) for day in (1, 2, 3, 4))
LOST_TRIP_REASON = "Сход"
NO_DRIVER = "Отсутствие водителя"
CALLED_OFF = "Запланированный срыв"


def make_forecast(
    forecast_id,
    department=None,
    note=None,
    event=None,
    damage=0,
    column="1",
    route="10",
    status=None,
):
    return (
        forecast_id,
        "2025-04-01",
        route,
        status,
        column,
        event,
        note,
        department,
        damage,
        None,
    )


def act(act_id, column="1", status=None, recorded_at=None):
    return act_id, "2025-04-01", status, column, None, None, "ОЭ", 5, recorded_at


def allocation(src_order, duties, column_label, site="Витебский", day="2025-04-01"):
    return src_order, "10", day, duties, column_label, site


def make_hourly_trips(**reasons):
    """Build on-the-hour trips for one duty, e.g. `h6=None` for a completed 6:00 trip."""
    return [
        trip(reason=reason, start=f"{hour[1:]}:00") for hour, reason in reasons.items()
    ]


def make_april_trips(counts_by_day, route="10"):
    """Build planned April trips from a mapping of day of month to (completed, lost) counts."""
    return [
        trip(route, f"{day}.4.2025", reason)
        for day, (completed_count, lost_count) in counts_by_day.items()
        for reason in [None] * completed_count + [LOST_TRIP_REASON] * lost_count
    ]


def make_export_line(day):
    return f"{day}.4.2025;10;1;7;НП;;06:00;06:00"


INCIDENT_LOG_TABLES = {
    "forecast_incidents": [
        make_forecast(1, event="breakdown"),
        make_forecast(2, event="jam"),
        make_forecast(3, event="unlisted"),
        make_forecast(4, "Эксплуатация"),
        make_forecast(5, "Эксплуатация", CALLED_OFF, damage=7),
        make_forecast(6, "Эксплуатация", f"{CALLED_OFF}, {NO_DRIVER}", damage=None),
        make_forecast(7, "оэ", damage=-3, column="9"),
        make_forecast(8, route="531"),
        make_forecast(9),
    ],
    "forecast_prices": [(1, 100), (1, 100), (2, 100), (3, None), (99, 1)]
    + [(forecast_id, 50) for forecast_id in range(4, 9)]
    + [(4, 60)],
    "confirmed_acts": [act(1), act(2, status="Нарушение снято")],
    "act_prices": [(1, 100), (2, 100)],
}
TWO_MONTH_TABLES = {
    "trips": make_hourly_trips(h6=None, h7=LOST_TRIP_REASON)
    + [
        trip(day="1.5.2025", reason=reason)
        for reason in (None, None, None, LOST_TRIP_REASON)
    ]
}

# Job name -> (overrides for EXAMPLE_TABLES, columns to compare, expected rows).
CASES = {
    "extract_priced_incidents": (
        INCIDENT_LOG_TABLES,
        "kind id flight_price",
        [("act", 1, 100)]
        + [("forecast", *pair) for pair in zip([1, 1, 2, 3], [100, 100, 100, None])]
        + [("forecast", *pair) for pair in zip([4, 4, 5, 6, 7], [50, 60, 50, 50, 50])],
    ),
    "attribute_incidents": (
        INCIDENT_LOG_TABLES | {"confirmed_acts": []},
        "id site damage imputed category",
        [
            (1, "Витебский", 1101, True, "Ремзона"),
            (1, "Витебский", 1101, True, "Ремзона"),
            (2, "Витебский", 100, True, "Другое"),
            (3, "Витебский", None, True, "Неизвестно"),
            (4, "Витебский", 0, False, NO_DRIVER),
            (4, "Витебский", 0, False, NO_DRIVER),
            (5, "Витебский", 7, False, "ОЭ"),
            (6, "Витебский", None, False, "Неизвестно"),
            (7, None, -3, False, "Неизвестно"),
        ],
    ),
    "unclassified_incidents": (
        INCIDENT_LOG_TABLES,
        "id damage miss_kind",
        [
            (3, 0, "no_department"),
            (6, 0, "driver_absence"),
            (7, -3, "unknown_department"),
        ],
    ),
    "damage_by_category": (
        INCIDENT_LOG_TABLES
        | {
            "forecast_incidents": [
                make_forecast(1, event="breakdown"),
                make_forecast(2, column="9"),
            ]
        },
        "kind row_level incident_count total_damage",
        [
            ("act", "company", 1, 5),
            ("act", "site", 1, 5),
            ("forecast", "company", 1, 2202),
            ("forecast", "site", 1, 2202),
        ],
    ),
    "price_link_audit": (
        INCIDENT_LOG_TABLES,
        "id finding price_rows highest_price",
        [
            (1, "repeated", 2, 100),
            (3, "null_price", 1, None),
            (4, "conflicting", 2, 60),
            (9, "unpriced", 0, None),
            (99, "orphan_price", 1, 1),
        ],
    ),
    "match_acts_to_forecasts": (
        INCIDENT_LOG_TABLES
        | {
            "forecast_incidents": [make_forecast(2), make_forecast(1), make_forecast(3)]
        },
        "forecast_id act_id match_kind trip_price",
        [
            (1, 1, "matched", 100),
            (2, None, "forecast_only", 100),
            (3, None, "forecast_only", None),
        ],
    ),
    "estimate_missing_prices": (
        {
            "forecast_incidents": [
                *(make_forecast(forecast_id) for forecast_id in (1, 2, 4)),
                make_forecast(3, route="20", column="3"),
                make_forecast(5, route="30", column="3"),
                make_forecast(6, route=None, column=None),
            ],
            "forecast_prices": [(1, 5), (1, 10), (2, 21), (3, 90), (4, None)],
        },
        "id estimated_price basis basis_incidents",
        [(4, 15.5, "route", 2), (5, 90, "column", 1), (6, 21, "all", 3)],
    ),
    "match_trip_allocations": (
        {
            "trips": [
                trip(duty=" 7"),
                trip(duty="7.0"),
                trip("557", duty="8"),
                trip(day="н/д"),
            ],
            "route_allocations": [
                allocation(3, ["7"], "Колонна № 9"),
                allocation(2, [None, "07"], "Колонна № 4 ", None),
                allocation(1, ["1"], ""),
            ],
        },
        "duty match_kind allocation_src_order fleet_column site",
        [
            (" 7", "duty", 2, "4", None),
            ("7.0", "fallback", 1, None, "Витебский"),
            ("8", "none", None, None, None),
        ],
    ),
    "duty_assignment_history": (
        {
            "route_allocations": [
                allocation(1, ["1"], "№ 1"),
                allocation(2, ["01", "резерв"], "№ 1", day="2025-04-03"),
                allocation(3, ["1"], "№ 9", day="2025-04-03"),
                allocation(4, ["1"], None, day="2025-04-04"),
            ]
        },
        "first_date last_date listed_days fleet_column previous_column",
        [(APRIL_1, APRIL_3, 2, "1", None), (APRIL_4, APRIL_4, 1, None, "1")],
    ),
    "allocation_site_mismatches": (
        {
            "route_allocations": [
                allocation(1, None, "№ 1"),
                *(allocation(src_order, None, "№ 3") for src_order in (2, 3)),
                allocation(4, None, "№ 36", None),
            ]
        },
        "fleet_column allocated_site mapped_site allocation_rows route_count",
        [("3", "Витебский", "Горская", 2, 1), ("36", None, None, 1, 1)],
    ),
    "deduplicate_trips": (
        {
            "trips": [
                trip(duty="1", exported_at="2025-04-02 06:00"),
                *(trip(duty="1", reason=reason) for reason in ("Б", "А")),
                *(trip(duty="2", reason=reason) for reason in ("А", None)),
                *[trip(duty="3"), trip(duty=None)] * 2,
            ]
        },
        "duty reason versions amended",
        [("1", "А", 3, True), ("2", None, 2, True), ("3", None, 2, False)]
        + [(None, None, 1, False)] * 2,
    ),
    "late_trip_restatement": (
        {
            "trips": [
                trip(start=None, exported_at="2025-03-31 23:59"),
                *[trip(reason=LOST_TRIP_REASON, exported_at="2025-04-02 00:00")] * 2,
                trip(reason="Р/С", exported_at="2025-05-01 06:00"),
            ]
        },
        "lag_days arrived_rows plan_trips fact_trips known_share",
        [(-1, 1, 0, 1, 0.25), (1, 2, 2, 1, 0.75), (30, 1, 3, 2, 1)],
    ),
    "export_revision_diff": (
        {
            "inbox_files": [
                make_export_file("2025-04-01", f"2025-04-0{day} 06:00", *lines)
                for day, lines in {
                    2: ["1.4.2025;oldest;;;;;;"],
                    3: ["1.4.2025;10;;;;;;", "1.4.2025;20;;;;;;"],
                    4: [f"1.4.2025;10;;;;{LOST_TRIP_REASON};;", "1.4.2025;20;;;;;;"],
                }.items()
            ]
        },
        "route reason old_copies new_copies",
        [("10", LOST_TRIP_REASON, 0, 1), ("10", None, 1, 0)],
    ),
    "service_gaps": (
        {
            "trips": make_hourly_trips(
                h6=None,
                h06=LOST_TRIP_REASON,
                h7=LOST_TRIP_REASON,
                h8=None,
                h9=LOST_TRIP_REASON,
                h10=None,
                h24=None,
            )
        },
        "planned_departures run_departures planned_gap_minutes actual_gap_minutes gap_start_minute",
        [(5, 3, 60, 120, 360)],
    ),
    "duty_outages": (
        {
            "trips": make_hourly_trips(
                h6=LOST_TRIP_REASON,
                h7=LOST_TRIP_REASON,
                h8=LOST_TRIP_REASON,
                h08=None,
                h9=LOST_TRIP_REASON,
                h10=LOST_TRIP_REASON,
                h11=LOST_TRIP_REASON,
            )
        },
        "first_minute last_minute missed_departures resumed_minute whole_duty",
        [(360, 420, 2, 480, False), (540, 660, 3, None, False)],
    ),
    "departure_punctuality": (
        {
            "trips": [
                trip(start="23:58", actual_start="0:03"),
                *(
                    trip(actual_start=time)
                    for time in ("5:58", "5:59", "6:06", "--:--")
                ),
            ]
        },
        "timed_trips early_trips late_trips on_time_share mean_delay_minutes worst_delay_minutes",
        [(4, 1, 1, 0.5, 2, 6)],
    ),
    "loss_reason_pareto": (
        {
            "trips": [
                trip(reason=" СХОД , у моста"),
                trip(reason="Затор"),
                trip("30", reason=LOST_TRIP_REASON),
            ]
        },
        "cause_rank cause lost_trips lost_cost cumulative_share",
        [(1, "затор", 1, 2000, 0.5), (2, "сход", 2, 2000, 1)],
    ),
    "loss_by_weekday_and_hour": (
        {
            "trips": make_hourly_trips(
                h6=None, h06=LOST_TRIP_REASON, h24=LOST_TRIP_REASON
            )
        },
        "site iso_weekday start_hour plan_trips loss_rate lost_cost",
        [
            (*key, 2, 0.5, 2000)
            for key in product(("Витебский", None), (2, None), (6, None))
        ],
    ),
    "route_revenue_bridge": (
        TWO_MONTH_TABLES,
        "prior_revenue revenue schedule_effect completion_effect value_effect",
        [(2000, 6600, 2000, 2000, 600)],
    ),
    "month_to_date_plan_fact": (
        {
            "trips": [*TWO_MONTH_TABLES["trips"], trip(day="2.4.2025")],
            "route_allocations": [],
        },
        "service_date mtd_fact_cost mtd_max_damage prior_mtd_max_damage",
        [
            (APRIL_1, 2000, 3020, None),
            (APRIL_2, 4200, 3020, None),
            (date(2025, 5, 1), 6600, 3222, 3020),
        ],
    ),
    "publish_report_files": (
        {"trips": [*make_hourly_trips(h6=None, h7=LOST_TRIP_REASON), trip("20")]},
        "report scope line_no row_label figure",
        [
            ("completion_report", "ALL", 1, "1/10", 50),
            ("completion_report", "ALL", 2, "1/20", 100),
            ("completion_report", "ALL", 3, "1/Итог по колонне", 66.67),
            ("plan_fact_report", "ALL", 1, "01.04", 3020),
            ("plan_fact_report", "Витебский", 1, "01.04", 3020),
            ("route_mileage_report", "ALL", 1, "10", 10),
            ("route_mileage_report", "ALL", 2, "20", 5),
        ],
    ),
    "trip_coverage_funnel": (
        {
            "trips": EXAMPLE_TABLES["trips"]
            + [trip(None), trip(direction=None), trip("557", "no date"), trip("40")],
            "route_distances": [
                *EXAMPLE_TABLES["route_distances"],
                (6, "40", "2025-03-01", 1, 1),
            ],
            "route_tariffs": [
                *EXAMPLE_TABLES["route_tariffs"],
                ("20", 9, 3, None),
                ("10", 9, None, 4),
            ],
        },
        "outcome report_month trip_count lost_trips route_count",
        [
            ("bad_date", None, 1, 0, 1),
            ("counted", "2025-04", 6, 1, 1),
            ("excluded_route", "2025-04", 1, 0, 1),
            ("excluded_route", None, 1, 0, 1),
            ("multiplied", "2025-04", 1, 1, 1),
            ("no_capacity", "2025-04", 1, 0, 1),
            ("no_direction", "2025-04", 1, 0, 1),
            ("no_distance", "2025-04", 1, 0, 1),
            ("no_route", "2025-04", 1, 0, 0),
            ("no_tariff", "2025-04", 1, 0, 1),
        ],
    ),
    "missing_route_data": (
        {
            "trips": make_april_trips({1: (1, 0), 4: (1, 0), 5: (1, 0)}, "30")
            + [trip("2а"), trip(" 10.0"), trip("99", direction=None)]
        },
        "route missing_item trip_count last_date suggested_route",
        [
            (" 10.0", "capacity", 1, APRIL_1, "10"),
            (" 10.0", "distance", 1, APRIL_1, "10"),
            (" 10.0", "tariff", 1, APRIL_1, "10"),
            ("2а", "tariff", 1, APRIL_1, "2А"),
            ("30", "distance", 2, APRIL_4, None),
        ],
    ),
    "reference_conflicts": (
        {
            "route_distances": EXAMPLE_TABLES["route_distances"]
            + [(n, "20", None, n, n) for n in (6, 7)],
            "route_tariffs": [
                *EXAMPLE_TABLES["route_tariffs"],
                ("2А", 9, 1, 1),
                *[(None, 1, 1, 1)] * 2,
            ],
        },
        "table_name route effective_date row_count variants winning_src_order",
        [
            ("route_capacity", "10", None, 2, 2, 1),
            ("route_distances", "10", APRIL_2, 2, 2, 1),
            ("route_tariffs", "2А", None, 2, 1, None),
        ],
    ),
    "site_company_reconciliation": (
        {
            "trips": [
                trip(),
                trip(reason=LOST_TRIP_REASON, duty="2"),
                *make_april_trips({2: (1, 1), 3: (1, 1)}),
            ]
        },
        "service_date company_damage sites_damage rest_damage split_damage rest_plan_trips",
        [
            (APRIL_1, 3020, 0, 0, 3020, 0),
            (APRIL_2, 3222, 3222, 0, 0, 0),
            (APRIL_3, 3222, 0, 3222, 0, 2),
        ],
    ),
    "completion_subtotals": (
        {},
        "fleet_column row_level route service_date plan_trips fact_trips completion_pct",
        [
            ("1", "column_day", None, APRIL_1, 4, 2, 50),
            ("1", "column_day", None, APRIL_2, 1, 2, 200),
            ("1", "column_month", None, None, 5, 4, 80),
            ("1", "route_day", "10", APRIL_1, 3, 2, 66.67),
            ("1", "route_day", "10", APRIL_2, 1, 2, 200),
            ("1", "route_day", "20", APRIL_1, 1, 0, 0),
            ("1", "route_month", "10", None, 4, 4, 100),
            ("1", "route_month", "20", None, 1, 0, 0),
            ("3", "column_day", None, APRIL_1, 1, 1, 100),
            ("3", "column_month", None, None, 1, 1, 100),
            ("3", "route_day", "10", APRIL_1, 1, 1, 100),
            ("3", "route_month", "10", None, 1, 1, 100),
        ],
    ),
    "plan_fact_full_loss": (
        {},
        "route service_date delta_trips delta_cost max_damage hidden_damage",
        [
            ("10", APRIL_1, 1, 2000, 3020, 0),
            ("10", APRIL_2, -1, -2200, -3222, 0),
            ("20", APRIL_1, 1, 750, 1757.5, 1757.5),
        ],
    ),
    "lost_trips_vs_incidents": (
        {
            "trips": [
                trip(route, reason=LOST_TRIP_REASON)
                for route in ("10", "10", "30", "531")
            ]
            + [
                trip("20", reason=LOST_TRIP_REASON, start=None),
                trip("40", reason="Р/С 5"),
            ],
            "forecast_incidents": [
                make_forecast(n, route=str(n)) for n in (10, 20, 40, 531)
            ]
            + [make_forecast(30, route="30", status="Нет")],
        },
        "route lost_trips incident_count finding",
        [
            ("10", 2, 1, "counts_differ"),
            ("20", 1, 1, "agree"),
            ("30", 1, 0, "not_logged"),
            ("40", 0, 1, "no_lost_trip"),
        ],
    ),
    "incident_coverage_funnel": (
        INCIDENT_LOG_TABLES,
        "kind outcome incident_count entered_damage",
        [
            ("act", "cancelled", 1, 5),
            ("act", "reported", 1, 5),
            ("forecast", "excluded_route", 1, 0),
            ("forecast", "no_site", 1, -3),
            ("forecast", "reported", 4, 7),
            ("forecast", "unknown_category", 2, 0),
            ("forecast", "unpriced", 1, 0),
        ],
    ),
    "responsibility_rule_hits": (
        INCIDENT_LOG_TABLES,
        "kind rule_no stood_aside category incident_count total_damage",
        [
            ("act", 4, False, "ОЭ", 1, 5),
            ("forecast", 1, False, "Ремзона", 1, 2202),
            ("forecast", 3, False, NO_DRIVER, 1, 0),
            ("forecast", 3, True, "Неизвестно", 1, 0),
            ("forecast", 3, True, "ОЭ", 1, 7),
            ("forecast", 4, False, "ОЭ", 1, 7),
            ("forecast", 4, False, NO_DRIVER, 1, 0),
            ("forecast", 4, True, "Неизвестно", 1, 0),
            ("forecast", 5, False, "Другое", 1, 100),
        ],
    ),
    "confirmed_damage_development": (
        {
            "forecast_incidents": [make_forecast(1, "ОЭ", damage=20)],
            "confirmed_acts": [
                act(1, recorded_at="2025-04-08 23:59"),
                act(2, recorded_at="2025-04-09 00:00"),
                act(3, recorded_at="2025-05-31 12:00"),
                act(4, recorded_at="2025-06-01 00:00"),
                act(5),
            ],
            "act_prices": [(act_id, 100) for act_id in (1, 1, 2, 3, 4, 5)],
        },
        "horizon_days confirmed_count confirmed_damage confirmed_ratio",
        [(7, 1, 10, 0.5), (14, 2, 15, 0.75), (30, 2, 15, 0.75), (60, 3, 20, 1)],
    ),
    "distance_revision_impact": (
        {
            "trips": [
                *make_april_trips({1: (1, 0), 2: (2, 1)}),
                trip(day="3.4.2025", direction="КП"),
            ]
        },
        "effective_date previous_date run_trips km_change revenue_change",
        [(APRIL_2, date(2025, 3, 1), 3, 3, 600)],
    ),
    "frequent_loss_causes": (
        {
            "trips": make_hourly_trips(
                h6=" Сход, колесо", h7="сход", h8="СХОД ", h9=", снег", h10="р/с"
            )
            + [
                trip("20", reason=LOST_TRIP_REASON, start=None),
                trip("557", reason=LOST_TRIP_REASON),
            ]
        },
        "route cause estimated_trips total_lost",
        [("10", "", 1, 5), ("10", "сход", 3, 5), ("20", "сход", 1, 5)],
    ),
    "low_completion_streaks": (
        {
            "trips": make_april_trips(
                {1: (8, 2), 2: (0, 1), 6: (1, 1), 7: (9, 1), 10: (1, 0)}
            )
            + make_april_trips(dict.fromkeys([8, 9, 11, 12, 13], (0, 1)))
            + [trip(day="3.4.2025", start=None), trip(day="14.4.2025", start=None)]
        },
        "first_date last_date low_days plan_trips fact_trips ongoing",
        [
            (APRIL_1, date(2025, 4, 6), 3, 13, 9, False),
            (date(2025, 4, 11), date(2025, 4, 13), 3, 3, 0, True),
        ],
    ),
    "rolling_route_completion": (
        {
            "trips": make_april_trips({1: (0, 1), 7: (1, 0), 8: (1, 0), 29: (1, 1)})
            + [trip(day="28.4.2025", start=None)]
        },
        "service_date completion_7d completion_28d active_days_28d",
        [
            (APRIL_1, 0, 0, 1),
            (date(2025, 4, 7), 0.5, 0.5, 2),
            (date(2025, 4, 8), 1, 2 / 3, 3),
            (date(2025, 4, 28), None, 1, 4),
            (date(2025, 4, 29), 1, 1, 4),
        ],
    ),
    "route_day_anomalies": (
        {
            "trips": make_april_trips(
                dict.fromkeys(range(3, 15), (4, 0)) | {1: (1, 3), 2: (0, 2)}
            )
            + make_april_trips(dict.fromkeys(range(3, 15), (4, 0)) | {1: (1, 3)}, "20")
        },
        "route service_date lost_trips loss_rate usual_rate score",
        [("10", APRIL_1, 3, 0.75, 0, pytest.approx(50.5868, abs=1e-4))],
    ),
    "duty_roster_audit": (
        {
            "route_allocations": [
                allocation(0, ["1", "02", "резерв"], "Колонна № 1"),
                allocation(1, [" 1", "3"], "Колонна № 3"),
                allocation(2, ["3"], "Колонна №\u00a03 "),
            ],
            "trips": [trip(duty=duty) for duty in ("01", "1", "3", "4", "резерв")]
            + [trip(day="2.4.2025")],
        },
        "service_date duty_number finding trip_count column_count",
        [
            (APRIL_1, 1, "contested", 2, 2),
            (APRIL_1, 2, "idle", 0, 1),
            (APRIL_1, 4, "unlisted", 1, 0),
            (APRIL_2, 1, "no_allocation", 1, 0),
        ],
    ),
    "export_delivery_audit": (
        {
            "inbox_files": [
                make_export_file("2025-04-01", "2025-04-02 06:00", make_export_line(1)),
                make_export_file(
                    "2025-04-01",
                    "2025-04-05 06:00",
                    *[make_export_line(1)] * 2,
                    "",
                    "Итого",
                ),
                make_export_file("2025-04-03", "2025-04-06 06:00", make_export_line(3)),
                make_inbox_file("daily_csv", b"", "2025-04-06 06:00", "2025-04-03"),
                make_export_file("2025-04-04", "2025-04-04 23:00", make_export_line(5)),
            ]
        },
        "report_day delivery exports days_late files rejected_files accepted_lines rejected_lines",
        [
            (APRIL_1, "loaded", 2, 0, 1, 0, 2, 1),
            (APRIL_2, "missing", 0, None, 0, 0, 0, 0),
            (APRIL_3, "partial", 1, 2, 2, 1, 1, 0),
            (APRIL_4, "unusable", 1, -1, 1, 0, 0, 1),
        ],
    ),
    "revenue_by_tariff_period": (
        {},
        "tariff_period in_force priced_rows unpriced_rows plan_cost fact_cost",
        [
            ("p20250101_20250331", False, 7, 1, 51750, 50400),
            ("p20250401_20250630", True, 7, 1, 11750, 11200),
            ("p20250701_20250930", False, 6, 2, 22000, 22400),
        ],
    ),
    "plan_fact_repair_impact": (
        {
            "trips": make_hourly_trips(h7=None, h8=LOST_TRIP_REASON)
            + [trip(), trip(), trip("10.0"), trip("20", reason=LOST_TRIP_REASON)],
            "route_tariffs": [*EXAMPLE_TABLES["route_tariffs"], ("20", 9, 3, None)],
        },
        "repair plan_trips fact_trips fact_cost max_damage",
        [
            ("lost_groups", 6, 3, 6000, 6535),
            ("none", 6, 3, 6000, 3020),
            ("one_tariff", 5, 3, 6000, 3020),
            ("resends_once", 5, 2, 4000, 3020),
            ("tidy_routes", 7, 4, 8000, 3020),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(start_cases, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("hand-worked")

    def run_job(name):
        overrides, columns, _ = CASES[name]
        data_dir = write_tables(root / name, **EXAMPLE_TABLES | overrides)
        return collect_sorted_rows(JOBS[name](spark, data_dir), *columns.split())

    return start_cases("test_job_gives_the_rows_worked_out_by_hand", run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_gives_the_rows_worked_out_by_hand(results, name):
    assert results[(name,)].result() == CASES[name][2]


def test_validation_writes_valid_rows_quarantined_rows_and_counts(
    spark, tmp_path, store_dir
):
    valid_trips = [trip(duty=" 07 ", start=None), trip(start="0:00")]
    invalid_trips = [trip(day="31.04.2025", start="24:00")] * 2 + [
        trip("10 ", reason="  ", duty="3.0")
    ]
    data_dir = write_tables(
        tmp_path / "data", **EXAMPLE_TABLES | {"trips": valid_trips + invalid_trips}
    )
    audits.validate_trips(spark, data_dir, store_dir)

    def read_output(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{store_dir}/trip_validation/*/{name}"), *columns
        )

    assert read_output("passed", "duty", "planned_start") == [
        (" 07 ", None),
        ("1", "0:00"),
    ]
    assert read_output("quarantined", "route", "bad_date") == [("10", True)] * 2 + [
        ("10 ", False)
    ]
    assert dict(read_output("failures")) == {
        "bad_date": 2,
        "bad_route": 1,
        "bad_direction": 0,
        "bad_duty": 1,
        "bad_start": 2,
        "blank_reason": 1,
    }
