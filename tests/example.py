"""A synthetic April dataset, small enough to calculate every expected report by hand."""

from tests.support import trip


def _make_forecast(
    incident_id, day, route, status, fleet_column, event, note, department, damage
):
    return (
        incident_id,
        f"2025-{day}",
        route,
        status,
        fleet_column,
        event,
        note,
        department,
        damage,
        None,
    )


def _make_act(act_id, day, status, damage):
    return (
        act_id,
        f"2025-{day}",
        status,
        "1",
        "breakdown",
        None,
        "Ремзона",
        damage,
        None,
    )


EXAMPLE_TABLES = {
    "trips": [
        trip("10", "01.04.2025", None, "от НП", "06:00", "1"),
        trip("10", "01.04.2025", "Сход", "от НП", "07:00", "1"),
        trip("10", "01.04.2025", "Опоздание Р/С 5", "от КП", "08:00", "2"),
        trip("10", "01.04.2025", None, "от КП", "09:00", "9"),
        trip("10", "02.04.2025", None, "Прямое", "06:00", "1"),
        trip("10", "02.04.2025", None, "Прямое", None, "1"),
        trip("20", "01.04.2025", "Сход", "НП", "06:00", "1"),
        trip("30"),
        trip("2а"),
        trip("557"),
        trip("10", "31.04.2025"),
    ],
    "route_distances": [
        (0, "10", "2025-03-01", 10, 12),
        (1, "10", "2025-04-02", 11, 13),
        (2, "10", "2025-04-02", 99, 99),
        (3, "20", "2025-03-01", 5, 6),
        (4, "30", "2025-04-05", 7, 7),
        (5, "2а", "2025-03-01", 4, 4),
    ],
    "route_capacity": [
        (0, "10", 80),
        (1, "10", 100),
        (2, "20", 50),
        (3, "30", 50),
        (4, "2а", 50),
    ],
    "route_tariffs": [
        ("10", 9, 2, 4),
        ("20", 9, 3, None),
        ("30", 9, 1, 1),
        ("2а", 9, 1, 1),
    ],
    "route_allocations": [
        (0, "10", "2025-04-01", ["1"], "Колонна № 1", "Витебский"),
        (1, "10", "2025-04-01", ["1", "2"], "Колонна № 3", "Горская"),
        (2, "10", "2025-04-01", None, "Колонна № 5", "Зеленогорск"),
        (3, "10", "2025-04-02", None, "Колонна № 1", "Витебский"),
        (4, "20", "2025-04-01", None, "Колонна № 1", "Витебский"),
    ],
    "forecast_incidents": [
        _make_forecast(1, "04-01", "10", None, "1", "breakdown", None, None, 0),
        _make_forecast(2, "04-01", "10", None, "1", "jam", None, None, 0),
        _make_forecast(
            3, "04-01", "10", None, "1", "breakdown", None, "Эксплуатация", 0
        ),
        _make_forecast(
            4,
            "04-01",
            "10",
            None,
            "1",
            None,
            "Запланированный срыв",
            "Эксплуатация",
            755,
        ),
        _make_forecast(
            5, "04-01", "10", None, "1", None, "Отсутствие водителя", "Колонна № 1", 900
        ),
        _make_forecast(6, "04-01", "10", None, "1", "breakdown", None, None, None),
        _make_forecast(7, "04-01", "10", None, "9", "breakdown", None, "ОЭДО", 100),
        _make_forecast(8, "04-01", "531", None, "1", "breakdown", None, "ОЭДО", 100),
        _make_forecast(9, "04-01", "10", "Нет", "1", "breakdown", None, "ОЭДО", 100),
        _make_forecast(10, "04-03", "10", None, "3", "breakdown", None, "ОЭДО", 100),
        _make_forecast(11, "05-01", "10", None, "1", "breakdown", None, "ОЭДО", 100),
        _make_forecast(12, "04-01", "10", None, "1", "breakdown", None, "ОЭДО", 100),
    ],
    "forecast_prices": [
        (incident_id, 604 if incident_id == 2 else 2000) for incident_id in range(1, 12)
    ],
    "confirmed_acts": [
        _make_act(21, "04-01", None, 1500),
        _make_act(22, "04-01", "Нарушение снято", 700),
        _make_act(23, "04-04", None, 0),
    ],
    "act_prices": [(21, 2000), (22, 2000), (23, 2000)],
    "column_sites": [("1", "Витебский"), ("3", "Горская")],
    "event_codes": [("breakdown", "Ремзона", False), ("jam", "ЦДС", True)],
}
