"""Small synthetic input tables with many edge-case values and duplicate keys."""

import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    EXPORT_HEADER,
    make_export_file,
    make_inbox_file,
    make_workbook,
)

DAYS = [
    date(2025, 3, 29) + timedelta(days=n)
    for n in [*range(8), *range(30, 36), *range(61, 68)]
]
DAYS += [date(2024, 12, 31), date(2025, 1, 1), date(2024, 2, 29), date(2025, 7, 1)]

ROUTES = ["44", "44", "44", "10", "2", "7К", "30"]
EDGE_CASE_ROUTES = [
    None,
    "",
    "557",
    "531",
    "10 ",
    "10.0",
    "7к",
    "7K",
    'a;"b"',
    "x\r\ny",
]
EDGE_CASE_ROUTES += ["Итог по колонне"]
EDGE_CASE_DATES = [
    None,
    "",
    "31.04.2025",
    "2025-04-01",
    "01.04.25",
    "1.4.2025\n",
    " 1.4.2025",
]
EDGE_CASE_DATES += ["001.4.2025", "1.4.0000", "29.2.2025", "١.٤.٢٠٢٥"]
REASONS = [
    "Сход",
    "сход ",
    "Затор на трассе, заявка 1",
    "Затор на трасе",
    "Невыход водителя",
]
EDGE_CASE_REASONS = [
    "",
    "  ",
    ", после запятой",
    "Опоздание Р/С 5",
    "я" * 3000 + " р/С",
    "p/c",
    "\tСход",
]
EDGE_CASE_DIRECTIONS = [None, "", "от нп", "Кольцевое", "Прямое", "НП", "КП"]
START_TIMES = [
    "6:05",
    "06:05",
    "7:00",
    "9:59",
    "10:00",
    "12:30",
    "15:00",
    "19:59",
    "23:59",
    "0:00",
]
EDGE_CASE_START_TIMES = [
    None,
    None,
    "",
    "24:10",
    "--:--",
    "7:60",
    "7:5",
    "7:00\n",
    " 7:00",
]
EDGE_CASE_DUTIES = [
    None,
    "",
    "01",
    " 2 ",
    "3.0",
    "резерв",
    "1234567890",
    "\t1",
    "-1",
    "1\n",
    "999999999",
]
SITES = ["Витебский", "Горская", "Зеленогорск"]
EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    "Колонна №2",
    "Колонна №\u00a03",
    "Колонна № 1 \n",
    "Колонна\u20032",
]
DEPARTMENTS = [
    None,
    None,
    "Ремзона",
    "ОЭДО",
    "Эксплуатация",
    "ОЭ",
    "Колонна № 2",
    "ЦДС",
]
EDGE_CASE_DEPARTMENTS = [
    "",
    "ремзона",
    "ОЭ\n",
    "Колонна № ٢",
    "Склад",
    "ОБД/Топливо/Другое",
]
NOTES = [
    None,
    "Отсутствие водителя, резерва нет",
    "Запланированный срыв",
    "течь антифриза",
]
EDGE_CASE_NOTES = [
    "",
    "Запланированный срыв. Отсутствие водителя",
    "я\n" * 2000 + "Отсутствие водителя",
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(None,), chance=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < chance else values
        )

    def amount(self, decimals, edge_cases):
        return self.pick(
            [round(self.random.uniform(1, 90), decimals)], [None, 0, *edge_cases], 0.2
        )

    def route(self):
        return self.pick(ROUTES, EDGE_CASE_ROUTES, 0.15)

    def duty(self):
        return self.pick("123", EDGE_CASE_DUTIES, 0.15)

    def numbered(self, rows):
        row_ids = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(row_ids, rows)]

    def trip(self):
        day = self.random.choice(DAYS)
        route = self.route()
        is_lost = self.random.random() < (
            0.8 if route == "2" or day == DAYS[4] else 0.15
        )
        return (
            route,
            self.pick(
                [f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"],
                EDGE_CASE_DATES,
                0.05,
            ),
            self.pick(REASONS, EDGE_CASE_REASONS, 0.3) if is_lost else None,
            self.pick(["от НП", "от КП"], EDGE_CASE_DIRECTIONS),
            self.pick(START_TIMES, EDGE_CASE_START_TIMES, 0.15),
            self.duty(),
            datetime.combine(
                day + timedelta(days=self.pick([1], [-1, 0, 3, 30], 0.3)), time(6)
            ),
            self.pick([*START_TIMES, "6:03", "6:10", "6:11"], EDGE_CASE_START_TIMES),
        )

    def allocation(self):
        duties = [self.duty() for _ in range(self.random.randrange(4))]
        return (
            self.route(),
            self.pick(DAYS, chance=0.03),
            self.pick([duties]),
            self.pick(
                [f"Колонна № {number}" for number in (1, 2, 3, 10)], EDGE_CASE_LABELS
            ),
            self.pick(SITES, [None, "", "Ольховая", "ALL", "REST", "горская"]),
        )

    def details(self, day):
        delay = timedelta(
            days=self.pick([0], [-1, 7, 8, 30, 61], 0.2),
            minutes=self.random.choice([0, 60, 180, 181, 301, 1380]),
        )
        return (
            self.pick("123", [None, "4", "10", "36", "1 "], 0.2),
            self.pick(
                ["Сход", "Затор", "Невыпуск"], [None, "Салон", "Прочее", "затор"], 0.25
            ),
            self.pick(NOTES, EDGE_CASE_NOTES),
            self.pick(DEPARTMENTS, EDGE_CASE_DEPARTMENTS),
            self.pick([0, self.amount(4, [-50, "99999999999999.9999"])], chance=0),
            self.pick([datetime.combine(day, time()) + delay], chance=0.05),
        )

    def incident(self):
        day = self.random.choice(DAYS)
        status = self.pick(["Срыв"], [None, "Нет", "нет"], 0.2)
        return self.pick([day], chance=0.03), self.route(), status, *self.details(day)

    def act(self):
        day = self.random.choice(DAYS)
        status = self.pick(
            [None, "Подтверждено"], ["Нарушение снято", "нарушение снято"], 0.3
        )
        return self.pick([day], chance=0.03), status, *self.details(day)

    def prices(self, entries):
        ids = [
            entry[0]
            for entry in entries
            for _ in range(self.pick([1], [0, 0, 2, 3], 0.3))
        ]
        edge_cases = [None, 0, -7.5, 123.45, "99999999999999.99"]
        return [
            (entry_id, self.pick([2000, 2400.01], edge_cases, 0.25))
            for entry_id in [*ids, 10**15, 10**15]
        ]

    def export(self, day, exported_at):
        def make_csv_line():
            route, _, reason, direction, start, duty, *_ = self.trip()
            raw_date = self.pick([f"{day:%d.%m.%Y}"], ["", "Итого", "2.2.2025"])
            fields = [raw_date, route, duty, "101", direction, reason, start, ""]
            texts = (
                (field or "").replace("\r", "").replace("\n", "") for field in fields
            )
            quoted = (
                '"' + t.replace('"', '""') + '"' if set(t) & set(';",') else t
                for t in texts
            )
            malformed_lines = [
                "",
                f"{raw_date};10;1",
                f'{raw_date};10;1;;;"Сход;;',
                f"{raw_date};;;;;;;;",
            ]
            return self.pick([";".join(quoted)], malformed_lines)

        return make_export_file(day, exported_at, *(make_csv_line() for _ in range(25)))

    def trip_sheet(self):
        rows = [["Маршрут", "Дата", "Причина", "Направление", "План начало", "Наряд"]]
        for _ in range(40):
            _, day, reason, direction, start, duty, *_ = self.trip()
            route = self.pick([44, "10"])
            day = self.pick([day], [45745], 0.5)
            rows.append([route, day, reason, direction, start, duty])
        return make_workbook({"Свод": [["Сводка"]], "CSV без 557": rows})


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    trips = [gen.trip() for _ in range(2500)]
    forecasts = gen.numbered([gen.incident() for _ in range(500)])
    acts = gen.numbered([gen.act() for _ in range(250)])
    distances = [
        (route, date(2024, 1, 1), 10, 12) for route in ("44", "10", "2", "7К")
    ] + [
        (
            gen.route(),
            gen.pick(DAYS[::3]),
            gen.amount(3, [9999.999]),
            gen.amount(3, [-1]),
        )
        for _ in range(30)
    ]
    capacities = [(gen.route(), gen.amount(0, [9999])) for _ in range(15)]
    tariffs = [
        (route, 1.5, 2, 2.1234) for route in ("44", "10", "10", "7к", "2", "")
    ] + [
        (route, *(gen.amount(4, [99999.9999]) for _ in range(3)))
        for route in ("10", "7К", "30", "30", None, "557")
    ]
    inbox = [
        gen.export(DAYS[3], "2025-04-02 06:00"),
        gen.export(DAYS[3], "2025-04-03 06:00"),
        gen.export(DAYS[3], "2025-04-03 06:00:00.000001"),
        gen.export(DAYS[3], "2025-04-03 06:00:00.000001"),
        gen.export(DAYS[5], "2025-04-04 06:00"),
        make_inbox_file(
            "daily_csv", "Отчёт не сформирован".encode(), "2025-04-09 06:00", DAYS[5]
        ),
        gen.export(date(2025, 4, 9), "2025-04-09 23:00"),
        make_inbox_file("daily_csv", b"", "2025-04-09 23:00", date(2025, 4, 9)),
        make_inbox_file(
            "daily_csv",
            EXPORT_HEADER.encode("cp1251"),
            "2025-04-11 06:00",
            "2025-04-10",
        ),
        make_export_file(None, "2025-04-11 06:00", "01.04.2025;10;1;;от НП;;06:00;"),
        make_inbox_file("trip_workbook", gen.trip_sheet(), report_day=DAYS[3]),
        make_inbox_file("trip_workbook", gen.trip_sheet()[:-40]),
    ]
    return {
        "trips": trips + trips[:100],
        "route_distances": gen.numbered(distances),
        "route_capacity": [
            *gen.numbered(capacities),
            (900, "44", 100),
            (901, "10", 100),
        ],
        "route_tariffs": tariffs,
        "route_allocations": gen.numbered([gen.allocation() for _ in range(400)]),
        "forecast_incidents": forecasts,
        "confirmed_acts": acts,
        "forecast_prices": gen.prices(forecasts),
        "act_prices": gen.prices(acts),
        "inbox_files": inbox,
        "column_sites": [*zip("123", SITES), ("4", "Ольховая")],
        "event_codes": [
            ("Сход", "Ремзона", False),
            ("Затор", "ЦДС", True),
            ("Невыпуск", "Эксплуатация", False),
            ("Салон", None, True),
        ],
    }
