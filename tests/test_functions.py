"""Unit tests for column expressions and run parameter parsing."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from routeledger import functions
from routeledger.periods import Month, TariffPeriod, parse_months, require_period


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `{arguments: expected}` cases."""

    def assert_cases(function, cases, schema="a string"):
        rows = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = spark.createDataFrame(rows, schema)
        results = [row[0] for row in df.select(function(*df.columns)).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_day_accepts_only_valid_dates(check):
    invalid = [
        "31.04.2025",
        "29.2.2025",
        "2025-04-07",
        "07.04.25",
        "1.4.2025 ",
        "1.4.2025\n",
    ]
    invalid += ["001.4.2025", "1.4.0000", "1.4.2025 0:00", "", None]
    valid = {"1.4.2025": date(2025, 4, 1), "29.02.2024": date(2024, 2, 29)}
    check(functions.parse_day, valid | dict.fromkeys(invalid))


def test_parse_day_passes_through_date_columns(check):
    check(
        functions.parse_day, {date(2025, 4, 1): date(2025, 4, 1), None: None}, "a date"
    )


def test_minute_of_day_accepts_only_valid_times(check):
    invalid = ["24:10", "7:60", "7:5", "--:--", "7:00\n", "007:00", None]
    valid = {"6:05": 365, "06:05": 365, "0:00": 0, "23:59": 1439}
    check(functions.minute_of_day, valid | dict.fromkeys(invalid))


def test_month_bounds(check):
    february = (date(2024, 2, 1), date(2024, 2, 29))
    invalid = dict.fromkeys(["13_2024", "02.2024", None], (None, None))
    check(functions.month_bounds, {"02_2024": february, "2_2024": february} | invalid)


def test_period_labels(check):
    labels = {date(2025, 4, 7): ("07.04", "Апрель"), None: (None, None)}
    check(functions.period_labels, labels, "a date")


def test_clean_reason_nulls_reasons_containing_timekeeping_note(check):
    notes = ["р/с", "Опоздание Р/С 5", "я" * 5000 + "\nр/С", None]
    check(
        functions.clean_reason,
        dict.fromkeys(notes) | {"p/c": "p/c", "": "", "Сход": "Сход"},
    )


def test_loss_cause(check):
    check(
        functions.loss_cause,
        {" Затор , заявка, 1": "затор", ",x": "", "\tСход": "\tсход"},
    )


def test_route_normalization(check):
    check(
        functions.tidy_route, {" 44.0 ": "44", "17a": "17А", "3к": "3К", "1.0.0": "1.0"}
    )


def test_column_number(check):
    numbers = {"Колонна № 3": "3", "Колонна № 12 \n": "12", "Колонна №7": "№7"}
    check(functions.column_number, numbers | dict.fromkeys(["", "  ", None]))


def test_duties_compare_as_integers(check):
    duties = F.lit(["07", " 8 ", "резерв", "9.0", None])
    cases = {
        "7": True,
        " 008": True,
        "9": False,
        "7.0": False,
        "резерв": False,
        None: False,
    }
    check(lambda duty: functions.has_duty(duties, duty), cases)


def test_directional_km_defaults_to_reverse_distance(check):
    cases = {
        "от НП": 1,
        "Прямое": 1,
        "НП": 1,
        "от нп": 2,
        "": 2,
        "Кольцевое": 2,
        None: None,
    }
    check(
        lambda direction: functions.directional_km(direction, F.lit(1), F.lit(2)), cases
    )


def test_completion_is_rounded_half_to_even(check):
    cases = {(1, 32): 3.12, (3, 32): 9.38, (2, 1): 200.0, (0, 5): 0.0, (1, 0): None}
    check(functions.completion_pct, cases, "fact long, plan long")


def test_damage_share(check):
    cases = {(5, 0): None, (0, 0): 0, (None, 5): 0, (5, None): 0, (1, -4): -0.25}
    check(functions.damage_share, cases, "damage long, max_damage long")


def test_max_damage_preserves_decimal_precision(check):
    cost = Decimal("123456789012345678.1234567")
    cases = {
        (2, cost): Decimal("124691356902471134.904691267"),
        (-1, Decimal(-2200)): -3222,
    }
    check(functions.max_damage, cases, "trips long, cost decimal(38,7)")


def test_month_keys():
    december, april = parse_months(["04_2025", "2025-04", "12_2024"])
    assert (december.label, december.last_day) == ("2024-12", date(2024, 12, 31))
    assert (april.label, april.last_day) == ("2025-04", date(2025, 4, 30))


@pytest.mark.parametrize(
    "key", ["13_2025", "2025_04", "04_25", "Апрель", "04_2025\n", ""]
)
def test_invalid_month_keys_are_rejected(key):
    with pytest.raises(ValueError, match="invalid month"):
        Month.parse(key)


def test_require_period_accepts_both_name_formats():
    spring = TariffPeriod(date(2025, 4, 1), date(2025, 6, 30))
    assert require_period("01.04.2025-30.06.2025", ["route", spring.name]) == spring
    assert require_period(spring.name, ["route", "01.04.2025-30.06.2025"]) == spring
    with pytest.raises(ValueError, match="unknown tariff period"):
        require_period("route", ["route", spring.name])
