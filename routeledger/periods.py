"""The two run parameters: report months and tariff periods."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

# One or more month keys such as `04_2025`, or None for all months in the data.
Months = str | Iterable[str] | None

# Tariff period selection: a single period for all trips, a mapping of effective month to period
# (the earliest also applies to all prior months), or None for the period covering each trip's date.
Pricing = str | Mapping[str, str] | None

# Accepted formats, as pairs of a regex and the date format of its capture groups.
_MONTH_FORMATS = (
    (r"([0-9]{1,2}_[0-9]{4})", "%m_%Y"),
    (r"([0-9]{4}-[0-9]{2})", "%Y-%m"),
)
_PERIOD_FORMATS = (
    (r"p([0-9]{8})_([0-9]{8})", "%Y%m%d"),
    (r"([0-9.]{10})-([0-9.]{10})", "%d.%m.%Y"),
)


def _parse_dates(text: str, formats: Iterable[tuple[str, str]]) -> list[date]:
    """Parse the dates in `text`. Return an empty list if no format matches or a date is invalid."""
    for pattern, date_format in formats:
        if match := re.fullmatch(pattern, text):
            try:
                return [
                    datetime.strptime(part, date_format).date()
                    for part in match.groups()
                ]
            except ValueError:
                break
    return []


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, the granularity at which reports are stored and rerun."""

    first_day: date

    @classmethod
    def parse(cls, key: str) -> Month:
        """Parse a month key such as `04_2025`, or a label such as `2025-04`."""
        dates = _parse_dates(key, _MONTH_FORMATS)
        if not dates:
            raise ValueError(f"invalid month {key!r}: expected a key such as 04_2025")
        return cls(dates[0])

    @property
    def label(self) -> str:
        """The month in `report_month` column format, e.g. `2025-04`."""
        return self.first_day.isoformat()[:7]

    @property
    def last_day(self) -> date:
        if self.first_day.month == 12:
            return self.first_day.replace(day=31)
        return self.first_day.replace(month=self.first_day.month + 1) - timedelta(
            days=1
        )


def parse_months(keys: Months) -> list[Month] | None:
    """Parse one or more keys into sorted, distinct months. None (all months) is passed through."""
    if keys is None:
        return None
    return sorted(
        {Month.parse(key) for key in ([keys] if isinstance(keys, str) else keys)}
    )


@dataclass(frozen=True, order=True)
class TariffPeriod:
    """The inclusive date range in which one column of the tariff table is effective."""

    first_day: date
    last_day: date

    @classmethod
    def named_by(cls, text: str) -> TariffPeriod | None:
        """The period spelt `p20250401_20250630` or `01.04.2025-30.06.2025`; None for other text."""
        dates = _parse_dates(text, _PERIOD_FORMATS)
        return cls(*dates) if dates else None

    @property
    def name(self) -> str:
        return f"p{self.first_day:%Y%m%d}_{self.last_day:%Y%m%d}"

    def overlaps(self, month: str) -> bool:
        """Return whether the period overlaps the given `YYYY-MM` month."""
        return self.first_day.isoformat()[:7] <= month <= self.last_day.isoformat()[:7]


def find_period_columns(columns: Iterable[str]) -> dict[TariffPeriod, str]:
    """The tariff periods among a table's columns, each with the name of its column."""
    return {
        period: column
        for column in columns
        if (period := TariffPeriod.named_by(column))
    }


def require_period(period_name: str | None, columns: Iterable[str]) -> TariffPeriod:
    """Parse `period_name`, raising ValueError if the tariff table has no column for it."""
    period_columns = find_period_columns(columns)
    period = TariffPeriod.named_by(period_name or "")
    if period not in period_columns:
        choices = (
            ", ".join(known_period.name for known_period in period_columns) or "none"
        )
        raise ValueError(
            f"unknown tariff period {period_name!r}; the tariff table has: {choices}"
        )
    return period


def resolve_pricing_spans(
    pricing: Pricing, columns: Iterable[str]
) -> list[tuple[TariffPeriod, date, date]]:
    """Resolve `pricing` to (period, first day, last day) spans. Each period must be in `columns`."""
    if pricing is None:
        return [
            (period, period.first_day, period.last_day)
            for period in find_period_columns(columns)
        ]
    period_by_month = {"01_0001": pricing} if isinstance(pricing, str) else pricing
    period_starts = sorted(
        (Month.parse(key).first_day, name) for key, name in period_by_month.items()
    )
    change_dates = [day for day, _ in period_starts[1:]]
    periods = (require_period(name, columns) for _, name in period_starts)
    last_days = [*(day - timedelta(days=1) for day in change_dates), date.max]
    return list(zip(periods, [date.min, *change_dates], last_days))


def period_of_month(
    spans: Iterable[tuple[TariffPeriod, date, date]], month: str
) -> str:
    """Return the period name for `month`, given `resolve_pricing_spans` of an explicit pricing."""
    return next(
        period.name
        for period, _, last_day in spans
        if month <= last_day.isoformat()[:7]
    )
