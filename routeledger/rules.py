"""The operator's business rules: the labels, lists and rates that the reports depend on."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Report scopes: the whole company and each of these sites.
COMPANY = "ALL"
SITES = ("Витебский", "Горская", "Зеленогорск")

# Routes excluded from the trip reports and from the forecast damage, respectively.
EXCLUDED_TRIP_ROUTES = ("557",)
EXCLUDED_INCIDENT_ROUTES = ("557", "531", "462", "665", "670")

# The monitoring system's names for the outbound and the return direction.
FORWARD_DIRECTIONS = ("от НП", "Прямое", "НП")
REVERSE_DIRECTIONS = ("от КП", "Обратное", "КП")

# A reason containing this marker is a schedule adherence note; the trip counts as completed.
COMPLETED_MARKER = "р/с"

# The statuses that cancel a forecast incident and a violation act.
NO_VIOLATION = "Нет"
ACT_WITHDRAWN = "Нарушение снято"

# Penalty per lost trip: price * (1 + PENALTY_RATE) + PENALTY_FEE.
PENALTY_RATE = Decimal("0.01")
PENALTY_FEE = 1000

# Default tariff period for pricing trips.
DEFAULT_PERIOD = "p20250401_20250630"

# Default training cutoff: models train on earlier dates and predict from this date onward.
DEFAULT_CUTOFF = date(2025, 6, 1)

# Responsibility categories in report order, keyed by the prefix of their report columns.
CATEGORIES = {
    "no_driver": "Отсутствие водителя",
    "repair": "Ремзона",
    "operations": "ОЭ",
    "other": "Другое",
    "oedo": "ОЭДО",
}
UNKNOWN_CATEGORY = "Неизвестно"


@dataclass(frozen=True)
class ResponsibilityRule:
    """Assigns an incident to `category` when its department fully matches the `departments` regex.

    The rule is skipped when the incident's note contains `unless_note`.
    """

    category: str
    departments: str
    unless_note: str | None = None


# Department name regex matching Operations, its office and the fleet columns.
OPERATING_UNITS = "Эксплуатация|ОЭ|Колонна № [0-9]+"

# Maps departments to responsibility categories. The first matching rule takes precedence.
RESPONSIBILITY_RULES = (
    ResponsibilityRule("Ремзона", "Ремзона"),
    ResponsibilityRule("ОЭДО", "ОЭДО"),
    ResponsibilityRule("Отсутствие водителя", "Эксплуатация", "Запланированный срыв"),
    ResponsibilityRule("ОЭ", OPERATING_UNITS, "Отсутствие водителя"),
    ResponsibilityRule("Другое", "ОБД|Топливо|Другое|ОБД/Топливо/Другое|ЦДС"),
)

# Labels of the subtotal row and the total column of the completion matrix.
COLUMN_TOTAL_LABEL = "Итог по колонне"
MONTH_TOTAL_LABEL = "Итог за месяц"

# Month names used in report titles.
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)
