"""Column expressions that parse exported dates and times and format them for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions.columns import ColumnOrName, to_column

_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def parse_day(day: ColumnOrName) -> Column:
    """Parse a `d.M.yyyy` string as a date, or return null if invalid. Date values pass through."""
    date_str = to_column(day).cast("string")
    iso_date = F.concat_ws(
        "-",
        F.substring_index(date_str, ".", -1),
        F.substring_index(F.substring_index(date_str, ".", 2), ".", -1),
        F.substring_index(date_str, ".", 1),
    )
    return F.when(F.typeof(day) == "date", to_column(day).try_cast("date")).when(
        date_str.rlike(_DATE_PATTERN), iso_date.try_cast("date")
    )


def start_hour(time: ColumnOrName) -> Column:
    """Extract the hour from an `H:mm` time (0:00 to 23:59), or return null if invalid."""
    return F.when(
        to_column(time).rlike(_TIME_PATTERN),
        F.substring_index(time, ":", 1).try_cast("int"),
    )


def minute_of_day(time: ColumnOrName) -> Column:
    """Convert an `H:mm` time (0:00 to 23:59) to minutes since midnight, or null if invalid."""
    return start_hour(time) * 60 + F.substring_index(time, ":", -1).try_cast("int")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_bounds(key: ColumnOrName) -> Column:
    """Return `first_day` and `last_day` for a month key such as `04_2025`, or nulls if invalid."""
    first_day = parse_day(F.concat(F.lit("1."), F.translate(key, "_.", "._")))
    return F.struct(
        first_day.alias("first_day"), F.last_day(first_day).alias("last_day")
    )


def month_label(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`, the format used for table partition values."""
    return F.date_format(day, "yyyy-MM")


def day_label(day: ColumnOrName) -> Column:
    """Format a date as `dd.MM` for report headers."""
    return F.date_format(day, "dd.MM")


def month_name(
    day: ColumnOrName, month_names: Sequence[str] = rules.MONTH_NAMES
) -> Column:
    """Return the capitalized month name for a date."""
    return F.try_element_at(
        F.lit([name.capitalize() for name in month_names]), F.month(day)
    )


def period_labels(
    day: ColumnOrName, month_names: Sequence[str] = rules.MONTH_NAMES
) -> Column:
    """Return a struct of the date's `day_label` and `month_name`."""
    return F.struct(
        day_label(day).alias("day_label"),
        month_name(day, month_names).alias("month_name"),
    )
