"""Column expressions for parsing and normalizing hand-entered routes, duties, labels and reasons."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeledger import rules
from routeledger.functions.columns import ColumnOrName, to_column

# Uppercase Latin homoglyphs found in route names, and their Cyrillic equivalents.
_LATIN_LOOKALIKES = "ABCEHKMOPTX"
_CYRILLIC_LOOKALIKES = "АВСЕНКМОРТХ"

# Transliteration table mapping each Russian letter to a single ASCII character.
_RUSSIAN_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_ASCII_LETTERS = "abvgdeezziyklmnoprstufhccss_y_eua"


def text_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern occurs in the text. Nulls yield false, so negation is safe."""
    return F.coalesce(to_column(text).rlike(pattern), F.lit(False))


def clean_reason(reason: ColumnOrName) -> Column:
    """Return the reason for a lost trip, or null if the trip was completed.

    A timekeeping note (matched case-insensitively) also marks the trip as completed.
    """
    reason = to_column(reason)
    return F.when(~reason.rlike("(?iu)" + re.escape(rules.COMPLETED_MARKER)), reason)


def loss_cause(reason: ColumnOrName) -> Column:
    """Return the reason up to its first comma, trimmed and lowercased."""
    return F.lower(F.trim(F.substring_index(reason, ",", 1)))


def route_key(route: ColumnOrName, upper: bool = False) -> Column:
    """Cast a route to a string join key. Use `upper` to uppercase tariff routes."""
    key = to_column(route).cast("string")
    return F.upper(key) if upper else key


def tidy_route(route: ColumnOrName) -> Column:
    """Normalize a route: trim, strip a trailing `.0`, uppercase and replace Latin homoglyphs."""
    stripped = F.regexp_replace(F.trim(route), r"\.0\z", "")
    return F.translate(F.upper(stripped), _LATIN_LOOKALIKES, _CYRILLIC_LOOKALIKES)


def column_number(label: ColumnOrName) -> Column:
    """Extract a label's last word, e.g. `3` from `Колонна № 3`, or null if the label is blank."""
    return F.nullif(F.regexp_extract(label, r"(?U)(?<!\S)(\S++)\s*+\z", 1), F.lit(""))


def duty_number(duty: ColumnOrName) -> Column:
    """Parse a duty of up to nine digits, optionally space-padded, as an int; null if invalid."""
    duty = to_column(duty)
    return F.when(duty.rlike(r"^ *+[0-9]{1,9} *+\z"), duty.try_cast("int"))


def has_duty(duties: ColumnOrName, duty: ColumnOrName) -> Column:
    """Return whether `duties` contains `duty`, compared as integers. Never returns null."""
    contains_duty = F.array_contains(
        F.transform(duties, duty_number), duty_number(duty)
    )
    return F.coalesce(contains_duty, F.lit(False))


def folder_name(site_name: ColumnOrName) -> Column:
    """Transliterate a site name to lowercase ASCII so paths are portable across file systems."""
    return F.translate(F.lower(site_name), _RUSSIAN_LETTERS, _ASCII_LETTERS)
