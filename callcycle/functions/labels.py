"""String formatting for display labels, folder names and spreadsheet-safe fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    date_format,
    element_at,
    expr,
    get,
    lit,
    lower,
    month,
    regexp_replace,
    replace,
    substring,
    weekday,
    when,
)

from callcycle.functions import cells

# Reports are in Portuguese. Weekdays start at Monday and months at January.
WEEKDAY_NAMES = ["seg", "ter", "qua", "qui", "sex", "sab", "dom"]
MONTH_NAMES = (
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro"
).split()
_MAX_FOLDER_NAME_LENGTH = 100


def format_code_and_name(code: str, name: str) -> Column:
    """Format as ``code - name``, treating a null name as empty. Return null for a null code."""
    return expr(f"{code} || ' - ' || coalesce({name}, '')")


def slug(label: str) -> Column:
    """Convert the label to lowercase ASCII words joined by hyphens."""
    hyphenated = regexp_replace(cells.strip_accents(lower(label)), "[^a-z0-9]+", "-")
    return btrim(hyphenated, lit("-"))


def folder_name(label: str) -> Column:
    """Sanitise the label for use as a folder name on common file systems."""
    sanitised = regexp_replace(label, r'[<>:"/\\|?*]', "-")
    return substring(btrim(sanitised, lit(". ")), 1, _MAX_FOLDER_NAME_LENGTH)


def weekday_name(day: str) -> Column:
    """Return the date's abbreviated weekday name."""
    return get(lit(WEEKDAY_NAMES), weekday(day))


def format_month_year(day: str) -> Column:
    """The date's month and year, as in ``outubro/2026``."""
    return concat(element_at(lit(MONTH_NAMES), month(day)), date_format(day, "/yyyy"))


def format_time(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:mm``, unaffected by DST in the session time zone."""
    return expr(f"substring(string({timestamp}), 12, 5)")


def format_decimal_comma(value: Column) -> Column:
    """Format a number with a decimal comma."""
    return replace(value.cast("string"), lit("."), lit(","))


def escape_formula(value: Column) -> Column:
    """Prefix formula-like text with an apostrophe to prevent spreadsheet formula injection."""
    return regexp_replace(value, r"\A(?=[=+\-@])", "'")


def quote_csv_field(value: Column) -> Column:
    """Quote and escape a CSV field if it contains a semicolon or a double quote."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[;"]'), quoted).otherwise(value)
