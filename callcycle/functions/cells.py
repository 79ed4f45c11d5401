"""Parse and normalise the string cells of a source extract.

Each function takes a column name (or any SQL expression) and returns null for values that don't
match the expected format. None of them depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, translate, trim, upper

# Unicode White_Space characters: those matching str.isspace, minus the four information separators.
_WHITE_SPACE = "".join(
    rf"\u{cp:04x}" for cp in range(0x3001) if chr(cp).isspace() and not 28 <= cp <= 31
)
# Placeholders that export tools write for empty cells.
_NULL_PLACEHOLDERS = ("", "NAN", "NONE", "nan")
# Fast path: most cells are already clean, and checking costs half as much as rewriting them.
_WORD_PATTERN = r"[!-~\x{a1}-\x{167f}\x{2010}-\x{2027}\x{2060}-\x{2fff}]++"
_CLEAN_TEXT_PATTERN = rf"\A{_WORD_PATTERN}(?: {_WORD_PATTERN})*+\z"
_CLEAN_CODE_PATTERN = r"\A[1-9][0-9]*+\z"
_DAY_FIRST_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_TIME_PATTERN = r"([0-9]{1,2}(?::[0-9]{1,2}){1,2})"


def _build_accent_map() -> dict[str, str]:
    """Map accented Latin, Greek and Cyrillic letters to their base letters."""
    accent_map = {}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            accent_map[letter] = base
    return accent_map


_ACCENT_MAP = _build_accent_map()


def _trim_sql(cell: str) -> str:
    return f"btrim({cell}, '{_WHITE_SPACE}')"


def _parse_decimal(value_sql: str) -> Column:
    numeric_sql = rf"regexp_extract({value_sql}, r'\A[+-]?[0-9]+(?:\.[0-9]+)?\z', 0)"
    return expr(f"try_cast(nullif({numeric_sql}, '') AS decimal(18,4))")


def _reformat_sql(cell: str, pattern: str, template: str) -> str:
    """Build SQL that fills the template with the capture groups, which are empty on no match."""
    return rf"regexp_replace({cell}, r'(?sU)\A(?:\s*{pattern}\s*\z|.*)', '{template}')"


def trim_whitespace(cell: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return expr(_trim_sql(cell))


def text(cell: str, keep_case: bool = False) -> Column:
    """Normalise whitespace and, unless ``keep_case``, uppercase. Blanks and placeholders are null."""
    # split generates half as much code as regexp_replace, keeping the widest source's parser under
    # the JVM's 8,000-byte method size limit for JIT compilation.
    normalised = rf"trim(array_join(split({cell}, r'(?U)\s+'), ' '))"
    value = f"if({cell} RLIKE r'{_CLEAN_TEXT_PATTERN}', {cell}, {normalised})"
    if not keep_case:
        value = f"upper({value})"
    for placeholder in _NULL_PLACEHOLDERS:
        if keep_case or placeholder == placeholder.upper():
            value = f"nullif({value}, '{placeholder}')"
    return expr(value)


def code(cell: str) -> Column:
    """Normalise a store or hierarchy code to digits, removing spreadsheet padding and formatting."""
    stripped = rf"regexp_replace({cell}, r'\A[^1-9]+|\.0+\z|[^0-9]', '')"
    return expr(
        f"nullif(if({cell} RLIKE r'{_CLEAN_CODE_PATTERN}', {cell}, {stripped}), '')"
    )


def amount(cell: str) -> Column:
    """Parse a number with a decimal comma. Dots always separate thousands: ``41.250`` is 41250."""
    return _parse_decimal(f"replace(replace({_trim_sql(cell)}, '.', ''), ',', '.')")


def number(cell: str) -> Column:
    """Parse a number with a decimal point."""
    return _parse_decimal(_trim_sql(cell))


def day(cell: str) -> Column:
    """Parse a ``d/M/yyyy`` date."""
    iso = _reformat_sql(cell, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return expr(f"try_cast(nullif({iso}, '--') AS date)")


def parse_iso_date(cell: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    iso = _reformat_sql(cell, r"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})", "$1")
    return expr(f"try_cast(nullif({iso}, '') AS date)")


def time(cell: str) -> Column:
    """Parse ``d/M/yyyy H:m``, with optional seconds, as a ``timestamp_ntz``."""
    iso = _reformat_sql(
        cell, f"{_DAY_FIRST_DATE_PATTERN} {_TIME_PATTERN}", "$3-$2-$1 $4"
    )
    return expr(f"try_cast(nullif({iso}, '-- ') AS timestamp_ntz)")


def period_month(cell: str) -> Column:
    """Extract ``yyyy-MM`` from a spreadsheet serial date or text starting with a year and month."""
    serial = _reformat_sql(cell, r"0*([1-9][0-9]{0,4})(?:\.0)?", "$1")
    days = f"cast(nullif({serial}, '') AS int)"
    from_text = _reformat_sql(cell, r"([0-9]{4})[-/](0[1-9]|1[0-2]).*", "$1-$2")
    from_serial = f"date_format(date_add(DATE '1899-12-30', {days}), 'yyyy-MM')"
    return expr(
        f"coalesce(nullif({from_text}, '-'), if({days} <= 80000, {from_serial}, NULL))"
    )


def without_own_code(name: str, own_code: str) -> Column:
    """Reduce a cleaned hierarchy name ``_NAME (code)`` to ``NAME`` if the code is ``own_code``."""
    pattern = r"r'\A_?(.+)\( ?([0-9]+) ?\)\z'"
    return expr(
        f"if(regexp_extract({name}, {pattern}, 2) = {own_code},"
        f" trim(regexp_extract({name}, {pattern}, 1)), {name})"
    )


def code_in_label(label: str) -> Column:
    """Extract the trailing numeric code from a ``NAME (code)`` label, preserving leading zeros."""
    return expr(rf"nullif(regexp_extract({label}, r'(?U)\(([0-9]+)\)\s*\z', 1), '')")


def strip_accents(value: Column | str) -> Column:
    """Remove both precomposed and combining accents."""
    translated = translate(value, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    return regexp_replace(translated, r"\p{Mn}", "")


def folded(value: Column | str) -> Column:
    """Build a comparison key by normalising accents, case and whitespace."""
    return upper(trim(regexp_replace(strip_accents(value), r"(?U)\s+", " ")))
