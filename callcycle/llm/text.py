"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    transform,
    translate,
    when,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z and leave all other characters unchanged; null becomes empty."""
    text = null_to_empty(text)
    # translate() is many times slower, and only needed where lower() could change more than A-Z.
    may_have_non_ascii_upper = text.rlike(r"[^\x00-\x7F\xDF-\xFF]")
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(may_have_non_ascii_upper, translated).otherwise(lower(text))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row and use it in an expression.

    An expression referenced inside an array function's lambda is otherwise recomputed for every
    element, which is quadratic in the text length.
    """
    return transform(array(value), body)[0]


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of a sorted array below ``value`` using binary search; 0 for null."""
    return aggregate(
        lit([1 << power for power in reversed(range(31))]),
        lit(0),
        lambda n, step: when(
            get(sorted_values, n + step - 1) < value, n + step
        ).otherwise(n),
    )
