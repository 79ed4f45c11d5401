"""Extract metadata from source file paths of the form ``branch/kind/.../name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    substring_index,
)

COMPANY_WIDE_BRANCH = "shared"


def branch(path: str) -> Column:
    """Return the branch that delivered the file."""
    return substring_index(path, "/", 1)


def basename(path: str) -> Column:
    """Return the file or folder name."""
    return substring_index(path, "/", -1)


def parent(path: str) -> Column:
    """Return the parent path, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_superseded(path: str) -> Column:
    """Return whether the file is an older version replaced by a newer delivery."""
    return col(path).contains("/_versions/")


def is_lock_file(path: str) -> Column:
    """Return whether the file is the lock file of an open spreadsheet workbook."""
    return basename(path).startswith("~$")


def is_in_expected_folder(path: str, may_have_month: Column) -> Column:
    """Return whether the file is in an expected input folder rather than, say, an archive folder.

    Files belong directly in their kind's folder or, where allowed, in a ``yyyy-MM`` subfolder.
    Superseded files belong in a ``_versions`` folder next to the current version.
    """
    suffix = r"(_versions/)?[^/]*\z"
    in_month_folder = col(path).rlike(rf"\A[^/]*/[^/]*/[0-9]{{4}}-[0-9]{{2}}/{suffix}")
    return (
        col(path).rlike(rf"\A[^/]*/[^/]*/{suffix}") | may_have_month & in_month_folder
    )


def snapshot_suffix(path: str) -> Column:
    """Return the trailing characters where a snapshot's ``_yyyyMMdd.xlsx`` suffix would be."""
    return right(path, lit(len("_yyyyMMdd.xlsx")))


def snapshot_date(path: str) -> Column:
    """Parse the date from a ``..._yyyyMMdd.xlsx`` name; null for other names or invalid dates."""
    date_str = regexp_extract(path, r"_(?!0000)([0-9]{8})\.xlsx\z", 1)
    return regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
