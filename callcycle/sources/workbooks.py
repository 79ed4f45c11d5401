"""Decode Excel workbooks (xlsx, xlsm) from bytes into rows of typed cells.

Spark can't read zip archives, so this step runs Python on the executors. It only decodes:
headers, types and validation are all handled downstream in Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import cache
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from callcycle.sources.inbox import read_contents
from callcycle.storage.files import dealt_out, open_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "source_kind": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "cell_types": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
# Built-in number format IDs that the xlsx specification reserves for dates.
_BUILT_IN_DATE_FORMATS = {14, 15, 16, 17, 22}
_ESCAPE_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_workbook_records(
    files_df: DataFrame, sheets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the non-blank rows of one sheet per workbook, with a ``problem`` row for a bad file.

    Each sheet also emits an empty row 0, so blank sheets still appear in the output. Sheets are
    streamed in batches and never fully loaded into memory.

    Args:
        sheets: Sheet names to try in order for each ``source_kind``; empty for the first sheet.
    """
    sheets = dict(sheets)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (path.as_py(), kind.as_py(), *record)
            for batch in batches
            for path, kind, content in zip(*batch.columns)
            for record in _parse_records(
                _read_bytes(content.as_py()), sheets[kind.as_py()]
            )
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_RECORD_SCHEMA
            )

    file_cols = ("file_path", "source_kind")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    # Compressed size understates the decoding work, so size-based splits give too few tasks.
    return read_contents(
        files_df,
        lambda df: dealt_out(df.select(*file_cols, "file_bytes")).mapInArrow(
            decode, schema
        ),
        lambda df: dealt_out(df.select(*file_cols, "location")).mapInArrow(
            decode, schema
        ),
    )


def _read_bytes(content_or_location: bytes | str) -> bytes:
    """Load the workbook bytes before parsing, so a storage outage isn't reported as corruption."""
    if not isinstance(content_or_location, str):
        return content_or_location
    with open_file(content_or_location) as stream:
        return stream.read()


def _parse_records(content: bytes, sheet_names: Sequence[str]) -> Iterator[tuple]:
    try:
        workbook = _Workbook(content)
        part = next(
            filter(None, map(workbook.sheets.get, sheet_names or workbook.sheets)), None
        )
        if part is None:
            yield None, None, None, "missing_sheet"
            return
        yield 0, [], [], None
        for row_no, row in workbook.rows(part):
            cells = [row.get(column, (None, None)) for column in range(1, max(row) + 1)]
            yield row_no, [value for _, value in cells], [
                cell_type for cell_type, _ in cells
            ], None
    except _CORRUPT_FILE_ERRORS:
        yield None, None, None, "corrupt_workbook"


class _Workbook:
    """Workbook reader that holds the sheet paths, shared strings and date styles."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[rel.attrib["Type"].rpartition("/")[2]] = (
                target
            )
        root = self._xml("xl/workbook.xml")
        # Finding cells by their exact tag is several times faster than with a wildcard.
        self._namespace = root.tag.removesuffix("workbook")
        self._value_tag, self._inline_tag, self._run_tag, self._text_tag = (
            self._namespace + name for name in ("v", "is", "r", "t")
        )
        self.sheets = {
            sheet.attrib["name"]: parts[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.attrib.items()
            if attribute.endswith("}id")
        }
        uses_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)
        shared = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._text(item) for item in shared]
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """Yield each non-blank row's number and its (type, value) cells, keyed by column number."""
        row_no = 0
        cell_tag = f"{self._namespace}c"
        parse_column = cache(_parse_column_number)
        for row in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            column = 0
            cells = {}
            for cell in row.findall(cell_tag):
                letters = cell.get("r", "").rstrip("0123456789")
                column = parse_column(letters) if letters else column + 1
                cell_type, value = self._value(cell)
                if value:
                    cells[column] = cell_type, value
            if cells:
                yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> tuple[str, str | None]:
        raw_type = cell.get("t", "n")
        value = cell.findtext(self._value_tag)
        if raw_type == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(self._inline_tag)))
        if not value or raw_type not in ("s", "d", "n"):
            return "text", value
        if raw_type == "s":
            return "text", self._strings[int(value)]
        if raw_type == "d":
            return "date", value[:10]
        if int(cell.get("s", 0)) in self._date_styles:
            if 0 <= float(value) <= (date.max - self._day_zero).days:
                return (
                    "date",
                    (self._day_zero + timedelta(days=float(value))).isoformat(),
                )
        return "number", value

    def _text(self, item: ElementTree.Element) -> str:
        """Extract and unescape the text of a plain or rich-text string element."""
        text = item.findtext(self._text_tag, "")
        if runs := item.findall(self._run_tag):
            text += "".join([run.findtext(self._text_tag, "") for run in runs])
        return (
            _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag = self._namespace + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indexes of the cell styles whose number format includes a day or a year."""
    date_formats = set(_BUILT_IN_DATE_FORMATS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", tokens, re.IGNORECASE):
            date_formats.add(int(custom_format.attrib["numFmtId"]))
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        index for index, format_id in enumerate(format_ids) if format_id in date_formats
    }


def _parse_column_number(letters: str) -> int:
    """Convert column letters such as ``AB`` to a 1-based column number."""
    if len(letters) > 3 or not (
        letters.isascii() and letters.isalpha() and letters.isupper()
    ):
        raise ValueError(f"not a column: {letters}")
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number
