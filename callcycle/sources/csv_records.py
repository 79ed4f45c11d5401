"""Parse legacy CSV extracts (semicolon-delimited, Windows-1252) from raw bytes in Spark SQL.

Spark's CSV reader applies one header to all files, replaces undefined bytes and reads past an
unclosed quote. These extracts need per-file headers and detection of corrupt files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    decode,
    expr,
    lag,
    last,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

from callcycle.relational import named, union_by_name
from callcycle.sources.inbox import read_contents
from callcycle.storage.files import byte_ranges, with_whole_lines

# Windows-1252 differs from Latin-1 only in these bytes, five of which are undefined.
_HIGH_BYTES = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_REMAPPED = {byte: char for byte, char in _HIGH_BYTES.items() if char}
_UNDEFINED = "".join(byte for byte, char in _HIGH_BYTES.items() if not char)

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_LINE_ENDS = r"(?:\r?\n)*+"
# Matches one record, falling back to the rest of the file only after an unclosed quote.
_RECORD = rf"(?s)\G{_LINE_ENDS}(?!\z)({_FIELD}(?:;{_FIELD})*+(?=\r?\n|\z)|.++)"
_WELL_FORMED = rf"\A{_FIELD}(?:;{_FIELD})*+\z"

RANGE_SETTING = "spark.callcycle.csvRangeBytes"
DEFAULT_RANGE_BYTES = 16 << 20
_FILE = ["file_path", "source_kind", "location", "size_bytes"]


def read_csv_lines(files: DataFrame) -> DataFrame:
    """Read each file's records as text, numbered from 1. A file with none yields one null line.

    Files on storage are split into blocks at record boundaries and read as raw bytes. The same
    regex splits blocks and whole files into records, so results don't depend on the block size.
    Field parsing and validation are left to :func:`parse_csv_records`.
    """
    blocks = read_contents(files, _read_inline_files, _read_storage_blocks)
    records = posexplode_outer(_split_records("content")).alias("position", "line")
    return blocks.select(
        "file_path", "source_kind", "records_before", records
    ).selectExpr(
        "file_path",
        "source_kind",
        "int(records_before + position + 1) AS row_no",
        "line",
    )


def _split_records(content: Column | str) -> Column:
    return regexp_extract_all(decode(content, "ISO-8859-1"), lit(_RECORD), 1)


def _content_with_opening_quote() -> Column:
    """Prepend a quote so that content starting inside a quoted field can be parsed on its own."""
    return concat(lit(b'"'), "content")


def _read_inline_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_path", "source_kind", "0L records_before", "file_bytes content"
    )


def _read_storage_blocks(files: DataFrame) -> DataFrame:
    range_bytes = int(
        files.sparkSession.conf.get(RANGE_SETTING, str(DEFAULT_RANGE_BYTES))
    )
    ranges = byte_ranges(files.select(_FILE), range_bytes)
    single_block = ranges.filter(f"size_bytes <= {range_bytes}").withColumn(
        "records_before", lit(0)
    )
    multi_block = _align_to_record_boundaries(
        ranges.filter(f"size_bytes > {range_bytes}")
    )
    blocks = with_whole_lines(union_by_name([single_block, multi_block]))
    content = when(col("reopens"), _content_with_opening_quote()).otherwise(
        col("content")
    )
    return blocks.select(
        "file_path", "source_kind", "records_before", content.alias("content")
    )


def _align_to_record_boundaries(ranges: DataFrame) -> DataFrame:
    """Move range boundaries out of multiline quoted fields and count the records before each range.

    A range's initial quote state is unknown when it is read, so it is summarized for both cases.
    The summaries, one row per range, are then used to resolve the actual state.
    """

    def ends_inside_quotes(records_column: str) -> Column:
        return (
            try_element_at(records_column, lit(-1))
            .rlike(_WELL_FORMED)
            .eqNullSafe(False)
        )

    cases = named(
        outside=_split_records("content"),
        inside=_split_records(_content_with_opening_quote()),
    )
    summary = named(
        from_outside=ends_inside_quotes("outside"),
        from_inside=ends_inside_quotes("inside"),
        n_outside="size(outside)",
        n_inside="size(inside) - 1",
        next_record="offset + length(inside[0])",
    )
    summaries = (
        with_whole_lines(ranges).select("*", *cases).select(*ranges.columns, *summary)
    )
    window_prefix = "OVER (PARTITION BY location ORDER BY start"
    resolved_ranges = (
        _with_quote_states(summaries)
        .withColumn("n_records", expr("if(starts_inside, n_inside, n_outside)"))
        .selectExpr(
            "*",
            f"sum(n_records) {window_prefix}) - n_records AS records_before",
            "start = 0 AND max(n_records) OVER (PARTITION BY location) = 0 AS opens_blank_file",
            f"first(ends_inside) {window_prefix} DESC) AS never_closes",
        )
    )
    # An unclosed quote would turn the rest of the file into one record. The file is rejected
    # anyway, so its ranges keep their original boundaries and are only scanned for errors.
    return (
        resolved_ranges.withColumn("reopens", expr("never_closes AND starts_inside"))
        .filter("n_records > 0 OR reopens OR opens_blank_file")
        .withColumn(
            "begin", expr("if(starts_inside AND NOT reopens, next_record, start)")
        )
        .withColumn("end", expr(f"coalesce(lead(begin) {window_prefix}), size_bytes)"))
        .selectExpr(
            *_FILE, "begin AS start", "end AS stop", "records_before", "reopens"
        )
    )


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` by propagating the quote state across ranges.

    ``from_outside`` and ``from_inside`` give a range's final state for each initial state. A range
    preserves, toggles or resets the state, so only the last reset and the toggles after it matter.
    """
    file_window = Window.partitionBy("location").orderBy("start")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        ranges.withColumn(
            "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(last_reset, lit(False)) != flipped)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
    )


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse lines into arrays of unquoted ``cells`` (null if empty), with errors in ``problem``."""
    line = col("line")
    remapped = translate(line, "".join(_REMAPPED), "".join(_REMAPPED.values()))
    has_quotes = line.contains('"')
    parse_error = (
        when(line.isNull(), "empty_file")
        .when(line.rlike(f"[{_UNDEFINED}]"), "undefined_byte")
        .when(has_quotes & ~line.rlike(_WELL_FORMED), "unclosed_quote")
    )
    decoded = lines.withColumns(
        {
            "problem": parse_error,
            "line": when(line.rlike(r"[\x80-\x9f]"), remapped).otherwise(line),
        }
    )
    quoted_fields = regexp_extract_all(
        concat(lit(";"), line), lit(rf"\G;({_FIELD})"), 1
    )
    fields = when(has_quotes, transform(quoted_fields, _unquote)).otherwise(
        split(line, ";")
    )
    return decoded.select(
        "file_path",
        "source_kind",
        "row_no",
        *named(
            cells=transform(fields, lambda cell: when(cell != "", cell)),
            cell_types="cast(NULL AS array<string>)",
        ),
        "problem",
    )


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
    trailing_text = regexp_replace(field, rf"\A{_QUOTED}", "")
    content = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return when(field.startswith('"'), content).otherwise(field)
