"""WARC format support: build and parse headers, and read and write files.

A record consists of its *head* (the WARC header and any HTTP header, including their trailing blank
lines), its payload, and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    replace,
    substring,
    substring_index,
    translate,
)

from callcycle.storage.files import for_each_row, list_files, open_file, storage_of
from callcycle.storage.folders import StoragePath

CRLF = "\r\n"
BLANK_LINE = CRLF * 2
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base-32 alphabet used by Spark's conv(), and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
# Marker, checksum and temporary files that Spark and this module write next to the data files.
_IGNORED_FILE_PATTERN = r"(\A|/)(_SUCCESS|\.[^/]*\.(crc|draft))\z"


def build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header with its trailing blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(BLANK_LINE))


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a field's value from the WARC header of a record or head; null if it is absent."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    value = regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def encode_target_uri(url: Column) -> Column:
    """Percent-encode spaces, tabs and line breaks so that a URL is safe to use in a header."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to the upper-case Base32 encoding used for WARC digests."""
    hex_chunks = (substring(sha1_hex, start, 10) for start in range(1, 41, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def write_files(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new folder, as one WARC file per non-empty partition.

    With ``"gzip"``, files end in ``.warc.gz`` and each record is a separate gzip member, so a
    reader can start at any record's offset. With ``"none"`` they are plain ``.warc`` files. Each
    file appears complete and exactly once, even if its task is retried. ``_SUCCESS`` is written
    last.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"compression must be 'gzip' or 'none', not {compression!r}")
    target = StoragePath(records.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    location = target.qualified()
    use_gzip = compression == "gzip"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_bytes = (record.as_py() for batch in batches for record in batch[0])
        if (first_record := next(record_bytes, None)) is None:
            return
        task, (filesystem, path) = TaskContext.get(), storage_of(location)
        file_name = f"part-{task.partitionId():05}.warc{'.gz' * use_gzip}"
        temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}.draft"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], record_bytes):
                stream.write(
                    gzip.compress(record, compresslevel=6, mtime=0)
                    if use_gzip
                    else record
                )
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name]})

    records.select("record").dropna().mapInArrow(write_partition, "file string").count()
    StoragePath(records.sparkSession, f"{folder}/_SUCCESS").write_text("")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``path``, ``head`` and ``payload`` from a folder's plain or gzipped files.

    A corrupt file yields the records before the corruption, then one row with the error message in
    ``problem`` and no record. Each file is streamed by a single task and may be of any size.
    """
    files = list_files(spark, folder).filter(
        ~col("file_path").rlike(_IGNORED_FILE_PATTERN)
    )
    record_schema = "head binary, payload binary, problem string"
    return for_each_row(
        files.selectExpr("location AS path"), _read_file_records, record_schema
    )


def _read_file_records(file: dict) -> Iterator[dict]:
    """Yield a file's records. Storage errors do not indicate corruption, so they fail the task."""
    with io.BufferedReader(open_file(file["path"])) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader)
            if reader.peek(2)[:2] == b"\x1f\x8b"
            else reader
        )
        try:
            while first_line := stream.readline():
                yield _read_record(first_line, stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"problem": str(error)}


def _read_record(first_line: bytes, stream: BinaryIO) -> dict[str, bytes]:
    blank_line, head = BLANK_LINE.encode(), first_line
    if not head.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with a WARC version")
    while not head.endswith(blank_line) and (line := stream.readline()):
        head += line
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(head)):
        raise ValueError("a record has no Content-Length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(blank_line)) != blank_line:
        raise ValueError("a record is cut off or longer than its Content-Length")
    http_header, separator, payload = block.partition(blank_line)
    if separator and _HTTP_CONTENT_TYPE_PATTERN.search(head):
        return {"head": head + http_header + separator, "payload": payload}
    return {"head": head, "payload": block}
