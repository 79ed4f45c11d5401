"""List delivered files as a DataFrame and build the inventory of a run's input files.

A file's content is either inline, in ``file_bytes``, or on storage, at its ``location``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from callcycle.functions import paths
from callcycle.relational import first_per_key, named, union_by_name
from callcycle.sources.landing import Landing
from callcycle.sources.layouts import INBOX_LAYOUTS, FileLayout
from callcycle.storage.files import list_files, with_md5
from callcycle.storage.scratch import keep

Reader = Callable[[DataFrame], DataFrame]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a folder laid out as ``branch/kind/name``, regardless of name or size.

    The schema matches ``inbox_files``, with ``location`` and ``size_bytes`` instead of the bytes.
    Timestamps are in UTC. The listing is materialized eagerly so all steps see the same files.
    """
    kind = expr("split_part(file_path, '/', 2)")
    return keep(
        list_files(spark, str(folder)).withColumn("source_kind", kind),
        "delivered_files",
    )


def read_contents(
    files: DataFrame, inline_reader: Reader, storage_reader: Reader
) -> DataFrame:
    """Dispatch each file to the inline or storage reader and union the results."""
    if "location" not in files.columns:
        return inline_reader(files)
    results = [storage_reader(files.filter("location IS NOT NULL").drop("file_bytes"))]
    if "file_bytes" in files.columns:
        results.append(inline_reader(files.filter("location IS NULL")))
    return union_by_name(results)


def read_inbox_files(landing: Landing) -> DataFrame:
    """Read the ``inbox_files`` table, or list the files under ``inbox/`` if it doesn't exist."""
    if landing.has("inbox_files"):
        return landing.read_for_parsing("inbox_files")
    return read_folder(landing.spark, f"{landing.folder}/inbox")


def read_inbox_with_supplement(landing: Landing) -> DataFrame:
    """Read the inbox files plus the first ``inbox_supplement`` row for each additional path."""
    files = read_inbox_files(landing)
    if not landing.has("inbox_supplement"):
        return files
    supplement = first_per_key(landing.read("inbox_supplement"), ["file_path"]).drop(
        "row_id"
    )
    return union_by_name(
        [files, supplement.join(files.select("file_path"), "file_path", "left_anti")]
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's path, source kind, size, modification time and full-content MD5."""

    def hash_inline_files(files: DataFrame) -> DataFrame:
        size_and_hash = named(
            size_bytes="bigint(length(file_bytes))", content_md5="md5(file_bytes)"
        )
        return files.select("file_path", "source_kind", "modified_at", *size_and_hash)

    hashed = read_contents(files, hash_inline_files, with_md5)
    return hashed.select(
        "file_path", "source_kind", "size_bytes", "modified_at", "content_md5"
    )


def filter_eligible(
    files: DataFrame, layouts: Mapping[str, FileLayout] = INBOX_LAYOUTS
) -> DataFrame:
    """Keep non-lock files with an expected extension that are directly in their kind's folder."""
    in_folder = files.filter("size(split(file_path, '/')) = 3")
    return in_folder.filter(_has_format(layouts) & ~paths.is_lock_file("file_path"))


def classify_files(files: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Set ``source_kind`` to each file's layout key and ``left_out`` to any exclusion reason.

    Billing exports share a source kind and are distinguished by exact file name.
    """
    is_billing = col("source_kind") == "sellin"
    billing_kind = expr(r"'sellin/' || regexp_extract(file_path, r'([^/]*)\.\w+\z', 1)")
    classified = files.withColumns(
        {
            "in_place": paths.is_in_expected_folder(
                "file_path", may_have_month=is_billing
            ),
            "source_kind": when(is_billing, billing_kind).otherwise(col("source_kind")),
        }
    )
    exclusion_reason = (
        when(paths.is_lock_file("file_path"), "lock_file")
        .when(~_has_format(layouts), "unknown_file")
        .when(~col("in_place"), "misplaced")
    )
    return classified.withColumn("left_out", exclusion_reason).drop("in_place")


def _has_format(layouts: Mapping[str, FileLayout]) -> Column:
    formats = [
        kind + ext for kind, layout in layouts.items() for ext in layout.extensions
    ]
    file_format = expr(r"source_kind || regexp_extract(file_path, r'\.[^./]*\z', 0)")
    return col("source_kind").isin(list(layouts)) & file_format.isin(formats)


def build_inventory(files: DataFrame) -> DataFrame:
    """List eligible files, even empty or corrupt ones, with size, timestamp and content hash."""
    return fingerprint_files(filter_eligible(files))
