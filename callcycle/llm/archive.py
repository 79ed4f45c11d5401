"""A content-addressed web archive that reconstructs WARC records byte for byte.

Payloads are deduplicated and keyed by SHA-256. The raw record headers are stored in a separate,
small table, so counting, filtering and deduplicating records never shuffles a payload.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    md5,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    struct,
    trim,
    unhex,
    upper,
    when,
)

from callcycle.llm import warc
from callcycle.llm.text import null_to_empty
from callcycle.relational import named
from callcycle.session import get_shuffle_partitions
from callcycle.skew import HotKeys, salted_join
from callcycle.storage.folders import StoragePath
from callcycle.storage.scratch import keep

_MANIFEST = "_archive.json"
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# The WARC-Payload-Digest formats that can be verified, in upper case.
_SUPPORTED_DIGEST_PATTERN = r"\A(SHA1:|SHA256:[0-9A-F]{64}\z)"


@dataclass(frozen=True)
class Archive:
    """WARC records stored as a header table and a payload table.

    Attributes:
        heads: One row per record, with its ``head``, its payload's ``address``, ``holds_payload``
            (false for a revisit that only references the payload) and any ``problem``.
        payloads: One ``payload`` per ``address``.
    """

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def from_records(cls, records: DataFrame) -> Archive:
        """Archive existing records, such as the output of :func:`warc.read_files`, unmodified.

        Revisits are resolved to their original payloads. Declared SHA-1 and hex SHA-256 digests are
        verified; records that fail are still archived and are reported by :meth:`problems`. Rows
        with a null ``head`` are skipped and a null ``payload`` is treated as empty. Duplicate rows
        are kept, other columns are ignored, and empty input produces an empty archive.
        """
        payload = coalesce("payload", lit(b""))
        head = col("head")
        records = records.filter("head IS NOT NULL")
        is_revisit = lower(warc.extract_header_field(head, "WARC-Type")).eqNullSafe(
            "revisit"
        )
        metadata_cols = named(
            address=_content_address(payload),
            sha1=upper(sha1(payload)),
            holds_payload=~is_revisit | (length(payload) > 0),
            stated=upper(trim(warc.extract_header_field(head, "WARC-Payload-Digest"))),
            record_id=warc.extract_header_field(head, "WARC-Record-ID"),
            refers_to=warc.extract_header_field(head, "WARC-Refers-To"),
        )
        digests_sql = (
            "array('SHA1:' || base32, 'SHA1:' || sha1, 'SHA256:' || hex(address))"
        )
        metadata = (
            keep(records.select("head", *metadata_cols), "records")
            .withColumn("base32", warc.hex_to_base32(col("sha1")))
            .withColumn("content", expr(f"struct(address, {digests_sql} AS digests)"))
        )
        originals = metadata.filter("holds_payload")
        revisits = metadata.filter("NOT holds_payload")
        resolved = originals.unionByName(_resolve_revisits(revisits, originals))
        declared_digest = col("stated")
        is_mismatch = declared_digest.rlike(
            _SUPPORTED_DIGEST_PATTERN
        ) & ~array_contains("digests", declared_digest)
        problem = when(isnull("address"), "unresolved_revisit").when(
            is_mismatch, "wrong_digest"
        )
        heads = resolved.select("head", "holds_payload", "stated", "content.*").select(
            "head", "address", "holds_payload", problem.alias("problem")
        )
        return cls(heads, _deduplicate_payloads(records, payload))

    @classmethod
    def from_pages(
        cls, pages: DataFrame, crawled_at: datetime, min_revisit_bytes: int = 0
    ) -> Archive:
        """Build one record for each row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        smallest id becomes a response and the rest become revisits. Ties are broken by URL and null
        ids sort last. Null html is treated as empty, and a null URL as ``about:blank``. Duplicate
        rows produce duplicate records. Pages are never truncated, other columns are ignored, and
        empty input produces an empty archive.
        """
        payload = null_to_empty("html").cast("binary")
        metadata_cols = named(
            uri=warc.encode_target_uri(col("url")),
            address=_content_address(payload),
            sha1=sha1(payload),
            size=length(payload),
        )
        captures = keep(pages.select("page_id", *metadata_cols), "captures")
        joined = salted_join(
            captures, _get_first_captures(captures), ["address"], ["page_id", "uri"]
        )
        is_revisit = (_capture_struct() != col("first")) & (
            col("size") >= min_revisit_bytes
        )
        head = _build_record_head(
            is_revisit, f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        metadata_cols = named(holds_payload=~is_revisit, problem="string(NULL)")
        heads = joined.select(head.alias("head"), "address", *metadata_cols)
        return cls(heads, _deduplicate_payloads(pages, payload))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Archive:
        """Read an archive from a folder completed by :meth:`write`."""
        n_buckets = int(
            json.loads(StoragePath(spark, f"{folder}/{_MANIFEST}").read_text())[
                "buckets"
            ]
        )
        with _temporary_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} (address binary, payload binary) USING parquet"
                f" CLUSTERED BY (address) INTO {n_buckets} BUCKETS LOCATION :path",
                {"path": StoragePath(spark, f"{folder}/payloads").qualified()},
            )
            return cls(spark.read.parquet(f"{folder}/heads"), spark.table(table))

    def write(self, folder: str) -> None:
        """Write the archive to a new folder. The manifest is written last to mark completion.

        Payloads are bucketed by address, so joins shuffle only the headers, not the payloads.
        """
        spark = self.heads.sparkSession
        n_buckets = min(get_shuffle_partitions(spark), _MAX_BUCKETS)
        self.heads.write.parquet(f"{folder}/heads", compression="zstd")
        with _temporary_table(spark) as table:
            path = StoragePath(spark, f"{folder}/payloads").qualified()
            writer = self.payloads.write.bucketBy(n_buckets, "address")
            writer.saveAsTable(table, "parquet", path=path, compression="zstd")
        StoragePath(spark, f"{folder}/{_MANIFEST}").write_text(
            json.dumps({"buckets": n_buckets})
        )

    def records(self) -> DataFrame:
        """Reconstruct each ``record``, along with the full ``payload`` it contains or references.

        Every payload is rehashed, and the job fails if one is missing or doesn't match its address.
        Only unresolved revisits have a null payload. Records whose address is a hot key are spread
        across several tasks to avoid skew.
        """
        join_key = ["address"]
        hot_keys = HotKeys(self.heads, join_key)
        is_hot = hot_keys.contain(join_key)
        joined = self.heads.filter(~is_hot).join(self.payloads, join_key, "left")
        if hot_keys:
            hot_heads = self.heads.filter(is_hot)
            hot_payloads = self.payloads.filter(is_hot)
            joined = joined.unionByName(
                hot_keys.join(hot_heads, hot_payloads, join_key, ["head"], "left")
            )
        error_message = concat(lit("missing or damaged payload "), F.hex("address"))
        payload = col("payload")
        verified_payload = when(
            _content_address(payload).eqNullSafe(col("address")), payload
        )
        verified = joined.withColumn(
            "payload", verified_payload.otherwise(raise_error(error_message))
        )
        body = when(col("holds_payload"), payload).otherwise(lit(b""))
        record = concat("head", body, lit(warc.BLANK_LINE.encode()))
        return verified.select(record.alias("record"), "payload")

    def problems(self) -> DataFrame:
        """Return ``record_id`` and ``problem`` for each wrong digest or unresolved revisit."""
        record_id = warc.extract_header_field(col("head"), "WARC-Record-ID").alias(
            "record_id"
        )
        return self.heads.filter("problem IS NOT NULL").select(record_id, "problem")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id built by :meth:`Archive.from_pages`; otherwise null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _deduplicate_payloads(df: DataFrame, payload: Column) -> DataFrame:
    """Deduplicate payloads by address. Map-side aggregation shuffles each one once per task."""
    payloads = df.select(*named(address=_content_address(payload), payload=payload))
    return payloads.dropDuplicates(["address"])


def _resolve_revisits(revisits: DataFrame, originals: DataFrame) -> DataFrame:
    """Look up each revisit's ``content`` by digest, falling back to the referenced record id."""
    join_keys = {"stated": explode("content.digests"), "refers_to": col("record_id")}
    match_cols = [f"by_{key}" for key in join_keys]
    for (key, key_expr), match_col in zip(join_keys.items(), match_cols):
        grouped = originals.select(key_expr.alias(key), "content").groupBy(key)
        lookup = grouped.agg(F.min("content").alias(match_col))
        revisits = salted_join(revisits, lookup, [key], ["head"], "left")
    return revisits.withColumn("content", coalesce(*match_cols)).drop(*match_cols)


def _capture_struct() -> Column:
    return struct(isnull("page_id").alias("unnumbered"), "page_id", "uri")


def _get_first_captures(captures: DataFrame) -> DataFrame:
    """Return the first capture per address, failing if its captures differ in size or SHA-1."""
    fingerprint = struct("size", "sha1")
    error_message = concat(
        lit("different payloads share the address "), F.hex("address")
    )
    first_capture = when(
        F.min(fingerprint) == F.max(fingerprint), F.min(_capture_struct())
    )
    return captures.groupBy("address").agg(
        first_capture.otherwise(raise_error(error_message)).alias("first")
    )


def _build_record_id(capture: Column, date: str) -> Column:
    capture_hash = md5(concat_ws(" ", lit(date), capture["uri"], F.hex("address")))
    page_id = null_to_empty(capture["page_id"].cast("string"))
    return concat(lit("<urn:page:"), page_id, lit(":"), capture_hash, lit(">"))


def _build_record_head(is_revisit: Column, date: str) -> Column:
    size = col("size")
    first_capture = col("first")
    http_header = warc.build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(_capture_struct(), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), warc.hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, warc.IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id(first_capture, date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, first_capture["uri"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + when(is_revisit, 0).otherwise(size),
    }
    return concat(warc.build_header("WARC/1.1", fields), http_header).cast("binary")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

    The table is external, so dropping it on exit removes the catalog entry but not the files.
    """
    name = f"archive_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
