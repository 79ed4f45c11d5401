"""The landing zone: one Parquet table of raw values per extract type."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callcycle.functions import paths
from callcycle.relational import (
    coalesce_if_small,
    create_local_df,
    named,
    row_hash,
    union_by_name,
)
from callcycle.storage.folders import StoragePath
from callcycle.storage.linked import LinkedTable
from callcycle.storage.versions import Version

log = logging.getLogger(__name__)

FILE_KEY = ["source_table", "source_file"]
_DECIMAL = "decimal(18,4)"
_LINEAGE = {"row_id": "bigint", "source_file": "string"}


def _column_types(names: str, **types: str) -> dict[str, str]:
    return {name: types.get(name, "string") for name in names.split()}


# Data columns of each extract. Its table also has row_id (ingestion order) and source_file.
EXTRACT_CELLS = {
    "checkin_log": _column_types(
        "login user_name event_time store_code store_name store_address city state_code"
        " event_kind event_note latitude longitude"
    ),
    "order_log": _column_types(
        "order_no store_code store_name purchase_order issue_date delivery_date shipping_status"
        " invoice_date order_status order_total quantity agent city state_code invoice_no tax_id"
        " gross_total avg_discount discount_total avg_net_price"
    ),
    "route_plan": _column_types(
        "supervisor rep_code rep_name store_code store_name channel planned_date city"
        " sales_prev sales_curr frequency_prev frequency_curr volume_prev volume_curr",
        planned_date="date",
    ),
    "rep_positions": _column_types(
        "rep_code login app_name closed_on", closed_on="date"
    ),
    "org_base": _column_types(
        "store_code n1_code n1_name n2_code n2_name n3_code n3_name n4_code n4_name"
    ),
    "store_registry": _column_types("store_code store_name"),
    "store_targets": _column_types(
        "store_code category period_text target_type amount", amount=_DECIMAL
    ),
    "sellin_summary": _column_types(
        "year_month store_code store_name banner city n1_label n2_label n3_label n4_label"
        " budget backlog revenue revenue_last_year",
        budget=_DECIMAL,
        backlog=_DECIMAL,
        revenue=_DECIMAL,
        revenue_last_year=_DECIMAL,
    ),
    "sellin_backlog": _column_types(
        "year_month order_no order_date store_code backlog",
        order_date="date",
        backlog=_DECIMAL,
    ),
    "sellin_invoices": _column_types(
        "year_month order_no order_date invoice_date store_code revenue",
        order_date="date",
        invoice_date="date",
        revenue=_DECIMAL,
    ),
}
_INBOX_FILE_COLUMNS = _column_types(
    "file_path source_kind modified_at file_bytes",
    modified_at="timestamp_ntz",
    file_bytes="binary",
)
COLUMNS = {
    **{table: _LINEAGE | columns for table, columns in EXTRACT_CELLS.items()},
    # Values in unmapped columns are kept as JSON because they also distinguish rows.
    "checkin_log": _LINEAGE | EXTRACT_CELLS["checkin_log"] | {"other_cells": "string"},
    "file_listing": _column_types(
        "row_id listed_at source_kind file_path size_bytes modified_at content_hash",
        row_id="bigint",
        listed_at="timestamp_ntz",
        size_bytes="bigint",
        modified_at="timestamp_ntz",
    ),
    "inbox_files": _INBOX_FILE_COLUMNS,
    "inbox_supplement": {"row_id": "bigint"} | _INBOX_FILE_COLUMNS,
}
# Landing tables of each optional source.
SIDE_TABLES = {
    "positions": ("rep_positions",),
    "hierarchy": ("org_base",),
    "registry": ("store_registry",),
    "targets": ("store_targets",),
    "billing": ("sellin_summary", "sellin_backlog", "sellin_invoices"),
}
# These tables are read as empty when they don't exist.
OPTIONAL_TABLES = frozenset({"file_listing", "inbox_supplement"}).union(
    *SIDE_TABLES.values()
)

# Compressed sizes: the minimum per task, and enough to keep a core busy without repartitioning.
_BYTES_WORTH_A_TASK = 256 * 1024
_BYTES_PER_CORE = 2 * 1024 * 1024


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a landing table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


class Landing:
    """Reader for a folder of ``<name>.parquet`` tables or a version written by ``land_files``.

    Args:
        withdrawn: ``FILE_KEY`` values of extracts to exclude, as if they had never been ingested.
    """

    def __init__(
        self, spark: SparkSession, folder: str, withdrawn: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._withdrawn = withdrawn

    @cached_property
    def _version(self) -> Version | None:
        version = Version.at(self.spark, self.folder)
        return version if version and version.links else None

    def settings(self) -> dict:
        """Return the layouts and reader version used to decode the files, if known."""
        return self._version.notes["built_with"] if self._version else {}

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        if self._is_linked(table):
            return f"{self._version.root}/{table}"
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether a table exists, even if it is empty."""
        return StoragePath(self.spark, self.path(table)).exists()

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read a table with its declared schema.

        Args:
            since: Pruning hint. Files with a lower ``stored_in`` aren't needed and may be skipped.
        """
        if self._is_linked(table):
            df = LinkedTable(self._version, table).read(since)
        elif table in OPTIONAL_TABLES and not self.has(table):
            log.warning("%s is absent and reads as empty", self.path(table))
            df = create_local_df(self.spark, [], get_schema_ddl(table))
        else:
            df = self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))
        if self._withdrawn is None or table not in EXTRACT_CELLS:
            return df
        withdrawn = self._withdrawn.filter(col("source_table") == table)
        return df.join(withdrawn, "source_file", "left_anti").select(df.columns)

    def listings(self) -> DataFrame:
        """Read the file listings of the delivery folders."""
        return coalesce_if_small(self.read("file_listing"))

    def live_files(self, tables: Sequence[str]) -> DataFrame:
        """Return the non-superseded extracts that have rows in ``tables``, with ``stored_in``.

        ``fingerprint`` changes whenever a landed value or row id does. ``land_files`` records it;
        tables written by other tools have no such metadata and must be scanned to compute it.
        """
        if self._version:
            landed = self._version.read("files").filter("landed_rows > 0")
            files = landed.withColumnRenamed("file_path", "source_file")
            if self._withdrawn is not None:
                files = files.join(self._withdrawn, FILE_KEY, "left_anti")
        else:
            hashes = union_by_name(
                self.read(table).select(
                    "source_file",
                    *named(source_table=lit(table), hash=row_hash(COLUMNS[table])),
                )
                for table in tables
            )
            aggregations = named(
                fingerprint="concat_ws(':', count(*), sum(hash))", stored_in="0"
            )
            files = hashes.groupBy(*FILE_KEY).agg(*aggregations)
        predicate = col("source_table").isin(list(tables)) & ~paths.is_superseded(
            "source_file"
        )
        return files.filter(predicate).select(*FILE_KEY, "fingerprint", "stored_in")

    def _is_linked(self, table: str) -> bool:
        return bool(self._version) and table in self._version.links

    def read_for_parsing(
        self,
        table: str,
        select: Callable[[DataFrame], DataFrame] = lambda df: df,
        since: int = 0,
    ) -> DataFrame:
        """Read a table's selected rows, repartitioning if it is too small for Spark to split.

        Parsing costs far more than reading, and a few megabytes of Parquet would otherwise be
        parsed by a single task. Larger tables are not shuffled.
        """
        df = select(coalesce_if_small(self.read(table, since)))
        location = StoragePath(self.spark, self.path(table))
        n_cores = self.spark.sparkContext.defaultParallelism
        max_bytes = n_cores * _BYTES_PER_CORE
        size_bytes = location.size(up_to=max_bytes) if location.exists() else 0
        n_partitions = min(n_cores, size_bytes // _BYTES_WORTH_A_TASK)
        if n_partitions < 2 or size_bytes == max_bytes:
            return df
        unique_column = next(iter(COLUMNS[table]))
        return df.repartition(n_partitions, unique_column)
