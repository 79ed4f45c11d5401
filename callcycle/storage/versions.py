"""Versioned outputs that are replaced atomically and never overwritten in place.

Each run writes a new numbered directory and commits it with a marker file. Readers use the latest
committed version, so they never see partial results and an interrupted run needs no cleanup.
An output supports one writer at a time. Nothing is ever deleted. The latest version may reference
older data via ``carried``, so only delete versions listed by :mod:`callcycle.storage.retention`.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callcycle.relational import (
    coalesce_if_small,
    colocate_groups,
    is_broadcastable,
    create_local_df,
    union_by_name,
)
from callcycle.storage.folders import StoragePath

_COMMIT_MARKER = "_COMMITTED.json"
_WHOLE, _MONTH = "", "month="
_VERSION_FOLDER_PATTERN = re.compile(r"version=([0-9]+)")


@dataclass
class Version:
    """One run's directory of named tables and exports, with metadata saved in its commit marker.

    ``carried`` maps each table's unchanged partitions to the earlier versions that store them.
    ``links`` records the snapshot of each :class:`~callcycle.storage.linked.LinkedTable`.
    """

    spark: SparkSession
    root: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    carried: dict[str, dict[str, int]] = field(default_factory=dict)
    links: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Version | None:
        """Return the committed version at ``path``, or ``None`` if there isn't one."""
        root, _, name = path.rpartition("/")
        match = _VERSION_FOLDER_PATTERN.fullmatch(name)
        return match and VersionStore(spark, root or ".").get(int(match[1]))

    @property
    def path(self) -> str:
        """The version's directory."""
        return f"{self.root}/version={self.number}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        n_folders: int = 0,
        gather: bool = True,
    ) -> None:
        """Write a table as zstd-compressed Parquet.

        Rows are first colocated by partition, to avoid a small file per task in every directory.
        Spark splits oversized partitions. There are few enough months that each task of a large
        table can fill a file per month, so only small tables are colocated by month.

        Args:
            n_folders: Approximate number of partition directories, if it grows with the data.
            gather: Set to False if the rows are already colocated by partition.
        """
        if list(partition_by) == ["month"]:
            gather = gather and is_broadcastable(rows)
        if partition_by and gather:
            rows = colocate_groups(rows, *partition_by, n_groups=n_folders)
        writer = rows.write.mode("append").partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{name}", compression="zstd")
        self.schemas[name] = rows.schema.jsonValue()

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with, even if it is empty."""
        schema = StructType.fromJson(self.schemas[name])
        partitions_by_path = defaultdict(list)
        for partition, number in self.carried.get(name, {}).items():
            partitions_by_path[self._table_path(name, number)].append(partition)
        if (
            name not in self.carried
            or StoragePath(self.spark, f"{self.path}/{name}").exists()
        ):
            partitions_by_path[f"{self.path}/{name}"].append(_WHOLE)
        scans = [
            self.spark.read.load(
                [f"{base}/{p}" for p in subdirs], "parquet", schema, basePath=base
            )
            for base, subdirs in partitions_by_path.items()
        ]
        df = (
            coalesce_if_small(union_by_name(scans))
            if scans
            else create_local_df(self.spark, [], schema)
        )
        return df.select(schema.names)

    def carry_over(
        self, name: str, previous: Version, months: Iterable[str] | None = None
    ) -> None:
        """Reference an earlier version's table, or selected month partitions, without copying."""
        self.schemas.setdefault(name, previous.schemas[name])
        requested = (
            {_WHOLE} if months is None else {f"{_MONTH}{month}" for month in months}
        )
        versions = previous._holders(name)
        self.carried[name] = {
            p: versions[p] for p in sorted(requested & versions.keys())
        }

    def folders(self, name: str) -> dict[str | None, str]:
        """Map each month of a table to its directory. An unpartitioned table has key ``None``."""
        return {
            subdir.removeprefix(_MONTH)
            or None: f"{self._table_path(name, n)}/{subdir}".rstrip("/")
            for subdir, n in self._holders(name).items()
        }

    def _holders(self, name: str) -> dict[str, int]:
        children = StoragePath(self.spark, f"{self.path}/{name}").child_names()
        written_partitions = [child for child in children if child.startswith(_MONTH)]
        written_partitions += [_WHOLE] * any(
            child.startswith("part-") for child in children
        )
        return self.carried.get(name, {}) | dict.fromkeys(
            written_partitions, self.number
        )

    def _table_path(self, name: str, number: int) -> str:
        return f"{self.root}/version={number}/{name}"


class VersionStore:
    """Manages the numbered versions under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def get(self, number: int) -> Version | None:
        """Return the version with this number, or ``None`` if it wasn't committed."""
        marker = StoragePath(
            self.spark, f"{self.root}/version={number}/{_COMMIT_MARKER}"
        )
        if not marker.exists():
            return None
        return Version(self.spark, self.root, number, **json.loads(marker.read_text()))

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there isn't one."""
        return next(filter(None, map(self.get, reversed(self.numbers()))), None)

    def committed(self) -> list[Version]:
        """Return all committed versions still in storage, oldest first."""
        return list(filter(None, map(self.get, self.numbers())))

    @contextmanager
    def new(self, **notes: Any) -> Iterator[Version]:
        """Create a version and commit it if the context exits without an error."""
        version = Version(
            self.spark, self.root, max(self.numbers(), default=0) + 1, notes
        )
        StoragePath(self.spark, version.path).make_folder()
        yield version
        metadata = {
            key: getattr(version, key)
            for key in ("notes", "schemas", "carried", "links")
        }
        StoragePath(self.spark, f"{version.path}/{_COMMIT_MARKER}").write_text(
            json.dumps(metadata, default=str)
        )

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order, including uncommitted ones."""
        names = StoragePath(self.spark, self.root).child_names()
        return sorted(
            int(match[1])
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, names)
            if match
        )
