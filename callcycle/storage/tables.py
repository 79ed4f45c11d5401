"""A merge-on-read Parquet table that supports updates from incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from callcycle.relational import create_local_df
from callcycle.storage.folders import StoragePath
from callcycle.storage.scratch import keep
from callcycle.storage.versions import Version, VersionStore

# Write directly to the version directory so Spark reads its number as a partition column.
_ROWS_PATH = "."
CHANGES_PER_COMPACTION = 6


class MicroBatch(NamedTuple):
    """Identifies one micro-batch of a checkpointed stream."""

    stream_id: str
    number: int


class MergeOnReadTable:
    """A table stored as a base version plus the deltas committed since.

    Each delta is atomic and writes only the affected rows. ``key`` is the unit of replacement:
    a single visit, all rows of a file, or a branch's month. Compaction is tiered: every few
    versions at one level are merged into one at the next. Read and write amplification therefore
    grow only logarithmically with the number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        n_folders: int = 0,
    ):
        self.spark = spark
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._n_folders = n_folders
        self._versions = VersionStore(spark, root)

    def version(self) -> int | None:
        """Return the latest version number, or ``None`` if the table doesn't exist yet."""
        latest = self._latest()
        return latest.number if latest else None

    def read(self, since: int = 0) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame.

        Args:
            since: A version number. Rows last written before it may be omitted.
        """
        return _drop_tombstones(
            self._resolved([v for v in self._live_versions() if v.number >= since])
        )

    def read_partitions(self, filter_df: DataFrame) -> DataFrame:
        """Read only the month or date partitions whose values occur in ``filter_df``.

        Partition paths are given explicitly, so other partitions aren't even listed. A key must
        not move between partitions.
        """
        (column,) = self._partition_by
        values = ",".join(
            str(value) for (value,) in filter_df.select(column).distinct().collect()
        )
        return _drop_tombstones(
            self._resolved(self._live_versions(), f"/{column}={{{values}}}")
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._commit(_marked(rows, "add"), parent=None)

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, skipping the write if the micro-batch is already committed."""
        self._change(_marked(rows, "add"), batch)

    def replace(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        batch: MicroBatch | None = None,
        gather: bool = True,
    ) -> None:
        """Upsert ``rows``, removing all existing rows whose key is in ``rows`` or ``delete``.

        Args:
            gather: Set to False if the rows are already colocated by partition.
        """
        delta_df = _marked(rows, "replace")
        if delete is not None:
            tombstones_df = _marked(delete.select(self.key), "delete")
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._change(delta_df, batch, gather)

    def compact(self) -> None:
        """Compact the table into a new base, after which earlier versions are no longer read."""
        self.rewrite(self.read())

    def _change(
        self, rows: DataFrame, batch: MicroBatch | None, gather: bool = True
    ) -> None:
        last_batch = self._last_batch()
        if batch and last_batch:
            if batch.stream_id != last_batch.stream_id:
                raise RuntimeError(
                    f"{self._versions.root} was written by a stream with another checkpoint;"
                    " restore that checkpoint or start again in a new folder"
                )
            if batch.number <= last_batch.number:
                return
        self._commit(rows, self.version(), batch=batch, gather=gather)
        while to_compact := self._due_for_folding():
            compacted_df = self._resolved(to_compact)
            parent = to_compact[-1].notes["parent"]
            if parent is None:
                compacted_df = compacted_df.filter("effect != 'delete'")
            self._commit(compacted_df, parent, folds=to_compact[0].notes["folds"] + 1)

    def _commit(
        self,
        rows: DataFrame,
        parent: int | None,
        folds: int = 0,
        batch: MicroBatch | None = None,
        gather: bool = True,
    ) -> int:
        batch = batch or self._last_batch()
        with self._versions.new(parent=parent, folds=folds, batch=batch) as version:
            version.write(_ROWS_PATH, rows, self._partition_by, self._n_folders, gather)
        return version.number

    def _latest(self) -> Version | None:
        return self._versions.latest()

    def _last_batch(self) -> MicroBatch | None:
        latest = self._latest()
        return (
            MicroBatch(*latest.notes["batch"])
            if latest and latest.notes["batch"]
            else None
        )

    def _due_for_folding(self) -> list[Version]:
        live_versions = self._live_versions()
        tier = [
            v
            for v in live_versions
            if v.notes["folds"] == live_versions[0].notes["folds"]
        ]
        return live_versions[: len(tier)] if len(tier) >= CHANGES_PER_COMPACTION else []

    def _live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, from the newest back to the base."""
        if not (latest := self._latest()):
            raise FileNotFoundError(
                f"no table has been committed at {self._versions.root}"
            )
        live_versions = [latest]
        while parent := live_versions[-1].notes["parent"]:
            live_versions.append(self._versions.get(parent))
        return live_versions

    def _resolved(self, versions: list[Version], partition_glob: str = "") -> DataFrame:
        """Merge the versions' rows and tombstones, dropping those superseded by a later version."""
        schema = StructType.fromJson(versions[-1].schemas[_ROWS_PATH])
        columns = list(schema.names)
        root = self._versions.root
        pattern = f"{root}/version={{{','.join(str(v.number) for v in versions)}}}{partition_glob}"
        if not StoragePath(self.spark, pattern).has_matches():
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.option("basePath", root).schema(
            schema.add("version", "long")
        )
        df = reader.parquet(pattern)
        if self.key and len(versions) > 1:
            replaced_keys_df = (
                df.filter(f"version > {versions[-1].number} AND effect != 'add'")
                .groupBy(*self.key)
                .agg(F.max("version").alias("replaced_in"))
            )
            # Materialize the keys so Spark can broadcast them if small and avoid a table shuffle.
            df = df.join(keep(replaced_keys_df, "replaced_keys"), self.key, "left")
            df = df.filter("replaced_in IS NULL OR version >= replaced_in")
        return df.select(columns)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("effect != 'delete'").drop("effect")


def _marked(rows: DataFrame, effect: str) -> DataFrame:
    return rows.withColumn("effect", lit(effect))
