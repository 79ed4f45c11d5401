"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from callcycle.relational import coalesce_if_small
from callcycle.storage.folders import StoragePath

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    with _lock:
        root = _get_scratch_root(spark)
        if root not in _application_folders:
            app_dir = f"{root.rstrip('/')}/callcycle-{uuid.uuid4().hex}"
            StoragePath(spark, app_dir).make_temporary_folder()
            _application_folders[root] = app_dir
    return f"{_scoped_folder.get() or _application_folders[root]}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Required for long-running jobs."""
    scoped_dir = new_scratch_path(spark, "passing")
    token = _scoped_folder.set(scoped_dir)
    try:
        with StoragePath(spark, scoped_dir).passing_folder():
            yield
    finally:
        _scoped_folder.reset(token)


def keep(rows: DataFrame, purpose: str = "table") -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and return a scan of it.

    Unlike caching, this survives executor loss, truncates the lineage, lets each reader prune
    columns, and gives Spark accurate size statistics for choosing join strategies.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    # Dictionary encoding slows the write and makes a table look far smaller than it is in memory.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compact(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a widely reused table with :func:`keep`, coalesced to one partition if small."""
    return coalesce_if_small(keep(rows, purpose))


def materialize_compressed(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize like :func:`keep`, but minimize the storage used by long, repetitive strings.

    File size understates the table's in-memory size, so don't use it as the lookup side of a join.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode all tasks run in this process, so they share the local file system.
    return Path(tempfile.gettempdir()).as_uri()
