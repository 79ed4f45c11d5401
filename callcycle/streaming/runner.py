"""Read landing tables as streams, process micro-batches, and replay historical data."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from callcycle.relational import create_local_df
from callcycle.session import run_concurrently
from callcycle.sources.landing import Landing, get_schema_ddl
from callcycle.storage.folders import StoragePath
from callcycle.storage.scratch import passing_scratch, new_scratch_path
from callcycle.storage.tables import MicroBatch

REPLAY_BATCHES = 3
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's changes instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write and only feeds progress reports.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    table: str,
    input_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the given landing table."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(input_dir))


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a handler on each micro-batch, resuming from the checkpoint under ``base_dir``.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it processes
    the available data and stops. State is stored off-heap in RocksDB unless the session configures
    another state store provider.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{base_dir}/checkpoint"

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            StoragePath(spark, f"{checkpoint_dir}/metadata").read_text()
        )["id"]
        # A stateful query's micro-batch belongs to a session with AQE disabled. A union onto an
        # empty DataFrame moves it to the caller's session, where AQE handles skew and small files.
        with cached(rows), passing_scratch(spark):
            batch_handler(
                create_local_df(spark, [], rows.schema).union(rows),
                MicroBatch(stream_id, batch_id),
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _use_state_store_defaults(spark):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    with _query_start_lock:
        missing_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully materialize a DataFrame, then unpersist it on exit.

    A micro-batch must be fully evaluated even when its writes are skipped on replay, because
    evaluating it is what commits the stream's state.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def replay(
    landing: Landing,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a stream from full landing tables, in ingestion order.

    Each table is split into batches of consecutive ``row_id`` ranges, and the stream resumes from
    its checkpoint for each batch.

    Args:
        start_query: Takes one stream per table and starts a query that stops when caught up.
    """
    spark = landing.spark
    staging_dir = new_scratch_path(spark, "arrivals")

    def get_row_id_range(table: str) -> range:
        min_id, max_id = (
            landing.read(table).agg(F.min("row_id"), F.max("row_id")).first()
        )
        return range(0) if min_id is None else range(min_id, max_id + 1)

    def stage_batch(table: str, id_range: range, batch_index: int) -> None:
        span = id_range.stop - id_range.start
        low, high = (
            id_range.start + span * step // n_batches
            for step in (batch_index, batch_index + 1)
        )
        batch_df = landing.read_for_parsing(table).filter(
            col("row_id").between(low, high - 1)
        )
        batch_df.write.mode("append").parquet(f"{staging_dir}/{table}")

    id_ranges = run_concurrently(
        spark, (partial(get_row_id_range, table) for table in tables)
    )
    for batch_index in range(n_batches):
        run_concurrently(
            spark,
            (
                partial(stage_batch, *args, batch_index)
                for args in zip(tables, id_ranges)
            ),
        )
        streams = [
            read_landing_stream(spark, table, f"{staging_dir}/{table}")
            for table in tables
        ]
        start_query(*streams).awaitTermination()
