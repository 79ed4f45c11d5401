"""Recommended Spark session settings and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only: results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full refresh compiles several hundred stages; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM won't JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Adaptive execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "callcycle") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, leaving master and resources unset."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use the cores that a large one leaves idle. If an action fails, its error
    is raised after all have finished, so no writes are in progress when the caller handles it.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
