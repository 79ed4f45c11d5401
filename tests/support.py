"""Test helpers for comparing results and overriding Spark session config."""

import io
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from callcycle.storage.folders import StoragePath


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(query: str, landing_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a landing directory."""
    with duckdb.connect() as conn:
        for path in Path(landing_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{parquet_glob}'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in non_float_cols])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def rows(df: DataFrame, columns: str = "") -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    selected_df = df.select(columns.split() or df.columns)
    records = sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] for row in records] if len(selected_df.columns) == 1 else records


def assert_row(df: DataFrame, where: str, **expected: object) -> None:
    """Assert that exactly one row matches the filter and that it has the expected values."""
    assert [row.asDict() for row in df.filter(where).select(*expected).collect()] == [
        expected
    ]


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time, to detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def read_text_lines(directory: Path | str) -> list[str]:
    """Read all lines from a directory's part files, in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]


@contextmanager
def started_ahead(
    request, test_name: str, run: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run`` to a thread pool for each selected case of a parametrized test.

    A small query leaves most cores idle, so this is much faster than running the cases serially.
    Yields futures keyed by each case's parameter values, in the order of ``run``'s signature.
    """
    cases = [
        tuple(test.callspec.params[name] for name in signature(run).parameters)
        for test in request.session.items
        if test.originalname == test_name
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {case: pool.submit(run, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group_id)


def collect_json_rows(df: DataFrame) -> list[str]:
    """Collect rows as sorted JSON strings so that any column type, even nested, can be compared."""
    return rows(df.selectExpr("to_json(struct(*)) AS row"))


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failing before it completes."""


@contextmanager
def stopping_before_commit(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before committing to a path containing ``path_part``."""
    original_write_text = StoragePath.write_text

    def failing_write_text(location: StoragePath, content: str) -> None:
        if path_part in location.qualified():
            raise SimulatedFailure("stopped before the commit")
        original_write_text(location, content)

    with patch.object(StoragePath, "write_text", failing_write_text):
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException),
            match="stopped before the commit",
        ):
            yield


@contextmanager
def parquet_writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written as Parquet in the block, keyed by output path."""
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_dfs[path] = writer._df
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return n_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
