"""DataFrame helpers shared across operators."""

from __future__ import annotations

import time
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callcycle.session import get_shuffle_partitions

MONEY = "decimal(28,4)"
_BYTES_WORTH_A_TASK = 256 << 10
_GROUPS_PER_PARTITION = 64
_OBSERVATION_SECONDS = 20
_MONTHS: WeakKeyDictionary[DataFrame, dict[str, list[str]]] = WeakKeyDictionary()


def named(**columns: Column | str) -> list[Column]:
    """Alias columns or SQL expressions with the given names, for ``select`` and ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def money_sum(amount: str, where: str | None = None) -> str:
    """Return a SQL expression for the exact sum of an amount, defaulting to 0 for no values."""
    sum_expr = f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    return f"cast(coalesce({sum_expr}, 0) AS {MONEY})"


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware hash of the columns, widened so its sum over a table can't overflow.

    That sum is an order-independent checksum of the table.
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(f"cast(xxhash64({hash_args}) AS decimal(28,0))")


class ObservedMetrics:
    """Aggregate metrics collected while ``rows`` is written, without an extra Spark job.

    No shuffle may follow the observation: Spark counts each task in a job's final stage exactly
    once, but double-counts an earlier stage that is rerun after an executor is lost.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column | str):
        self._observation = Observation()
        self._source = rows
        self._aggregates = named(**aggregates)
        self.rows = rows.observe(self._observation, *self._aggregates)

    def values(self) -> dict:
        """Return the metrics by name. Call this after the write has finished.

        Spark drops the observation when it prunes an empty part of the plan, and an overloaded
        event queue may lose it. In either case, fall back to computing the aggregates directly.
        """
        java_observation = self._observation._jo
        deadline = time.monotonic() + _OBSERVATION_SECONDS
        while (
            not (is_completed := java_observation.future().isCompleted())
            and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        if is_completed and java_observation.getRow().length():
            return self._observation.get
        return self._source.agg(*self._aggregates).first().asDict()


def sum_measures(
    rows: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum ``measures``, a mapping of column name to SQL type, per group. Null sums become 0."""
    sum_exprs = {
        name: f"cast(coalesce(sum({name}), 0) AS {sql_type})"
        for name, sql_type in measures.items()
    }
    return rows.groupBy(*group_cols).agg(*named(**sum_exprs))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds it in the plan, so reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_df(rows: DataFrame, distinct: bool = False) -> DataFrame:
    """Collect a small, calendar-sized DataFrame into a local one, so reuse triggers no job."""
    collected = dict.fromkeys(rows.collect()) if distinct else rows.collect()
    return create_local_df(rows.sparkSession, collected, rows.schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``row_id``.

    Spark pushes the rank filter down into every map task, so even a heavily skewed key shuffles
    only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy("row_id"))
    return (
        rows.withColumn("rank_in_key", rank)
        .where("rank_in_key = 1")
        .drop("rank_in_key")
    )


def coalesce_if_small(scan: DataFrame) -> DataFrame:
    """Coalesce a file scan to one partition if it is small enough for a single task.

    Spark otherwise schedules a task for even the smallest file. It also skips shuffles for data
    known to be in one partition, which eliminates most jobs on small tables.
    """
    size_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return scan.coalesce(1) if size_bytes < _BYTES_WORTH_A_TASK else scan


def colocate_groups(rows: DataFrame, *group_cols: str, n_groups: int = 0) -> DataFrame:
    """Colocate each group in one partition, unless it is so large that Spark splits it.

    Small inputs are coalesced to a single partition instead, which avoids a shuffle.
    """
    return (
        rows.coalesce(1)
        if fits_single_task(rows)
        else rebalance_by_group(rows, group_cols, n_groups)
    )


def rebalance_by_group(
    rows: DataFrame, group_cols: Sequence[str], n_groups: int = 0
) -> DataFrame:
    """Rebalance rows by group, scaling the partition count with the number of groups.

    When Spark splits a large partition, it splits every group in it. With a fixed partition count,
    the number of group fragments, and of output files, would grow quadratically with the data.
    """
    n_partitions = n_groups // _GROUPS_PER_PARTITION
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        return rows.hint("rebalance", n_partitions, *group_cols)
    return rows.hint("rebalance", *group_cols)


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare a freshly aggregated lookup for a join whose other side may have a skewed key.

    Adaptive execution can only split a skewed join that reads both sides directly from a shuffle,
    and an aggregate on the join key would be fused into the join's stage. Rebalancing adds a stage
    boundary, which also gives Spark the lookup's actual size in case it can be broadcast. A lookup
    with small inputs is returned unchanged, since Spark already plans to broadcast it.
    """
    threshold_bytes = min(
        lookup.sparkSession._jconf.autoBroadcastJoinThreshold(), _BYTES_WORTH_A_TASK
    )
    return (
        lookup
        if _is_input_smaller_than(lookup, threshold_bytes)
        else lookup.hint("rebalance")
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a materialized table is below the auto-broadcast join threshold."""
    return _is_input_smaller_than(
        lookup, lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether a DataFrame's inputs are small enough for a single task."""
    return _is_input_smaller_than(rows, _BYTES_WORTH_A_TASK)


def _is_input_smaller_than(rows: DataFrame, n_bytes: int) -> bool:
    """Return whether plan statistics put a DataFrame's total input size below ``n_bytes``."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while n_bytes > 0 and scans.hasNext():
        n_bytes -= scans.next().stats().sizeInBytes()
    return n_bytes > 0


def get_distinct_months(rows: DataFrame, where: str = "true") -> list[str]:
    """Return the distinct months, cached per DataFrame and filter. They are few enough to collect."""
    cache = _MONTHS.setdefault(rows, {})
    if where not in cache:
        months = rows.where(where).select("month")
        collected = (months if rows.isLocal() else months.distinct()).collect()
        cache[where] = sorted({month for (month,) in collected} - {None})
    return cache[where]


def with_known_months(rows: DataFrame, months: Iterable[str]) -> DataFrame:
    """Return ``rows`` after caching its months, so :func:`get_distinct_months` can skip the scan."""
    _MONTHS.setdefault(rows, {})["true"] = sorted(months)
    return rows


def of_months(rows: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter rows to the given months."""
    return rows.where(col("month").isin(sorted(months)))


def is_month_of(other: DataFrame, where: str = "true") -> Column:
    """Return a predicate matching the months in ``other``. Unlike a join, it prunes partitions."""
    return col("month").isin(get_distinct_months(other, where))


def filter_to_months_of(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Filter rows to the months present in ``other``."""
    return rows.where(is_month_of(other))
