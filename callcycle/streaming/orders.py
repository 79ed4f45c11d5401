"""Track each order's latest state as successive cumulative extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callcycle.functions import flags
from callcycle.operators import ingest
from callcycle.relational import named
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.storage.tables import MicroBatch, MergeOnReadTable
from callcycle.streaming import runner


def get_latest_orders(orders_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest version of each order, with its first status and version count.

    Superseded extracts count as earlier versions. Ingestion order comes from ``row_id``, so the
    result is the same for a static table and for an out-of-order stream.
    """
    versions_df = ingest.filter_usable_rows(ingest.ORDERS.parse(orders_df, rules))
    agg_exprs = named(
        latest="max(struct(row_id, store_id, issue_date, order_status, order_total))",
        first_status="min_by(order_status, row_id)",
        n_versions="count(*)",
    )
    aggregated_df = versions_df.groupBy("order_id").agg(*agg_exprs)
    df = aggregated_df.select("order_id", "latest.*", "first_status", "n_versions")
    *columns, first_status, n_versions = df.columns
    return df.select(
        *columns, flags.is_valid_order(rules).alias("valid"), first_status, n_versions
    )


class OrderStream:
    """Maintains ``orders``. Each micro-batch upserts only the orders that have a new version."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._folder, self._rules = folder, rules
        self.orders = MergeOnReadTable(spark, f"{folder}/orders", key=["order_id"])

    def start(
        self, orders_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw order rows."""
        updates_df = get_latest_orders(orders_df, self._rules)
        return runner.start(updates_df, self._apply, self._folder, interval)

    def _apply(self, updates_df: DataFrame, batch: MicroBatch) -> None:
        self.orders.replace(updates_df, batch=batch)
