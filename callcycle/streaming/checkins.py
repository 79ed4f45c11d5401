"""Stream check-ins into staged events, daily activity counts and a visit table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from callcycle.operators import ingest, parsing
from callcycle.operators.visits import build_store_visits
from callcycle.plans.incremental import visit_table
from callcycle.relational import first_per_key, named, prepare_for_skew_join
from callcycle.rules import CHECKIN, CHECKOUT, DEFAULT_RULES, Rules
from callcycle.session import run_concurrently
from callcycle.storage.tables import MicroBatch, MergeOnReadTable
from callcycle.streaming import runner

# Month partition value for rows without a parseable timestamp.
_UNDATED_PARTITION = "none"


def aggregate_daily_activity(events_df: DataFrame) -> DataFrame:
    """Return daily event counts by kind, distinct login and store counts, and last event time."""
    return events_df.groupBy("event_date").agg(
        *named(
            n_checkins=f"count_if(kind = '{CHECKIN}')",
            n_checkouts=f"count_if(kind = '{CHECKOUT}')",
            n_logins="count(DISTINCT login)",
            n_stores="count(DISTINCT store_id)",
            last_event="max(ts)",
        )
    )


class CheckinIngest:
    """Continuously stages check-ins into ``events`` and ``quarantine``, and updates ``activity``.

    To drop duplicates however late they arrive, a table stores a 32-byte digest of every row seen.
    Duplicates share a timestamp, so a micro-batch reads only the digests for its own months, and
    none are loaded on restart. Events are likewise read back only for the dates in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self.events = MergeOnReadTable(
            spark, f"{folder}/events", partition_by=["event_date"]
        )
        self._seen = MergeOnReadTable(spark, f"{folder}/seen", partition_by=["month"])
        self.quarantine = MergeOnReadTable(spark, f"{folder}/quarantine")
        self.activity = MergeOnReadTable(
            spark, f"{folder}/activity", key=["event_date"]
        )

    def start(
        self, checkins_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw check-in rows."""
        raw_df = ingest.CHECKINS.in_force(checkins_df)
        raw_cells = ingest.CHECKINS.raw_cells()
        parsed_df = parsing.parse_checkins(raw_df, self._rules, raw_cells=raw_cells)
        rejected_cells = when(
            col("outcome").isin(*parsing.REJECT_REASONS), col("raw_cells")
        )
        df = parsed_df.withColumn("raw_cells", rejected_cells).fillna(
            _UNDATED_PARTITION, "month"
        )
        return runner.start(df, self._apply, self._folder, interval)

    def _unseen(self, batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate rows within the micro-batch and against earlier ones. Safe on replay."""
        deduped_df = first_per_key(batch_df, ["line_digest"])
        if not self._seen.version():
            return deduped_df
        seen_df = self._seen.read_partitions(batch_df).filter(
            col("batch") < batch.number
        )
        return deduped_df.join(seen_df, "line_digest", "left_anti")

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.number > 0 and not self._seen.version():
            raise RuntimeError(
                f"{self._folder} has no table of seen lines; start in a new folder"
            )
        with runner.cached(self._unseen(batch_df, batch)) as new_df:
            self._stage(new_df, batch)

    def _stage(self, new_df: DataFrame, batch: MicroBatch) -> None:
        digests_df = new_df.selectExpr(
            "line_digest", "month", f"{batch.number}L AS batch"
        )
        accepted_df = ingest.filter_usable_rows(new_df).drop(
            "outcome", "line_digest", "raw_cells"
        )
        rejected_df = ingest.filter_invalid_rows(new_df).selectExpr(
            "row_id", "source_file", "outcome AS reason", "raw_cells"
        )

        def write_events_and_activity() -> None:
            self.events.append(accepted_df, batch)
            # Distinct counts aren't additive, so recompute every date that received new events.
            affected_events_df = self.events.read_partitions(accepted_df)
            self.activity.replace(
                aggregate_daily_activity(affected_events_df), batch=batch
            )

        write_quarantine = partial(self.quarantine.append, rejected_df, batch)
        write_digests = partial(self._seen.append, digests_df, batch)
        run_concurrently(
            self._spark, [write_events_and_activity, write_quarantine, write_digests]
        )


class VisitStream:
    """Maintains ``visits``. A visit that receives a new event is rebuilt from all its events.

    Events are paired by event time, not arrival order, so a late check-in can create or shorten a
    stay. Event history is therefore persisted, and each micro-batch reads only its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._folder, self._rules = folder, rules
        self._lines = MergeOnReadTable(
            spark, f"{folder}/lines", partition_by=["event_date"]
        )
        self.visits = visit_table(spark, f"{folder}/visits")

    def start(
        self, checkins_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw check-in rows, which may be out of order."""
        parsed_df = ingest.CHECKINS.parse(
            ingest.CHECKINS.in_force(checkins_df), self._rules
        )
        events_df = ingest.filter_usable_rows(parsed_df).select(
            "row_id",
            "line_digest",
            "login",
            "store_id",
            "ts",
            "kind",
            "event_date",
            "month",
        )
        return runner.start(events_df, self._apply, self._folder, interval)

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self._lines.append(batch_df, batch)
        keys_df = batch_df.select("store_id", "login", "event_date").distinct()
        history_df = self._lines.read_partitions(batch_df)
        affected_df = history_df.join(
            prepare_for_skew_join(keys_df), keys_df.columns, "left_semi"
        )
        with runner.cached(first_per_key(affected_df, ["line_digest"])) as events_df:
            self.visits.replace(build_store_visits(events_df, self._rules), batch=batch)
