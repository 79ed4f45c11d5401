"""Staging run manifest: every live extract file and the action to take on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from callcycle.functions import paths
from callcycle.operators.ingest import Source
from callcycle.relational import ObservedMetrics, named, row_hash
from callcycle.sources.landing import FILE_KEY, Landing
from callcycle.storage.scratch import materialize_compact

ACTIONS = ("read", "reused", "dropped", "ignored")


class Manifest:
    """Diff of the given sources' landed files against the previous manifest, if any.

    Attributes:
        files: One row per file, with its ``fingerprint`` and its status in ``verdict``:
            ``current``, or for snapshot sources also ``older`` or ``bad_name``. The ``action`` is
            ``read`` or ``reused`` for current files, and ``dropped`` or ``ignored`` otherwise.
            Deleted files have an action but no fingerprint or status.
        actions: The number of files per action.
        touched: The sources with at least one added, changed or deleted file.
        digest: Checksum of all files currently present, independent of the previous manifest.
    """

    def __init__(
        self, landing: Landing, sources: Sequence[Source], earlier: DataFrame | None
    ):
        current_df = _with_file_status(
            landing.live_files([source.table for source in sources]), sources
        )
        if earlier is None:
            joined_df = current_df.selectExpr(
                "*", "string(NULL) old_fingerprint", "string(NULL) old_verdict"
            )
        else:
            previous_cols = named(old_fingerprint="fingerprint", old_verdict="verdict")
            previous_df = earlier.filter("verdict IS NOT NULL").select(
                *FILE_KEY, *previous_cols
            )
            joined_df = current_df.join(previous_df, FILE_KEY, "full")
        is_unchanged = "fingerprint <=> old_fingerprint AND verdict <=> old_verdict"
        action_expr = f"""CASE WHEN verdict = 'current' THEN if({is_unchanged}, 'reused', 'read')
                          WHEN old_verdict = 'current' THEN 'dropped' ELSE 'ignored' END"""
        metrics = ObservedMetrics(
            joined_df.select(
                *current_df.columns,
                *named(differs=f"NOT ({is_unchanged})", action=action_expr),
            ),
            touched="collect_set(if(differs, source_table, NULL))",
            digest=F.sum(
                when(isnotnull("verdict"), row_hash([*FILE_KEY, "fingerprint"]))
            ),
            **{name: f"count_if(action = '{name}')" for name in ACTIONS},
            **{
                table: f"min(if(action = 'read' AND source_table = '{table}', stored_in, NULL))"
                for table in (source.table for source in sources)
            },
        )
        self.files = materialize_compact(metrics.rows, "manifest")
        self._counts = metrics.values()
        self.actions = {
            name: self._counts[name] for name in ACTIONS if self._counts[name]
        }
        self.touched = [
            source for source in sources if source.table in self._counts["touched"]
        ]
        self.digest = str(self._counts["digest"] or 0)

    def differing(self, source: Source) -> DataFrame:
        """Return the source's added, changed or deleted files."""
        return self.files.filter(f"differs AND source_table = '{source.table}'")

    def stored_since(self, source: Source) -> int | None:
        """Return the earliest ``stored_in`` commit of the source's files to read, if any."""
        return self._counts[source.table]


def _with_file_status(files_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    snapshot_tables = [source.table for source in sources if source.is_snapshot]
    if not snapshot_tables:
        return files_df.withColumn("verdict", lit("current"))
    table = col("source_table")
    snapshot_date = paths.snapshot_date("source_file")
    metrics = ObservedMetrics(
        files_df,
        **{name: F.max(when(table == name, snapshot_date)) for name in snapshot_tables},
    )
    files_df = materialize_compact(metrics.rows, "live_files")
    status = when(~table.isin(snapshot_tables), "current").when(
        snapshot_date.isNull(), "bad_name"
    )
    for name, latest_date in metrics.values().items():
        status = status.when(
            (table == name) & (snapshot_date == lit(latest_date)), "current"
        )
    return files_df.withColumn("verdict", status.otherwise("older"))
