"""Sources delivered as dated full snapshots, where only the latest snapshot is current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last, lit

from callcycle.functions import paths
from callcycle.relational import named


def get_snapshot_rows(raw_df: DataFrame, offset: int = 0) -> DataFrame:
    """Return the rows of the latest snapshot, or of the one ``offset`` snapshots before it."""
    active_rows = raw_df.filter(~paths.is_superseded("source_file"))
    active_rows = active_rows.withColumn("ending", paths.snapshot_suffix("source_file"))
    selected_snapshot = (
        active_rows.select("ending")
        .distinct()
        .withColumn("snapshot_date", paths.snapshot_date("ending"))
        .orderBy(desc_nulls_last("snapshot_date"))
        .offset(offset)
        .limit(1)
        .filter("snapshot_date IS NOT NULL")
    )
    return active_rows.join(broadcast(selected_snapshot), "ending", "left_semi").drop(
        "ending"
    )


def classify_snapshot_files(table: str, raw_df: DataFrame) -> DataFrame:
    """Classify each non-superseded snapshot file as ``current``, ``older`` or ``bad_name``."""
    files = (
        raw_df.filter(~paths.is_superseded("source_file"))
        .groupBy("source_file")
        .agg(
            *named(snapshot_date=paths.snapshot_date("source_file"), n_rows="count(*)")
        )
    )
    latest_snapshot = files.agg(
        *named(snapshot_date="max(snapshot_date)", in_force="true")
    )
    return files.join(broadcast(latest_snapshot), "snapshot_date", "left").select(
        lit(table).alias("source_table"),
        "source_file",
        "snapshot_date",
        "n_rows",
        *named(
            verdict="CASE WHEN snapshot_date IS NULL THEN 'bad_name'"
            " WHEN in_force THEN 'current' ELSE 'older' END"
        ),
    )
