"""Tests for tables partitioned by month."""

from callcycle.storage.versions import VersionStore
from tests.support import (
    get_parquet_mtimes,
    parquet_writes,
    rows,
    settings,
    count_shuffled_rows,
)


def test_only_small_tables_are_repartitioned_by_month_on_write(spark, tmp_path):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "'2026-0' || (1 + id % 3) AS month"
    )
    with VersionStore(
        spark, tmp_path
    ).new() as version, parquet_writes() as writes_by_path:
        version.write("small", df, ["month"])
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
            version.write("large", df, ["month"])
    assert count_shuffled_rows(writes_by_path[f"{version.path}/large"]) == 0
    assert count_shuffled_rows(writes_by_path[f"{version.path}/small"]) == 60_000
    assert len(get_parquet_mtimes(f"{version.path}/small")) == 3
    assert version.folders("large").keys() == {"2026-01", "2026-02", "2026-03"}
    assert rows(version.read("large")) == rows(df)
