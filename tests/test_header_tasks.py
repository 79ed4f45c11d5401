"""Tests that header matching for many files is parallelized across Spark tasks."""

from pyspark.sql.functions import spark_partition_id

from callcycle.sources.layouts import INBOX_LAYOUTS
from callcycle.sources.scan import scan_files
from tests.support import rows


def test_header_matching_is_distributed_across_partitions(spark):
    # Synthetic extracts with a single unrecognized column.
    files_df = spark.range(4_000).selectExpr(
        "'b/orders/' || id || '.csv' AS file_path",
        "'orders' AS source_kind",
        r"binary('remark\n' || sha2(string(id), 512)) AS file_bytes",
    )
    scan = scan_files(files_df, {"orders": INBOX_LAYOUTS["orders"]})
    matched_df = (
        scan.header_map()
        .select("file_path", spark_partition_id().alias("task"))
        .distinct()
    )
    partition_ids = [partition_id for _, partition_id in rows(matched_df)]
    assert len(partition_ids) == 4_000
    assert len(set(partition_ids)) >= min(4, spark.sparkContext.defaultParallelism)
