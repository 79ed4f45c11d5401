"""Distribution of workbook decoding across Spark tasks."""

from pyspark.sql.functions import spark_partition_id

from callcycle.sources.landing import Landing
from callcycle.sources.workbooks import read_workbook_records
from tests.builders import make_inbox_row, build_workbook_bytes
from tests.support import rows


def test_workbooks_from_one_split_are_decoded_by_multiple_tasks(spark, landing):
    workbook_rows = [
        make_inbox_row(f"b/plan/{n}.xlsx", build_workbook_bytes({"S": [[f"c{n}"]]}))
        for n in range(40)
    ]
    files_df = Landing(spark, landing(inbox_files=workbook_rows)).read("inbox_files")
    records_df = read_workbook_records(files_df, {"plan": []}).withColumn(
        "task", spark_partition_id()
    )
    assert len(set(rows(records_df, "task"))) >= 4
    assert rows(records_df.filter("row_no = 1"), "cells") == sorted(
        [f"c{n}"] for n in range(40)
    )
