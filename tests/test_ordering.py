"""Tests that row numbering within a group is the same whether or not the group spans multiple tasks."""

import random
from itertools import groupby

from pyspark.sql.functions import asc_nulls_last

from callcycle.operators.ordering import GroupOrder
from callcycle.relational import create_local_df
from tests.support import rows, settings


def test_row_number_and_lag_match_python_reference(spark, any_group_size):
    rng = random.Random(3)
    groups = ["hot"] * 600 + ["warm"] * 150 + [f"cold{n // 2}" for n in range(250)]
    data = [
        (group, rng.choice([None, *"abcde"]), key) for key, group in enumerate(groups)
    ]
    df = create_local_df(
        spark, rng.sample(data, len(data)), "team string, name string, key int"
    )

    expected = []
    sorted_rows = sorted(data, key=lambda row: (row[0], row[1] is None, row[1], row[2]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        keys = [key for *_, key in group_rows]
        expected += zip(keys, range(1, len(keys) + 1), [None, *keys])

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        group_order = GroupOrder(df, ["team"], [asc_nulls_last("name"), "key"])
        result_df = group_order.with_previous(group_order.numbered(df, "number"), "key")
        assert rows(result_df, "key number previous_key") == sorted(expected)
