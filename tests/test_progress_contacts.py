"""Tests for deriving contacts with planned stores from a batch of visits and orders."""

from callcycle.rules import DEFAULT_RULES
from callcycle.streaming.progress import _contacts
from tests.support import rows, settings, count_shuffled_rows


def test_activity_is_aggregated_to_one_row_per_store_before_join(spark):
    key_exprs = ["string(id % 4) AS store_id", "'2026-10' AS month"]
    stores_df = spark.range(0, 4, 1, 1).selectExpr(
        *key_exprs, "make_date(2026, 10, array(9, 10, 30, 31)[int(id)]) AS planned_date"
    )
    # Every store has a visit and an order on each day from the 11th to the 30th.
    activity_df = spark.range(0, 160, 1, 1).selectExpr(
        *key_exprs,
        "make_date(2026, 10, 11 + int(id div 8)) AS day",
        "id % 8 < 4 AS is_order"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        contacts_df = _contacts(stores_df, activity_df, DEFAULT_RULES)
        assert count_shuffled_rows(contacts_df) <= 12
    assert rows(contacts_df, "store_id is_order") == [
        ("1", True),
        ("2", False),
        ("2", True),
    ]
