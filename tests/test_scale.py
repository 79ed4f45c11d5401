"""Tests for physical plan properties that determine scalability on a cluster."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from callcycle.operators import facts, ingest, kpis
from callcycle.plans import reports
from callcycle.plans.model import Model
from callcycle.quality import integrity
from callcycle.queries import performance
from callcycle.relational import colocate_groups, prepare_for_skew_join
from callcycle.skew import HotKeys
from callcycle.sources.landing import Landing
from callcycle.storage.scratch import keep
from callcycle.storage.tables import MergeOnReadTable
from tests.support import get_parquet_mtimes, rows, settings

# Simulate large inputs: disable automatic broadcast joins and lower the AQE size thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def get_executed_plan(df):
    df.toArrow()
    return get_query_plan(df)


def make_skewed_key_expr(column, remainder=0):
    return f"string(if(id % 3 = {remainder}, 0, id)) AS {column}"


@pytest.fixture(scope="module")
def model(spark, scenario) -> Model:
    """Build the five-store model, planned as if its tables were too large for a single task."""
    with patch("callcycle.relational._BYTES_WORTH_A_TASK", 1):
        base_model = Model.from_landing(spark, scenario, details=None)
        return base_model.share(
            *reports.SHARED_TABLES, "backlog", "registry", "activity", "dim_store"
        )


@pytest.fixture
def many(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8)


def test_fact_visit_uses_skew_joins_for_hot_store_and_login(model, many):
    date_exprs = ["DATE '2026-10-05' AS visit_date", "'2026-10' AS month"]
    visits_df = many.selectExpr(
        "id",
        make_skewed_key_expr("store_id"),
        make_skewed_key_expr("login", 1),
        *date_exprs,
    )
    plan = get_executed_plan(
        facts.fact_visit(keep(visits_df), model.plan, model.positions)
    )
    assert re.findall(r"Join\(skew=true\) \[(\w+)#", plan) == ["login", "store_id"]


@pytest.fixture
def depot_visits(many):
    """Return unpaired visits, skewed so that one store has a third of the rows."""
    return keep(
        many.selectExpr(
            make_skewed_key_expr("store_id"),
            "string(id) AS login",
            "DATE '2026-10-05' AS visit_date",
            "'2026-10' AS month",
            *(f"1L AS {name}" for name in ("n_checkins", "n_checkouts")),
            *(f"bigint(NULL) AS {name}" for name in ("seconds", "minutes")),
            *(f"'1' AS {name}" for name in ("login_rep_id", "owner_rep_id")),
            *(f"true AS {name}" for name in ("on_plan", "business_day")),
        )
    )


def test_reconciliation_aggregates_by_store_before_join(model, depot_visits):
    sources = (model.plan, model.events, model.orders)
    fact_tables = (model.fact_plan, depot_visits, model.fact_order)
    plan = get_query_plan(
        integrity.reconcile_facts(sources, fact_tables, model.dim_store)
    )
    join_inputs = re.findall(
        r"Join \[store_id#\d+\], .*\n.*Sort.*\n.*Exchange.*\n(.*)", plan
    )
    assert len(join_inputs) == 3 and all(
        "Aggregate(keys=[a_store" in node for node in join_inputs
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(many):
    skewed_df = keep(many.selectExpr("id", make_skewed_key_expr("key")))
    lookup_df = many.selectExpr("string(id) AS key", "id AS found").filter(
        "found % 2 = 0"
    )
    hot_keys = HotKeys(skewed_df, ["key"])
    salt_counts_df = skewed_df.groupBy("key", hot_keys.salt(["key"], ["id"])).count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 60_000 / 32
    joined_df = hot_keys.join(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("query", ["month_adherence", "kpis_month_rule", "org_rollup"])
def test_untimed_kpis_do_not_materialize_events_or_explode_stores(
    spark, scenario, query
):
    with patch("callcycle.plans.model.keep", wraps=keep) as keep_spy:
        plan = get_query_plan(getattr(performance, query)(spark, scenario))
    materialized_columns = {
        column for call in keep_spy.call_args_list for column in call.args[0].columns
    }
    assert "visit_days" in materialized_columns and not materialized_columns & {
        "event_date",
        "visit_date",
        "issue_date",
    }
    assert "explode" not in plan


def test_hot_key_deduplication_uses_partial_limit_and_skew_join(many):
    columns = ["id AS row_id", "'f' AS source_file", "'usable' AS outcome"]
    parsed_df = keep(many.selectExpr(*columns, make_skewed_key_expr("order_id")))
    accepted_plan = get_executed_plan(ingest.ORDERS.accepted(parsed_df))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", accepted_plan
    )
    assert "skew=true" in get_executed_plan(
        ingest.get_rejected_rows({ingest.ORDERS: parsed_df})
    )


def test_skewed_rep_is_split_across_partitions(many):
    stores_df = many.selectExpr(
        "id", make_skewed_key_expr("rep_id"), "'2026-10' AS month"
    )
    partitioned_rows = (
        kpis.repartition_by_group_month(stores_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pylist()
    )
    assert len({row["task"] for row in partitioned_rows if row["rep_id"] == "0"}) > 1


def test_colocate_groups_skips_shuffle_only_when_all_inputs_are_small(spark, many):
    small_df = keep(spark.range(10))
    assert "Exchange" not in get_query_plan(
        colocate_groups(small_df.union(small_df), "id")
    )
    assert rows(colocate_groups(small_df, "id")) == rows(small_df)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    for df in (
        small_df.union(many),
        small_df.join(many, "id", "semi"),
        small_df.union(unknown_size_df),
    ):
        assert "REBALANCE_PARTITIONS_BY_COL" in get_query_plan(
            colocate_groups(df, "id")
        )


def test_small_lookup_is_rebalanced_only_when_broadcast_is_disabled(spark):
    lookup_df = keep(spark.range(10)).coalesce(1).groupBy("id").count()
    plan = get_query_plan(
        spark.range(10**9).join(prepare_for_skew_join(lookup_df), "id", "left")
    )
    assert "BroadcastHashJoin" in plan and "REBALANCE" not in plan
    with settings(spark, LARGE_SCALE_CONF):
        assert "REBALANCE" in get_query_plan(prepare_for_skew_join(lookup_df))


def test_cube_broadcasts_only_calendar_sized_tables(model, many):
    with patch("callcycle.relational._BYTES_WORTH_A_TASK", 1):
        plan = get_query_plan(model.rep_cube(model.periods))
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    join_keys = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert {name for key in join_keys for name in re.findall(r"(\w+)#", key)} == {
        "month",
        "days",
    }


def test_scans_prune_unused_columns(spark, scenario):
    def get_scanned_columns(df):
        (schema,) = re.findall(
            r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted")
        )
        return set(re.findall(r"(\w+):", schema)) - {"row_id", "source_file"}

    untimed_model = Model.from_landing(spark, scenario, timed=False)
    assert get_scanned_columns(untimed_model.events) == {
        "login",
        "event_time",
        "store_code",
        "event_kind",
    }
    statuses_df = ingest.ORDERS.load(Landing(spark, scenario)).select("order_status")
    validation_columns = {"order_no", "store_code", "issue_date", "order_total"}
    assert get_scanned_columns(statuses_df) == validation_columns | {"order_status"}


def test_read_partitions_prunes_by_month_without_shuffle(spark, tmp_path):
    table = MergeOnReadTable(
        spark, tmp_path, key=["id", "month"], partition_by=["month"]
    )
    df = spark.range(4).selectExpr("id", "'2026-0' || (id + 1) AS month")
    table.rewrite(df)
    table.replace(df)
    march_df = table.read_partitions(df.filter("id = 2"))
    assert set(re.findall(r"month=([\d-]+)", " ".join(march_df.inputFiles()))) == {
        "2026-03"
    }
    assert "hashpartitioning" not in get_query_plan(march_df, "formatted")
    assert (
        rows(march_df) == [(2, "2026-03")]
        and table.read_partitions(df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("source", ingest.SOURCES, ids=lambda source: source.table)
def test_parser_codegen_stays_below_jit_method_size_limit(spark, scenario, source):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        generated_code = get_query_plan(
            source.parsed(Landing(spark, scenario)), "codegen"
        )
    # The JIT limit is 8,000 bytes per method; leave headroom for a join in the same stage.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 7500


def test_validation_column_is_parsed_once(spark, scenario):
    plan = get_query_plan(ingest.CHECKINS.load(Landing(spark, scenario)))
    assert plan.count("regexp_replace(event_time") == 1


@pytest.fixture
def small_groups(spark):
    """Yield 24 small groups, with so few shuffle partitions that AQE would split the partitions."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    df = spark.range(0, 48_000, 1, 8).selectExpr(
        "string(id % 24) folder", "xxhash64(id) value"
    )
    with settings(spark, LARGE_SCALE_CONF | conf_overrides):
        with patch("callcycle.relational._GROUPS_PER_PARTITION", 1):
            yield df


def test_writes_one_file_per_small_partition_regardless_of_count(
    spark, small_groups, tmp_path
):
    table = MergeOnReadTable(spark, tmp_path, partition_by=["folder"], n_folders=24)
    table.rewrite(small_groups)
    assert len(get_parquet_mtimes(tmp_path)) == 24 and table.read().count() == 48_000
