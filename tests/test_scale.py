"""Tests for the properties that let jobs scale to large, skewed tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import bag, day, executed_plan, create_df, spark_settings
from varve.jobs import ACCOUNT_SCD_SPEC, LOADED_AT, account_feed
from varve.operators import history, joins
from varve.operators.incremental import latest_batch
from varve.operators.joins import skew_join, filter_by_key_range
from varve.operators.rows import filter_by_day
from varve.operators.screening import keep_greatest, reject_conflicts, reject_nulls
from varve.operators.sequences import add_adjacent_rows
from varve.plans import all_plans
from varve.sources.registry import Sources
from varve.sources.table import Partitioning

ROW_COUNT = 240_000
REPORTS = (
    "account_daily_balances",
    "account_presence_spells",
    "audit_load_runs",
    "bitemporal_account_history",
    "check_transactions_source",
    "reconcile_history_with_extracts",
    "rows_missed_by_runs",
    "transactions_of_absent_accounts",
    "transactions_with_account_version",
)


@pytest.fixture
def shuffled(spark):
    """Disable broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with spark_settings(spark, settings):
        yield


def make_skewed_duplicates(spark, hot_key):
    is_duplicate = col("id") % 3 == 0
    key = when(is_duplicate, lit(hot_key)).otherwise(col("id"))
    return spark.range(ROW_COUNT, numPartitions=32).select(
        key.alias("key"), when(is_duplicate, 5).otherwise(4).alias("batch")
    )


def largest_task_share(df):
    tasks_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("content")
    )
    partition_sizes = [
        row.size
        for row in tasks_df.groupBy("task")
        .agg(count("*").alias("size"), F.max("content"))
        .collect()
    ]
    return max(partition_sizes) / ROW_COUNT


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, shuffled, how, hot_key
):
    left_df = make_skewed_duplicates(spark, hot_key)
    right_df = spark.range(1, ROW_COUNT, 7).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew_join(left_df, right_df, ["key"], how)
    checksum_aggs = [count("*"), F.sum(F.hash(*joined_df.columns))]
    assert (
        joined_df.agg(*checksum_aggs).first()
        == left_df.join(right_df, "key", how).agg(*checksum_aggs).first()
    )
    assert largest_task_share(joined_df) < 0.12


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: latest_batch(df, ["key"], col("batch")),
        lambda df: reject_conflicts(df, ["key"]).rejected,
        lambda df: keep_greatest(df, ["key"]).rejected,
    ],
    ids=["latest_batch", "conflicts", "surplus"],
)
def test_hot_key_duplicates_are_distributed_across_tasks(spark, shuffled, operator):
    result_df = operator(make_skewed_duplicates(spark, hot_key=1))
    assert result_df.where("key = 1").count() >= ROW_COUNT / 3
    assert largest_task_share(result_df) < 0.12


def test_hot_key_events_are_sorted_by_multiple_tasks(spark, shuffled):
    events_df = spark.range(ROW_COUNT).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2024-11-04' + id * INTERVAL 1 SECOND AS time"
    )
    assert largest_task_share(add_adjacent_rows(events_df, ["key"], "time")) < 0.12


def test_reading_accepted_rows_does_not_compute_rejected_rows(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(
        joins, "materialize", lambda *_: pytest.fail("a join side was stored")
    )
    result = reject_nulls(make_skewed_duplicates(spark, hot_key=None), ["key"]).then(
        reject_conflicts, ["key"]
    )
    assert result.accepted.count() == ROW_COUNT * 2 // 3


def test_hot_partition_is_written_by_multiple_tasks(spark, lake):
    table = lake.table("items", Partitioning("on"))
    with spark_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
    ):
        table.overwrite(
            spark.range(ROW_COUNT, numPartitions=16).withColumn("on", lit(day("11-04")))
        )
    assert len(table.read().inputFiles()) >= 8


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root):
    sources = Sources(spark, str(data_root / "sf0.001"))
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        daily_plan = executed_plan(
            filter_by_day(
                sources.read("raw_transactions"), LOADED_AT, day("11-04")
            ).select("amount")
        )
        history_plan = executed_plan(
            history.screen(account_feed(sources), ACCOUNT_SCD_SPEC).accepted
        )
        keys_df = create_df(spark, "transaction_id bigint", (7,), (None,), (9,))
        key_range_plan = executed_plan(
            filter_by_key_range(sources.read("lake_transactions"), keys_df)
        )
    assert (
        "GreaterThanOrEqual(load_timestamp,2024-11-04T00:00), LessThan(load_timestamp,2024-11-05T00:00)"
        in daily_plan
    )
    assert (
        "ReadSchema: struct<amount:decimal(18,2),load_timestamp:timestamp_ntz>"
        in daily_plan
    )
    assert (
        "IsNotNull(account_id), IsNotNull(start_date)" in history_plan
        and "load_timestamp" not in history_plan
    )
    assert (
        "GreaterThanOrEqual(transaction_id,7), LessThanOrEqual(transaction_id,9)"
        in key_range_plan
    )


def test_key_range_filter_limits_comparisons_and_keeps_all_matches(spark):
    df = spark.range(100_000).selectExpr("id", "int(id / 100) AS part")
    keys_df = df.where("id = 7 OR id >= 40000 AND id % 200 IN (3, 5)")
    filtered_df = filter_by_key_range(df, keys_df, "part")
    assert executed_plan(filtered_df).count(">=") <= 20
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert bag(filtered_df.where("id < 40000 OR part % 2 = 1"), "id") == bag([(7,)])
    assert (
        filter_by_key_range(df, keys_df.limit(0), "part").isEmpty()
        and filter_by_key_range(df, keys_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, data_root, name):
    plan = executed_plan(all_plans()[name](spark, str(data_root / "sf0.001")))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python", "InPandas")
        if node in plan
    ]
