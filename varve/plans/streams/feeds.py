"""Streaming versions of the loads. Each stream is stopped and resumed between input batches."""

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.types import DateType, StructField, StructType

from varve.functions.dates import as_date, literal, start_of_hour
from varve.functions.money import total
from varve.jobs import (
    ACCOUNT_PARTITIONING,
    LOADED_AT,
    TRANSACTION_KEY,
    account_history,
    account_snapshot,
    staged_transactions,
)
from varve.loads.summary import Summary
from varve.plans.common import (
    BUSINESS_DATE,
    EFFECTIVE_DATE,
    has_invalid_type,
    is_deleted,
    load_day,
)
from varve.plans.marts.balances import filter_active_transactions
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNT_VERSIONS, HOLDER_FIELDS, STAGED_TRANSACTIONS
from varve.sources.table import Partitioning
from varve.streaming import sinks
from varve.streaming.playback import replay_as_stream


def stream_stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the staged table: a later load date replaces an id's rows, while the same date appends to them."""
    schema = StructType(
        [*STAGED_TRANSACTIONS, StructField(sinks.LOAD_DATE, DateType())]
    )
    load = replace(staged_transactions(Lake.scratch(spark)), schema=schema)
    replay_as_stream(
        Sources(spark, data_dir).read("raw_transactions"),
        LOADED_AT,
        sinks.incremental_sink(load),
    )
    return load.target.read().select(*schema.names)


def transactions_backfill_to_stream(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Load one staged table with a backfill at noon, that day's run, and then a stream of the whole source.

    The backfill leaves the incomplete day to the daily run, and the stream skips the days they already loaded.
    """
    day = as_date(business_date)
    source_df = Sources(spark, data_dir).read("raw_transactions")
    load = staged_transactions(Lake.scratch(spark))
    before_noon_df = source_df.filter(
        col(LOADED_AT) < literal(datetime.combine(day, time(12)))
    )
    load.backfill(before_noon_df, through=day - timedelta(days=1))
    load.run(source_df, day)
    replay_as_stream(source_df, LOADED_AT, sinks.incremental_sink(load))
    return load.target.read()


def stream_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the account history from the change feed, including versions that arrive out of order."""
    load = account_history(Lake.scratch(spark))
    sink = sinks.history_sink(load, LOADED_AT, ACCOUNT_VERSIONS.names)
    replay_as_stream(Sources(spark, data_dir).read("raw_accounts"), LOADED_AT, sink)
    return load.target.read()


def history_backfill_to_stream(
    spark: SparkSession, data_dir: str, business_date: date | str = EFFECTIVE_DATE
) -> DataFrame:
    """Build the account history with a backfill and a daily run, then stream in newer and late-arriving versions."""
    day = as_date(business_date)
    source_df = Sources(spark, data_dir).read("raw_accounts")
    is_in_batch = (
        (col("start_date") <= day) & (isnull(LOADED_AT) | (load_day() <= day))
    ).eqNullSafe(True)
    load = account_history(Lake.scratch(spark))
    batch_df = source_df.filter(is_in_batch).to(ACCOUNT_VERSIONS)
    load.backfill(batch_df.filter(col("start_date") < day))
    load.run(batch_df, day)
    replay_as_stream(
        source_df.filter(~is_in_batch),
        LOADED_AT,
        sinks.history_sink(load, LOADED_AT, ACCOUNT_VERSIONS.names),
    )
    return load.target.read()


def stream_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the account snapshot as extracts arrive. Accounts missing from an extract stay open."""
    load = account_snapshot(Lake.scratch(spark), hard_deletes=False)
    replay_as_stream(
        Sources(spark, data_dir).read("account_extracts"),
        LOADED_AT,
        sinks.snapshot_sink(load),
    )
    return load.target.read()


def stream_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest row per account from a change stream, applying soft deletes and ignoring stale updates."""
    target = Lake.scratch(spark).table("current_accounts", ACCOUNT_PARTITIONING)
    sink = sinks.latest_row_sink(
        target, ["account_id"], order=["start_time", LOADED_AT]
    )
    replay_as_stream(Sources(spark, data_dir).read("account_records"), LOADED_AT, sink)
    return (
        target.read()
        .filter(~is_deleted())
        .select("account_id", *HOLDER_FIELDS, "start_time", LOADED_AT)
    )


def hourly_figures(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and data quality metrics by load hour. Rows without a load time have a null hour."""
    return transactions.groupBy(start_of_hour(col(LOADED_AT)).alias("load_hour")).agg(
        count("*").alias("row_count"),
        count_if(col("transaction_id").isNull()).alias("null_id_rows"),
        count_if(has_invalid_type()).alias("bad_type_rows"),
        count_if(is_deleted()).alias("deleted_rows"),
        total("amount").alias("total_amount"),
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics for incoming transactions. Late-arriving rows are never dropped."""
    table = Lake.scratch(spark).table(
        "load_monitor", Partitioning("load_hour", "month")
    )
    summary = Summary(table, ["load_hour"], count="row_count")
    replay_as_stream(
        Sources(spark, data_dir).read("raw_transactions"),
        LOADED_AT,
        sinks.summary_sink(summary, hourly_figures),
    )
    return summary.target.read()


def stream_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream across restarts, regardless of how far apart the duplicates arrive."""
    target = Lake.scratch(spark).table(
        "distinct_deliveries", Partitioning(LOADED_AT, "day")
    )
    replay_as_stream(
        Sources(spark, data_dir).read("raw_transactions"),
        LOADED_AT,
        sinks.distinct_rows_sink(target),
    )
    return target.read()


def balance_changes(weighted: DataFrame) -> DataFrame:
    """Compute transaction count and balance deltas per account. A ``weight`` of -1 retracts a transaction."""
    weight, amount = col("weight"), col("amount")
    signed_amount = when(col("transaction_type") == "credit", amount).otherwise(-amount)
    return (
        filter_active_transactions(weighted)
        .groupBy("account_id")
        .agg(
            F.sum(weight).alias("transaction_count"),
            total(weight * signed_amount).alias("balance"),
        )
    )


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain account balances, retracting amounts that are corrected, moved to another account or deleted."""
    table = Lake.scratch(spark).table("account_balances", ACCOUNT_PARTITIONING)
    balances = Summary(table, ["account_id"], count="transaction_count")
    sink = sinks.retracting_sink(balances, TRANSACTION_KEY, LOADED_AT, balance_changes)
    replay_as_stream(Sources(spark, data_dir).read("raw_transactions"), LOADED_AT, sink)
    return balances.target.read()
