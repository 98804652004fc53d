"""Approximate statistics for sizing a load, each computed in a single pass over the feed with bounded memory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from varve.functions.dates import seconds_between
from varve.functions.nulls import not_null
from varve.jobs import LOADED_AT
from varve.operators.calendar import daily_window
from varve.plans.common import load_day
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.table import Table

# 2^15 HyperLogLog (HLL) registers give a standard error of about 0.6%.
SKETCH_BITS = 15
SKETCH_KEY_COLUMNS = {"transaction_ids": "transaction_id", "account_ids": "account_id"}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

# Tracking this many keys limits each count's error to about 0.1% of all rows. The threshold is halfway
# between 1%, at or above which a key must be reported, and 0.5%, below which it must not be.
MAX_TRACKED_KEYS = 2000
HOT_KEY_FRACTION = 0.0075
SKETCHES_PER_TASK = 1000


def store_key_sketches(transactions: DataFrame, sketch_table: Table) -> None:
    """Upsert the row count and HLL sketches for each load date in the input, which must contain complete days."""
    daily_sketches = (
        transactions.filter(not_null(LOADED_AT))
        .groupBy(load_day().alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in SKETCH_KEY_COLUMNS.items()
            ],
        )
    )
    if sketch_table.exists():
        sketch_table.delete_insert(daily_sketches, ["load_date"])
    else:
        sketch_table.overwrite(daily_sketches)


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct key counts using only the daily sketches."""
    cumulative_window = daily_window("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "load_date",
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in SKETCH_KEY_COLUMNS],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in SKETCH_KEY_COLUMNS
        ],
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction and account counts, both per load date and cumulatively."""
    sketch_table = Lake.scratch(spark).table("daily_key_sketches")
    store_key_sketches(Sources(spark, data_dir).read("raw_transactions"), sketch_table)
    return estimate_distinct_keys(sketch_table.read())


def estimate_load_lag_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the approximate load lag in seconds for each load date and percentile."""
    lag = seconds_between(col("transaction_date"), col(LOADED_AT))
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        transactions.filter(not_null("transaction_date", LOADED_AT))
        .groupBy(load_day().alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("lags"),
        )
        .select("*", explode("lags").alias("percent_level", "lag_seconds"))
        .select("load_date", "percent_level", "row_count", "lag_seconds")
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from transaction time to load time for each load date."""
    return estimate_load_lag_quantiles(
        Sources(spark, data_dir).read("raw_transactions")
    )


def find_frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys whose ``estimated_rows`` is at least ``HOT_KEY_FRACTION`` of ``total_rows``.

    ``total_rows`` is the exact number of rows with a non-null key.
    """
    # Merge sketches in two stages so that no single task receives one from every input partition.
    partial_top_k = (
        rows.filter(not_null(key))
        .select(
            col(key).alias("item"),
            floor(spark_partition_id() / SKETCHES_PER_TASK).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k(item, {MAX_TRACKED_KEYS}, {MAX_TRACKED_KEYS}) AS top"),
            count("*").alias("rows"),
        )
    )
    # Carry the exact row count through the merge as the count of a null sentinel item.
    with_row_count = array_append(
        "top", struct(lit(None).alias("item"), col("rows").alias("count"))
    )
    merged = (
        partial_top_k.select(inline(with_row_count))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    # The unpartitioned window below processes only the sketch entries, not the full input.
    is_total = isnull("item")
    estimate = col("estimated_rows")
    return (
        merged.withColumn(
            "total_rows", F.max(when(is_total, estimate)).over(Window.partitionBy())
        )
        .filter(~is_total & (estimate >= col("total_rows") * HOT_KEY_FRACTION))
        .withColumnRenamed("item", key)
    )


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with roughly 1% or more of all transactions, which cause skew in operations keyed by account."""
    return find_frequent_keys(
        Sources(spark, data_dir).read("raw_transactions"), "account_id"
    )
