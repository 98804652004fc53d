"""Audit metrics for the staged table's daily loads, computed for all days at once without running the loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    struct,
    to_date,
    unix_date,
    when,
)

from varve.functions.money import TOTAL_TYPE, total
from varve.functions.nulls import not_null
from varve.jobs import LOADED_AT
from varve.operators.calendar import daily_window, running_sum
from varve.plans.common import load_day
from varve.sources.registry import Sources


def control_totals(source_df: DataFrame) -> DataFrame:
    """Compute control totals per load date. For each id it contains, a load deletes exactly that id's previous batch."""
    has_id = col("transaction_id").isNotNull()
    batch_totals_df = (
        _add_load_and_partition_dates(source_df)
        .groupBy("transaction_id", "load_date")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    previous_totals = lag(struct("rows", "amount")).over(
        daily_window("load_date", ["transaction_id"])
    )
    replaced = col("replaced")
    daily_df = (
        batch_totals_df.withColumn("replaced", when(has_id, previous_totals))
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("batch_rows"),
            F.sum(when(has_id, 0).otherwise(col("rows"))).alias("null_id_rows"),
            count_if(has_id & replaced.isNull()).alias("new_ids"),
            count(replaced).alias("replaced_ids"),
            coalesce(F.sum(replaced["rows"]), lit(0)).alias("rows_deleted"),
            (total("amount") - total(replaced["amount"])).alias("amount_change"),
        )
    )
    return daily_df.withColumns(
        {
            "rows_after": running_sum(
                col("batch_rows") - col("rows_deleted"), "load_date"
            ),
            "amount_after": running_sum("amount_change", "load_date").cast(TOTAL_TYPE),
        }
    ).drop("amount_change")


def load_audit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per daily load: new and replaced ids, and the table's resulting row count and amount."""
    return control_totals(Sources(spark, data_dir).read("raw_transactions"))


def compute_partition_changes(source_df: DataFrame) -> DataFrame:
    """Count inserts and deletes per load date and partition. A row is deleted on the next date its id is loaded."""
    batch_counts_df = (
        _add_load_and_partition_dates(source_df)
        .groupBy("transaction_id", "load_date", "partition_date")
        .count()
    )
    later_days_window = (
        Window.partitionBy("transaction_id")
        .orderBy(unix_date("load_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    replaced_on = when(
        col("transaction_id").isNotNull(), F.min("load_date").over(later_days_window)
    )
    is_deletion = col("step") == 1
    changes_df = (
        batch_counts_df.withColumn("replaced_on", replaced_on)
        .select(
            "partition_date",
            "count",
            posexplode(array("load_date", "replaced_on")).alias("step", "load_date"),
        )
        .filter(not_null("load_date"))
        .groupBy("load_date", "partition_date")
        .agg(
            F.sum(when(is_deletion, 0).otherwise(col("count"))).alias("rows_added"),
            F.sum(when(is_deletion, col("count")).otherwise(0)).alias("rows_deleted"),
        )
    )
    rows_after = running_sum(
        col("rows_added") - col("rows_deleted"), "load_date", ["partition_date"]
    )
    return changes_df.withColumn("rows_after", rows_after).withColumn(
        "emptied", col("rows_after") == 0
    )


def partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions each daily load must rewrite, with counts of added, deleted and remaining rows."""
    return compute_partition_changes(Sources(spark, data_dir).read("raw_transactions"))


def compute_arrival_fractions(source_df: DataFrame) -> DataFrame:
    """Compute the cumulative fraction of each partition's rows by arrival lag in days."""
    arrivals_df = (
        _add_load_and_partition_dates(source_df)
        .filter(not_null("partition_date"))
        .groupBy(
            "partition_date", datediff("load_date", "partition_date").alias("lag_days")
        )
        .agg(count("*").alias("row_count"))
    )
    cumulative_count = running_sum("row_count", "lag_days", ["partition_date"])
    return arrivals_df.withColumn(
        "arrived_share",
        cumulative_count
        / F.sum("row_count").over(Window.partitionBy("partition_date")),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each date partition received by each lag in days, to show when it is complete."""
    return compute_arrival_fractions(Sources(spark, data_dir).read("raw_transactions"))


def _add_load_and_partition_dates(source_df: DataFrame) -> DataFrame:
    valid_df = source_df.filter(not_null(LOADED_AT))
    return valid_df.withColumns(
        {"load_date": load_day(), "partition_date": to_date("start_time")}
    )
