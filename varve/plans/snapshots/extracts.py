"""Change detection and completeness checks across daily full extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from varve.functions.nulls import not_null
from varve.functions.text import all_matching_labels
from varve.jobs import ACCOUNT_SCD_SPEC, LOADED_AT
from varve.operators import changes
from varve.operators.calendar import daily_window, fill_missing_days
from varve.operators.rows import greatest
from varve.plans.common import load_day
from varve.sources.registry import Sources
from varve.sources.schemas import HOLDER_FIELDS


def classify_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full extracts into a change feed of new, updated, stale and removed accounts."""
    return changes.diff_extracts(
        _read_extracts(spark, data_dir), ACCOUNT_SCD_SPEC, "load_date"
    )


def account_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's contiguous periods in the extracts, showing hard deletes and reappearances."""
    return changes.presence_spells(
        _read_extracts(spark, data_dir), ACCOUNT_SCD_SPEC.key, "load_date"
    )


def count_dropped_accounts_by_day(extracts_df: DataFrame) -> DataFrame:
    """Count the accounts dropped since the previous extract, with one row per calendar day of ``load_date``."""
    last_seen_counts_df = (
        extracts_df.filter(not_null("account_id", LOADED_AT))
        .select("account_id", "load_date")
        .distinct()
        .withColumn(
            "last_seen",
            lag("load_date").over(daily_window("load_date", ["account_id"])),
        )
        .groupBy("load_date", "last_seen")
        .count()
    )
    # Retained accounts were last seen in the previous extract, so they have the day's latest last_seen value.
    daily_df = last_seen_counts_df.groupBy("load_date").agg(
        F.sum("count").alias("account_count"),
        F.max(struct("last_seen", "count")).alias("most_recent"),
    )
    extract_summary = when(
        col("account_count").isNotNull(), struct("load_date", "account_count")
    )
    prior_days_window = daily_window("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    calendar_df = fill_missing_days(daily_df, "load_date").withColumn(
        "previous", F.max(extract_summary).over(prior_days_window)
    )

    previous_date = col("previous.load_date")
    previous_count = col("previous.account_count")
    retained_count = when(
        col("most_recent.last_seen") == previous_date, col("most_recent.count")
    ).otherwise(0)
    return calendar_df.select(
        "load_date",
        coalesce("account_count", lit(0)).alias("account_count"),
        previous_date.alias("previous_date"),
        coalesce(previous_count - retained_count, lit(0)).alias("missing_count"),
        ((previous_count - retained_count) / previous_count).alias("missing_share"),
    )


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts a snapshot with hard deletes would close each day, to detect missing or truncated extracts."""
    return count_dropped_accounts_by_day(_read_extracts(spark, data_dir))


def find_silent_changes(extracts_df: DataFrame) -> DataFrame:
    """Return one row per account and ``load_date`` where values changed since last seen but the change date did not."""
    valid_df = extracts_df.filter(not_null("account_id", "start_date", LOADED_AT))
    daily_df = greatest(
        valid_df, ["account_id", "load_date"], ["start_date", LOADED_AT]
    )
    lagged_row = lag(struct("load_date", "start_date", *HOLDER_FIELDS)).over(
        daily_window("load_date", ["account_id"])
    )
    previous = col("before")
    changed_fields = all_matching_labels(
        {name: ~col(name).eqNullSafe(previous[name]) for name in HOLDER_FIELDS}
    )
    return (
        daily_df.withColumn("before", lagged_row)
        .filter(col("start_date") == previous["start_date"])
        .select(
            "account_id",
            "load_date",
            previous["load_date"].alias("previous_date"),
            "start_date",
            changed_fields.alias("changed_fields"),
        )
        .filter(not_null("changed_fields"))
    )


def silent_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holder field updates that a timestamp-based snapshot misses because the change date stayed the same."""
    return find_silent_changes(_read_extracts(spark, data_dir))


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Sources(spark, data_dir)
        .read("account_extracts")
        .withColumn("load_date", load_day())
    )
