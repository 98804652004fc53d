"""Reconciliation checks between tables that should match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit

from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.jobs import LOADED_AT, TRANSACTION_KEY
from varve.operators.calendar import as_of_join
from varve.plans.common import load_day, get_staged_transactions
from varve.sources.registry import Sources


def compare_by_key(
    source: DataFrame, lake: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return source and lake row counts per non-null key, and whether the rows match, including duplicate counts."""
    combined = source.withColumn("_in_source", lit(True)).unionByName(
        lake.withColumn("_in_source", lit(False))
    )
    outcome = first_matching_label(
        {
            "source_only": col("lake_rows") == 0,
            "lake_only": col("source_rows") == 0,
            "equal": col("_agree"),
            "differs": lit(True),
        }
    )
    return (
        combined.filter(not_null(*key_columns))
        .groupBy(*source.columns)
        .agg(
            count_if("_in_source").alias("_source_copies"),
            count_if(~col("_in_source")).alias("_lake_copies"),
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("_source_copies").alias("source_rows"),
            F.sum("_lake_copies").alias("lake_rows"),
            bool_and(col("_source_copies") == col("_lake_copies")).alias("_agree"),
        )
        .select(*key_columns, "source_rows", "lake_rows", outcome.alias("outcome"))
    )


def reconcile_lake_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged lake table with the latest source rows for each transaction."""
    sources = Sources(spark, data_dir)
    return compare_by_key(
        get_staged_transactions(sources),
        sources.read("lake_transactions"),
        TRANSACTION_KEY,
    )


def find_version_mismatches(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return one row per extract date and account where the feed and extract have different version start dates."""
    extract_versions = (
        extracts.filter(not_null("account_id", "start_date", LOADED_AT))
        .groupBy(load_day().alias("load_date"), "account_id")
        .agg(F.max("start_date").alias("extract_start_date"))
    )
    feed_versions = feed.select(
        "account_id", col("start_date").alias("history_start_date")
    )
    history_start = col("history_start_date")
    extract_start = col("extract_start_date")
    outcome = first_matching_label(
        {
            "no_history": history_start.isNull(),
            "history_behind": history_start < extract_start,
            "extract_behind": history_start > extract_start,
        }
    )
    joined = as_of_join(
        extract_versions,
        feed_versions.distinct(),
        ["account_id"],
        "load_date",
        "history_start_date",
    )
    return joined.withColumn("outcome", outcome).filter(not_null("outcome"))


def reconcile_history_with_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which an account's current version differs between the change feed and the full extract."""
    sources = Sources(spark, data_dir)
    return find_version_mismatches(
        sources.read("raw_accounts"), sources.read("account_extracts")
    )
