"""Account-level aggregates: daily balances, incrementally maintained totals and monthly statements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last_day,
    lit,
    to_date,
    trunc,
    when,
)

from varve.functions.dates import as_date
from varve.functions.money import TOTAL_TYPE, total
from varve.functions.nulls import not_null
from varve.jobs import LOADED_AT, TRANSACTION_KEY
from varve.loads.summary import Summary
from varve.operators.calendar import as_of_join, running_sum
from varve.operators.joins import semi_join
from varve.operators.rows import greatest, filter_by_day
from varve.plans.common import (
    ACCOUNT_DAY,
    BUSINESS_DATE,
    get_account_versions,
    has_invalid_type,
    is_deleted,
    get_staged_transactions,
)
from varve.session import materialize
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import STAGED_TRANSACTIONS
from varve.sources.table import KeyRanges, Partitioning


def filter_active_transactions(transactions: DataFrame) -> DataFrame:
    """Keep non-deleted transactions that have an account, an amount and a valid type."""
    return transactions.filter(~is_deleted() & ~has_invalid_type()).filter(
        not_null("account_id", "amount")
    )


def compute_running_balances(feed: DataFrame) -> DataFrame:
    """Return credits, debits and the running balance for each account and day with an active transaction."""
    latest_records = greatest(
        feed.filter(not_null(*TRANSACTION_KEY, LOADED_AT)), TRANSACTION_KEY, [LOADED_AT]
    )
    daily_totals = (
        filter_active_transactions(latest_records)
        .filter(not_null("transaction_date"))
        .groupBy("account_id", to_date("transaction_date").alias("balance_date"))
        .agg(
            _sum_amount_for_type("credit").alias("credits"),
            _sum_amount_for_type("debit").alias("debits"),
        )
    )
    balance = running_sum(
        col("credits") - col("debits"), "balance_date", ["account_id"]
    )
    return daily_totals.withColumn("balance", balance.cast(TOTAL_TYPE))


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credits, debits and running balance per account from the latest version of each transaction."""
    return compute_running_balances(Sources(spark, data_dir).read("raw_transactions"))


def account_totals(transactions: DataFrame, weight: Column) -> DataFrame:
    """Aggregate the row count and total amount per account and day, weighting each row by ``weight``."""
    return transactions.groupBy(*ACCOUNT_DAY).agg(
        F.sum(weight).alias("row_count"),
        total(weight * col("amount")).alias("total_amount"),
    )


def update_account_totals(
    summary: Summary, staged: DataFrame, batch: DataFrame, load_id: str
) -> DataFrame:
    """Incrementally update the summary of ``staged`` with a batch that is about to be upserted into ``staged``.

    Returns before and after totals for the groups that lose or gain a row, or no rows if the batch was already applied.
    """
    retractions = semi_join(staged, batch.select(*TRANSACTION_KEY)).withColumn(
        "weight", lit(-1)
    )
    changes = retractions.unionByName(batch.withColumn("weight", lit(1))).filter(
        lit(not summary.has_added(load_id))
    )
    with summary.target.frozen(account_totals(changes, col("weight"))) as deltas:
        report = materialize(summary.preview(deltas), "touched_totals")
        summary.add(deltas, load_id)
    return report


def incremental_account_totals(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Write a summary of the lake table by account and day, then update only the groups affected by a daily load."""
    batch_date = as_date(business_date)
    sources = Sources(spark, data_dir)
    staged = sources.read("lake_transactions")
    partitioning = Partitioning("transaction_date", ranges=KeyRanges("account_id"))
    table = Lake.scratch(spark).table("account_totals", partitioning)
    summary = Summary(table, ACCOUNT_DAY, count="row_count")
    summary.add(account_totals(staged, lit(1)), "initial")
    batch = filter_by_day(sources.read("raw_transactions"), LOADED_AT, batch_date).to(
        STAGED_TRANSACTIONS
    )
    return update_account_totals(summary, staged, batch, batch_date.isoformat())


def build_monthly_statements(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate staged transactions by account and month, and join the holder's name and address as of month end."""
    monthly_totals = (
        staged.filter(not_null(*ACCOUNT_DAY))
        .groupBy("account_id", trunc("transaction_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            _sum_amount_for_type("credit").alias("credits"),
            _sum_amount_for_type("debit").alias("debits"),
            count_if(has_invalid_type()).alias("untyped_rows"),
        )
        .withColumn("month_end", last_day("month_start"))
    )
    holders = versions.select(
        "account_id", "start_date", "first_name", "last_name", "address"
    )
    return as_of_join(
        monthly_totals, holders, ["account_id"], "month_end", "start_date"
    ).drop("month_end", "start_date")


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's monthly totals and holder details to a mart partitioned by month."""
    sources = Sources(spark, data_dir)
    statements = build_monthly_statements(
        get_staged_transactions(sources), get_account_versions(sources)
    )
    mart = Lake.scratch(spark).table("monthly_statements", Partitioning("month_start"))
    mart.overwrite(statements)
    return mart.read().select(*statements.columns)


def _sum_amount_for_type(transaction_type: str) -> Column:
    return total(when(col("transaction_type") == transaction_type, col("amount")))
