"""Synthetic source tables with the same row counts as the real ones, for load testing."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from varve.sources.lake import Lake
from varve.sources.mock import mock_accounts, mock_transactions
from varve.sources.registry import Sources


def generate_mock_accounts(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = "2024-11-12",
    seed: int = 0,
) -> DataFrame:
    """Populate an accounts table with synthetic data, matching the change feed's row count."""
    row_count = Sources(spark, data_dir).read("raw_accounts").count()
    table = Lake.scratch(spark).table("accounts")
    table.append(mock_accounts(spark, row_count, run_date, seed))
    return table.read()


def generate_mock_transactions(
    spark: SparkSession,
    data_dir: str,
    accounts: int = 10,
    run_time: datetime | str = "2024-11-03 12:00:00",
    seed: int = 0,
) -> DataFrame:
    """Populate a transactions table with synthetic data, matching the real feed's row count."""
    row_count = Sources(spark, data_dir).read("raw_transactions").count()
    table = Lake.scratch(spark).table("transactions")
    table.append(mock_transactions(spark, row_count, accounts, run_time, seed))
    return table.read()
