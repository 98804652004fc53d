"""Update, upsert and delete operations on the staged table, for any table format."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from varve.functions.dates import as_date
from varve.functions.money import total
from varve.functions.nulls import not_null
from varve.jobs import TRANSACTION_KEY
from varve.loads.incremental import delete_keys, update_in_place
from varve.operators.rows import greatest, create_literal_df
from varve.plans.common import BUSINESS_DATE, is_deleted, load_day, init_load_from_lake
from varve.session import materialize
from varve.sources.lake import Lake
from varve.sources.registry import Sources

UPDATABLE_COLUMNS = ("amount", "transaction_type", "description")
TABLE_FORMAT_SETTING = "spark.varve.tableFormat"


def merge_update_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply source corrections to the staged table as an update-only merge, skipping ambiguous matches."""
    sources = Sources(spark, data_dir)
    target = init_load_from_lake(sources, Lake.scratch(spark)).target
    return update_in_place(
        target,
        sources.read("raw_transactions"),
        TRANSACTION_KEY,
        UPDATABLE_COLUMNS,
        "corrections",
    )


def upsert_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source, keeping the latest row per id and removing ids whose latest row is soft-deleted."""
    sources = Sources(spark, data_dir)
    load = init_load_from_lake(sources, Lake.scratch(spark))
    load.upsert(
        sources.read("raw_transactions"), delete_flag="delete_flag", load_id="backlog"
    )
    return load.target.read()


def flagged_accounts(records_df: DataFrame) -> DataFrame:
    """Return the ids of accounts with a record flagged for deletion at their latest change time."""
    valid_df = records_df.filter(not_null("account_id", "start_time"))
    latest_df = greatest(
        valid_df.select("account_id", "start_time", is_deleted().alias("flagged")),
        ["account_id"],
    )
    return latest_df.filter("flagged").select("account_id")


def delete_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete flagged accounts from the staged transactions and account history. Return the remaining transactions."""
    sources = Sources(spark, data_dir)
    lake = Lake.scratch(spark)
    transactions_table = init_load_from_lake(sources, lake).target
    accounts_table = lake.table("accounts")
    accounts_table.overwrite(sources.read("lake_accounts"))
    flagged_df = materialize(
        flagged_accounts(sources.read("account_records")), "flagged_accounts"
    )
    for table in (transactions_table, accounts_table):
        delete_keys(table, flagged_df)
    return transactions_table.read()


def transactional_lake_table(
    spark: SparkSession,
    data_dir: str,
    business_dates: Sequence[date | str] = (
        BUSINESS_DATE - timedelta(days=1),
        BUSINESS_DATE,
    ),
) -> DataFrame:
    """Apply the lake table's initial load, daily loads and a merge of later corrections, each atomically.

    Returns the table's totals after each operation. ``spark.varve.tableFormat`` selects the table format;
    time travel is available only if that format supports it.
    """
    days = sorted(map(as_date, business_dates))
    sources = Sources(spark, data_dir)
    source_df = sources.read("raw_transactions")
    load = init_load_from_lake(
        sources, Lake.scratch(spark, spark.conf.get(TABLE_FORMAT_SETTING, "parquet"))
    )
    versions = []

    def record_version(operation: str) -> None:
        versions.append(
            (
                len(versions) + 1,
                operation,
                *load.target.read().agg(count("*"), total("amount")).first(),
            )
        )

    record_version("initial load")
    for day in days:
        load.run(source_df, day)
        record_version(f"daily load {day}")
    update_in_place(
        load.target,
        source_df.filter(load_day() > days[-1]),
        TRANSACTION_KEY,
        UPDATABLE_COLUMNS,
        "corrections",
    )
    record_version("merge corrections")
    return create_literal_df(
        spark,
        versions,
        "version int, operation string, row_count bigint, total_amount decimal(28,2)",
    )
