"""Reports built on the account history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, row_number

from varve.functions.dates import OPEN_END, as_date
from varve.jobs import ACCOUNT_SCD_SPEC, account_feed, account_history
from varve.operators import changes, history
from varve.operators.bitemporal import build_bitemporal_history
from varve.operators.calendar import daily_window, fill_missing_days, running_sum
from varve.plans.common import EFFECTIVE_DATE, get_account_versions, load_day
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import HOLDER_FIELDS


def accounts_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date | str = EFFECTIVE_DATE
) -> DataFrame:
    """Return the account versions valid on ``as_of_date`` and the current versions from the same history table."""
    as_of_dates = sorted({as_date(as_of_date), OPEN_END})
    loader = account_history(Lake.scratch(spark))
    loader.backfill(account_feed(Sources(spark, data_dir)))
    effective_versions = history.get_versions_as_of(
        loader.target.read(), as_of_dates, ACCOUNT_SCD_SPEC
    )
    return effective_versions.select(
        "as_of_date", "account_id", *HOLDER_FIELDS, "valid_from", "valid_to"
    )


def account_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of holder field changes, with the change date, old and new values, and days elapsed."""
    return changes.field_changes(
        get_account_versions(Sources(spark, data_dir)), ACCOUNT_SCD_SPEC, HOLDER_FIELDS
    )


def bitemporal_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid-time range recorded for each account version, along with its system-time range."""
    return build_bitemporal_history(
        Sources(spark, data_dir).read("raw_accounts"),
        ACCOUNT_SCD_SPEC,
        known_on=load_day(),
    )


def compute_history_growth(versions: DataFrame) -> DataFrame:
    """Return daily counts and running totals from the first version to the last, including days with no versions."""
    is_first = row_number().over(daily_window("start_date", ["account_id"])) == 1
    daily_counts = (
        versions.withColumn("is_first", is_first)
        .groupBy(col("start_date").alias("calendar_date"))
        .agg(
            count_if("is_first").alias("new_accounts"),
            count_if(~col("is_first")).alias("changed_accounts"),
        )
    )
    return (
        fill_missing_days(daily_counts, "calendar_date")
        .fillna(0)
        .withColumns(
            {
                "accounts_in_force": running_sum("new_accounts", "calendar_date"),
                "history_rows": running_sum(
                    col("new_accounts") + col("changed_accounts"), "calendar_date"
                ),
            }
        )
    )


def open_versions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history growth per calendar day: new accounts, changed accounts and running totals."""
    return compute_history_growth(get_account_versions(Sources(spark, data_dir)))
