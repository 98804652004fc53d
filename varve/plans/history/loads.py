"""History loads: initial load, daily load, backfill, late-arriving versions and insert-all mode."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from varve.functions.dates import as_date
from varve.jobs import account_feed, account_history
from varve.loads.quarantine import quarantine_rejected
from varve.operators import history
from varve.operators.rows import greatest
from varve.operators.screening import reject_nulls
from varve.operators.versioning import VersioningSpec
from varve.plans.common import BUSINESS_DATE, EFFECTIVE_DATE, load_day
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNT_VERSIONS, HOLDER_FIELDS


def account_history_first_run(
    spark: SparkSession, data_dir: str, business_date: date | str = EFFECTIVE_DATE
) -> DataFrame:
    """Initialize the history with an open row for each version that takes effect on the business date."""
    loader = account_history(Lake.scratch(spark))
    loader.run(account_feed(Sources(spark, data_dir)), business_date)
    return loader.target.read()


def account_history_daily(
    spark: SparkSession, data_dir: str, business_date: date | str = EFFECTIVE_DATE
) -> DataFrame:
    """Backfill the history up to the business date, then load that date and close the superseded versions."""
    batch_date = as_date(business_date)
    feed = account_feed(Sources(spark, data_dir))
    loader = account_history(Lake.scratch(spark))
    loader.backfill(feed.filter(col("start_date") < batch_date))
    loader.run(feed, batch_date)
    return loader.target.read()


def account_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full history in one pass, equivalent to running the daily load for every effective date in order."""
    loader = account_history(Lake.scratch(spark))
    loader.backfill(account_feed(Sources(spark, data_dir)))
    return loader.target.read()


def account_history_insert_all(
    spark: SparkSession,
    data_dir: str,
    business_dates: Sequence[date | str] = (
        EFFECTIVE_DATE,
        BUSINESS_DATE,
        EFFECTIVE_DATE,
    ),
) -> DataFrame:
    """Load each date in insert-all mode, where an out-of-order or repeated date leaves extra open rows."""
    feed = account_feed(Sources(spark, data_dir))
    loader = account_history(Lake.scratch(spark))
    for business_date in business_dates:
        loader.run(feed, business_date, insert_all=True)
    return loader.target.read()


def account_history_late_versions(
    spark: SparkSession, data_dir: str, since: date | str = BUSINESS_DATE
) -> DataFrame:
    """Merge versions loaded on or after ``since`` into the history of earlier loads and return the changed rows."""
    feed = Sources(spark, data_dir).read("raw_accounts")
    is_new = (load_day() >= as_date(since)).eqNullSafe(True)
    loader = account_history(Lake.scratch(spark))
    loader.backfill(feed.filter(~is_new).to(ACCOUNT_VERSIONS))
    changes = loader.add_late_versions(
        feed.filter(is_new).to(ACCOUNT_VERSIONS), f"late-{since}"
    )
    return changes.select(
        "account_id",
        *HOLDER_FIELDS,
        "valid_from",
        "valid_to",
        "old_valid_to",
        "change_kind",
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history that tracks each customer's latest order as of every day."""
    spec = VersioningSpec("o_custkey", "ordered_on")
    orders = (
        Sources(spark, data_dir)
        .read("orders")
        .withColumn("ordered_on", to_date("o_orderdate"))
    )
    target = Lake.scratch(spark).table("customer_order_history")
    valid_orders = quarantine_rejected(
        reject_nulls(orders, spec.version_key), target, "backfill"
    )
    target.overwrite(
        history.backfill(greatest(valid_orders, spec.version_key, ["o_orderkey"]), spec)
    )
    order_columns = ("o_orderkey", "o_orderstatus", "o_totalprice", "o_orderpriority")
    return target.read().select(
        "o_custkey", *order_columns, "valid_from", "valid_to", "scd_id", "dlet_flag"
    )
