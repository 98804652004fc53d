"""Account holder lookups for transactions, and account linking by shared contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit

from varve.functions.nulls import not_null
from varve.functions.text import comparable_email, comparable_mobile
from varve.operators.calendar import as_of_join, join_daily_facts
from varve.operators.components import connected_components
from varve.operators.joins import lookup_join, skew_join
from varve.plans.common import (
    ACCOUNT_DAY,
    get_account_versions,
    load_day,
    get_staged_transactions,
)
from varve.sources.registry import Sources
from varve.sources.schemas import STAGED_TRANSACTIONS

PAYMENT_COLUMNS = ("transaction_id", "account_id", "transaction_date", "amount")


def get_effective_versions(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the version in effect for each account and transaction date, with its start date as ``valid_from``."""
    renamed_versions = versions.withColumnRenamed("start_date", "valid_from")
    return as_of_join(
        _get_account_days(transactions),
        renamed_versions,
        ["account_id"],
        "transaction_date",
        "valid_from",
    )


def transactions_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged transaction with the account details as of its transaction date."""
    sources = Sources(spark, data_dir)
    feed = sources.read("raw_transactions", STAGED_TRANSACTIONS)
    effective_versions = get_effective_versions(feed, get_account_versions(sources))
    enriched = lookup_join(
        get_staged_transactions(sources),
        effective_versions,
        ACCOUNT_DAY,
        keys_like=feed,
    )
    return enriched.select(
        *PAYMENT_COLUMNS,
        "transaction_type",
        "valid_from",
        "last_name",
        "address",
        "email"
    )


def find_missing_account_days(
    transactions: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Find (account, transaction date) pairs where the account is missing from the latest extract as of that date."""
    account_days = _get_account_days(transactions)
    date_column = "transaction_date"
    extract_dates = extracts.select(load_day().alias("extract_date")).distinct()
    account_extract_dates = extracts.select(
        "account_id", load_day().alias("last_seen_date")
    ).distinct()
    latest_extract = as_of_join(
        transactions.select(date_column).distinct(),
        extract_dates,
        [],
        date_column,
        "extract_date",
    )
    last_seen = as_of_join(
        account_days,
        account_extract_dates,
        ["account_id"],
        date_column,
        "last_seen_date",
    )
    is_missing = not_null("extract_date") & ~col("last_seen_date").eqNullSafe(
        col("extract_date")
    )
    return join_daily_facts(last_seen, latest_extract, date_column).filter(is_missing)


def transactions_of_absent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions whose account was missing from the latest extract, with its last-seen date."""
    sources = Sources(spark, data_dir)
    feed = sources.read("raw_transactions", STAGED_TRANSACTIONS)
    missing_account_days = find_missing_account_days(
        feed, sources.read("account_extracts")
    )
    orphaned = skew_join(
        get_staged_transactions(sources),
        missing_account_days,
        ACCOUNT_DAY,
        "inner",
        keys_like=feed,
    )
    return orphaned.select(*PAYMENT_COLUMNS, "extract_date", "last_seen_date")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by any email or mobile number they have ever shared."""
    contacts = array(
        concat(lit("email "), comparable_email(col("email"))),
        concat(lit("mobile "), comparable_mobile(col("mobile"))),
    )
    edges = (
        Sources(spark, data_dir)
        .read("raw_accounts")
        .select("account_id", explode(contacts).alias("contact"))
    )
    return connected_components(edges, "account_id", "contact")


def _get_account_days(transactions: DataFrame) -> DataFrame:
    """Return the distinct non-null (account, transaction date) pairs.

    The raw feed is a valid input: its superseded rows add a few pairs, which is cheaper than deduplicating it first.
    """
    return transactions.filter(not_null(*ACCOUNT_DAY)).select(*ACCOUNT_DAY).distinct()
