"""Dates and inputs that several plans share."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from varve.functions.dates import as_date
from varve.jobs import (
    ACCOUNT_SCD_SPEC,
    LOADED_AT,
    NIGHTLY,
    TRANSACTION_KEY,
    account_feed,
    staged_transactions,
)
from varve.loads.incremental import IncrementalLoad
from varve.operators import history
from varve.operators.incremental import latest_batch
from varve.sources.registry import Sources
from varve.sources.schemas import STAGED_TRANSACTIONS, TRANSACTION_TYPES
from varve.sources.table import Store

# Default processing dates for plans.
BUSINESS_DATE = date(2024, 11, 4)
EFFECTIVE_DATE = date(2024, 10, 13)

ACCOUNT_DAY = ("account_id", "transaction_date")


def nightly_run_time(business_date: date | str) -> datetime:
    return datetime.combine(as_date(business_date), time()) + NIGHTLY


def load_day() -> Column:
    return to_date(LOADED_AT)


def has_invalid_type() -> Column:
    """Return whether a transaction's type is null or not exactly 'credit' or 'debit'."""
    return ~col("transaction_type").isin(*TRANSACTION_TYPES).eqNullSafe(True)


def is_deleted() -> Column:
    """Return whether a row is flagged for deletion, treating a null flag as false."""
    return col("delete_flag").eqNullSafe(True)


def get_account_versions(sources: Sources) -> DataFrame:
    """Return the change feed's deduplicated versions, excluding null keys, null dates and conflicting rows."""
    return history.screen(account_feed(sources), ACCOUNT_SCD_SPEC).accepted


def get_staged_transactions(sources: Sources) -> DataFrame:
    """Return the contents of the staged transactions table after all daily batches are applied."""
    return latest_batch(
        sources.read("raw_transactions"), TRANSACTION_KEY, load_day()
    ).to(STAGED_TRANSACTIONS)


def init_load_from_lake(sources: Sources, store: Store) -> IncrementalLoad:
    """Create the transaction load and seed its target with a copy of the existing lake table."""
    load = staged_transactions(store)
    load.target.overwrite(sources.read("lake_transactions"))
    return load
