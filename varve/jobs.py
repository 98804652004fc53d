"""Load definitions for the three tables maintained by the daily jobs. The caller provides the target store."""

from datetime import timedelta

from pyspark.sql import DataFrame

from varve.loads.history import HistoryLoad
from varve.loads.incremental import IncrementalLoad
from varve.loads.snapshot import SnapshotLoad, snapshot_schema, snapshot_table
from varve.operators.versioning import VersioningSpec
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNT_VERSIONS, STAGED_TRANSACTIONS
from varve.sources.table import KeyRanges, Partitioning, Store

LOADED_AT = "load_timestamp"
TRANSACTION_KEY = ("transaction_id",)
ACCOUNT_SCD_SPEC = VersioningSpec("account_id", "start_date")

# A late-arriving update rewrites one range of about a million ids instead of the whole daily partition.
TRANSACTION_RANGES = KeyRanges("transaction_id")
# For tables with one row per account: updating an account rewrites about a thousandth of a large table.
ACCOUNT_PARTITIONING = Partitioning(ranges=KeyRanges("account_id", bits=10, count=1024))

# Offset of a nightly run from the start of its business date.
NIGHTLY = timedelta(hours=23)


def staged_transactions(
    store: Store, name: str = "staged_transactions"
) -> IncrementalLoad:
    """Build the incremental load that keeps the latest record per transaction, partitioned by start date."""
    target = store.table(name, Partitioning("start_time", ranges=TRANSACTION_RANGES))
    return IncrementalLoad(target, STAGED_TRANSACTIONS, TRANSACTION_KEY, LOADED_AT)


def account_history(
    store: Store, name: str = "account_history", spec: VersioningSpec = ACCOUNT_SCD_SPEC
) -> HistoryLoad:
    """Build the load that maintains an SCD Type 2 history from the account change feed."""
    return HistoryLoad.into(store, name, spec)


def account_snapshot(
    store: Store,
    name: str = "account_snapshot",
    spec: VersioningSpec = ACCOUNT_SCD_SPEC,
    *,
    hard_deletes: bool = True
) -> SnapshotLoad:
    """Build the load that maintains a snapshot table from daily full account extracts."""
    return SnapshotLoad(
        snapshot_table(snapshot_schema(store), name, spec),
        spec,
        LOADED_AT,
        hard_deletes,
    )


def account_feed(sources: Sources) -> DataFrame:
    """Read the account change feed with the ``ACCOUNT_VERSIONS`` schema."""
    return sources.read("raw_accounts", ACCOUNT_VERSIONS)
