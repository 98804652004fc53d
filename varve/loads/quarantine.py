"""Store rejected rows alongside their target, in TARGET_quarantine, with the reject reason and load id."""

from pyspark.sql import DataFrame

from varve.operators.screening import Screened
from varve.sources.table import Partitioning, Table

LOAD_ID = "varve_load_id"


def get_quarantine_table(target: Table) -> Table:
    return target.sibling("quarantine", Partitioning(LOAD_ID))


def quarantine(rejected: DataFrame, target: Table, load_id: str) -> None:
    """Write rejected rows to the quarantine table, overwriting any from a previous attempt of this load."""
    # Rebalance to avoid small files: otherwise every task with a rejected row would write its own.
    get_quarantine_table(target).put_slice(LOAD_ID, load_id, rejected.hint("rebalance"))


def quarantine_rejected(screened: Screened, target: Table, load_id: str) -> DataFrame:
    """Quarantine the rejected rows and return the accepted ones."""
    quarantine(screened.rejected, target, load_id)
    return screened.accepted
