"""Ingestion of CSV exports and JSON messages into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from varve.loads.quarantine import LOAD_ID, quarantine, get_quarantine_table
from varve.operators.screening import REJECT_REASON
from varve.session import scratch_folder
from varve.sources.exports import land_lines
from varve.sources.lake import Lake
from varve.sources.messages import OK, STATUS, count_field_presence, parse_messages
from varve.sources.registry import Sources
from varve.sources.schemas import TRANSACTIONS
from varve.sources.table import Partitioning, Table
from varve.streaming.exports import load_exports


def ingest_transaction_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transaction exports as files and load them with the declared schema, quarantining malformed lines."""
    landing_dir = scratch_folder(spark, "landing")
    land_lines(
        Sources(spark, data_dir).read("transaction_dump"), landing_dir, TRANSACTIONS
    )
    return (
        load_exports(
            landing_dir, TRANSACTIONS, Lake.scratch(spark), "exported_transactions"
        )
        .read()
        .drop(LOAD_ID)
    )


def load_messages(messages: DataFrame, target: Table, load_id: str) -> None:
    """Write the valid messages under ``load_id``, and quarantine the rest with their status and body."""
    with target.frozen(parse_messages(messages)) as parsed:
        is_ok = col(STATUS) == OK
        quarantine(
            parsed.filter(~is_ok).select(
                "message_id", "body", col(STATUS).alias(REJECT_REASON)
            ),
            target,
            load_id,
        )
        target.put_slice(LOAD_ID, load_id, parsed.filter(is_ok).drop(STATUS, "body"))


def ingest_account_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account messages of all layouts into a single schema, and return every message with its status."""
    target = Lake.scratch(spark).table("account_messages", Partitioning(LOAD_ID))
    load_messages(Sources(spark, data_dir).read("account_messages"), target, "backlog")
    stored = target.read().drop(LOAD_ID)
    accepted = stored.select(
        "message_id", lit(OK).alias(STATUS), *stored.drop("message_id").columns
    )
    rejected = (
        get_quarantine_table(target)
        .read()
        .select("message_id", col(REJECT_REASON).alias(STATUS))
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def account_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift by comparing the fields present in account messages with the declared fields."""
    return count_field_presence(Sources(spark, data_dir).read("account_messages"))
