"""Rebuild each target table in a single pass from the run log, reproducing skipped days and reruns."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from varve.functions.dates import literal, parse_date
from varve.functions.nulls import not_null
from varve.jobs import ACCOUNT_SCD_SPEC, LOADED_AT, TRANSACTION_KEY, staged_transactions
from varve.loads.snapshot import snapshot_schema
from varve.operators import history
from varve.operators.incremental import latest_batch
from varve.operators.joins import skew_join
from varve.operators.screening import REJECT_REASON, reject_conflicts
from varve.operators.snapshot_replay import replay_runs
from varve.plans.common import load_day
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNT_VERSIONS, HOLDER_FIELDS, STAGED_TRANSACTIONS
from varve.sources.table import Table

log = logging.getLogger(__name__)


def replay_transaction_runs(source_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each id's rows from the latest run that loaded it, ignoring runs before the last full load."""
    run = struct("run_id", "run_ts")
    last_full_load = runs_df.agg(
        coalesce(F.max(when(col("full_refresh"), run)), F.min(run))
    ).first()[0]
    loaded_df = join_batches_to_runs(source_df, load_day(), runs_df)
    if last_full_load is not None:
        run_id, run_time = last_full_load
        full_load_df = source_df.filter(_arrived_by(literal(run_time))).withColumn(
            "run_id", lit(run_id)
        )
        loaded_df = loaded_df.filter(col("run_id") > run_id).unionByName(full_load_df)
    latest_df = latest_batch(
        loaded_df, TRANSACTION_KEY, col("run_id"), keys_like=source_df
    )
    return latest_df.select(
        *[col(column.name).cast(column.dataType) for column in STAGED_TRANSACTIONS],
        "run_id",
    )


def stage_transactions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staged table from the run log, including the id of the run that wrote each row."""
    sources = Sources(spark, data_dir)
    target = staged_transactions(Lake.scratch(spark)).target
    runs_df = get_valid_runs(sources, "transactions", target)
    target.overwrite(replay_transaction_runs(sources.read("raw_transactions"), runs_df))
    return target.read().select(*STAGED_TRANSACTIONS.names, "run_id")


def replay_history_runs(source_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build the history from each version that is newer than all those earlier runs accepted for its account."""
    run_batches_df = join_batches_to_runs(
        source_df.filter(not_null("account_id")), col("start_date"), runs_df
    )
    accepted_df = reject_conflicts(
        run_batches_df.select(*ACCOUNT_VERSIONS.names, "run_id"),
        ["account_id", "run_id"],
    ).accepted
    return history.backfill(
        history.filter_newer_than_prior_runs(accepted_df, ACCOUNT_SCD_SPEC, "run_id"),
        ACCOUNT_SCD_SPEC,
    )


def account_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history from the run log, ignoring stale reruns and versions that arrived too late."""
    sources = Sources(spark, data_dir)
    target = Lake.scratch(spark).table("account_history")
    target.overwrite(
        replay_history_runs(
            sources.read("raw_accounts"), get_valid_runs(sources, "history", target)
        )
    )
    return target.read().select(
        "account_id", *HOLDER_FIELDS, "valid_from", "valid_to", "run_id"
    )


def account_snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot's validity ranges from the run log, including empty extracts and out-of-order runs."""
    sources = Sources(spark, data_dir)
    target = snapshot_schema(Lake.scratch(spark)).table("account_snapshot")
    runs_df = get_valid_runs(sources, "snapshot", target)
    run_batches_df = join_batches_to_runs(
        sources.read("account_extracts"), load_day(), runs_df
    )
    target.overwrite(
        replay_runs(run_batches_df, runs_df, ACCOUNT_SCD_SPEC, "run_id", "run_ts")
    )
    return target.read().select(
        "account_id", "valid_from", "valid_to", "end_reason", "run_id"
    )


def get_valid_runs(sources: Sources, job_name: str, target: Table) -> DataFrame:
    """Return a job's logged runs with their ``batch_date``. Write runs without a valid date to TARGET_skipped_runs."""
    runs_df = sources.read("load_runs").filter(col("job_name") == job_name)
    batch_date = parse_date(col("business_date"))
    skipped_table = target.sibling("skipped_runs")
    skipped_table.overwrite(
        runs_df.filter(batch_date.isNull()).withColumn(REJECT_REASON, lit("bad_date"))
    )
    if skipped_count := skipped_table.read().count():
        log.warning(
            "skipped %d %s runs without a real date; see %s",
            skipped_count,
            job_name,
            skipped_table.name,
        )
    return runs_df.withColumn("batch_date", batch_date).filter(not_null("batch_date"))


def join_batches_to_runs(
    source_df: DataFrame, batch_date: Column, runs_df: DataFrame
) -> DataFrame:
    """Join source rows to runs on batch date to add ``run_id``, keeping rows that had arrived by each run's time."""
    schedule_df = runs_df.select("batch_date", "run_id", "run_ts")
    joined_df = skew_join(
        source_df.withColumn("batch_date", batch_date),
        schedule_df,
        ["batch_date"],
        "inner",
    )
    return joined_df.filter(_arrived_by(col("run_ts"))).select(
        *source_df.columns, "run_id"
    )


def _arrived_by(run_time: Column) -> Column:
    return col(LOADED_AT).isNull() | (col(LOADED_AT) <= run_time)
