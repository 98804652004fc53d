"""Snapshot loads for daily extracts and intraday change logs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.dates import as_date
from varve.functions.money import TOTAL_TYPE
from varve.jobs import (
    ACCOUNT_SCD_SPEC,
    LOADED_AT,
    NIGHTLY,
    TRANSACTION_KEY,
    account_snapshot,
)
from varve.loads.quarantine import quarantine_rejected
from varve.loads.snapshot import snapshot_schema
from varve.operators import snapshot
from varve.operators.rows import greatest, filter_by_day
from varve.operators.screening import reject_nulls
from varve.operators.sequences import NEXT, POSITION, PREVIOUS, add_adjacent_rows
from varve.operators.snapshot_replay import nightly_ranges
from varve.operators.versioning import VersioningSpec
from varve.plans.common import BUSINESS_DATE, is_deleted, load_day, nightly_run_time
from varve.session import materialize
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import HOLDER_FIELDS

TRANSACTION_VERSIONING = VersioningSpec(TRANSACTION_KEY, LOADED_AT)


def account_snapshot_first_run(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Create the snapshot in a dedicated schema from one day's full extract."""
    load = account_snapshot(Lake.scratch(spark))
    load.run(
        Sources(spark, data_dir).read("account_extracts"),
        business_date,
        nightly_run_time(business_date),
    )
    return load.target.read()


def account_snapshot_daily(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Snapshot the previous day and then the business date, superseding versions and closing missing accounts."""
    day = as_date(business_date)
    extracts_df = Sources(spark, data_dir).read("account_extracts")
    load = account_snapshot(Lake.scratch(spark))
    for run_day in (day - timedelta(days=1), day):
        load.run(extracts_df, run_day, nightly_run_time(run_day))
    return load.target.read()


def account_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot from all extracts, equivalent to one nightly run with hard deletes per extract."""
    load = account_snapshot(Lake.scratch(spark))
    load.backfill(Sources(spark, data_dir).read("account_extracts"), runs_at=NIGHTLY)
    return load.target.read()


def reopen_snapshot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen snapshot accounts closed by a truncated extract. Return all versions, with any previous end times."""
    sources = Sources(spark, data_dir)
    load = account_snapshot(Lake.scratch(spark))
    load.target.overwrite(sources.read("lake_snapshot"))
    reopened_df = load.reopen(sources.read("account_extracts"), "repair")
    versions_df = load.target.read()
    return versions_df.join(
        reopened_df, [*ACCOUNT_SCD_SPEC.version_key], "left"
    ).select(*versions_df.columns, "old_valid_to")


def snapshot_account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build intraday account history. Soft deletes close a version; duplicate change times never overwrite one."""
    spec = VersioningSpec("account_id", "start_time")
    target = snapshot_schema(Lake.scratch(spark)).table("account_records")
    records_df = Sources(spark, data_dir).read("account_records")
    valid_df = quarantine_rejected(
        reject_nulls(records_df, spec.version_key), target, "backfill"
    )
    target.overwrite(
        snapshot.from_edits(valid_df, spec, is_deleted(), tie_break=[LOADED_AT])
    )
    return target.read().select(
        "account_id", *HOLDER_FIELDS, "valid_from", "valid_to", "scd_id"
    )


def build_transaction_versions(transactions_df: DataFrame) -> DataFrame:
    """Build one version per transaction id and load time, with its version number, validity range and amount change."""
    versions_df = greatest(transactions_df, TRANSACTION_VERSIONING.version_key)
    return add_adjacent_rows(
        versions_df,
        TRANSACTION_VERSIONING.key,
        LOADED_AT,
        carry=["amount"],
        keys_like=transactions_df,
    ).select(
        "transaction_id",
        col(POSITION).cast("int").alias("version_no"),
        "account_id",
        "amount",
        "transaction_type",
        "delete_flag",
        col(LOADED_AT).alias("valid_from"),
        col(NEXT)[LOADED_AT].alias("valid_to"),
        (col("amount") - col(PREVIOUS)["amount"])
        .cast(TOTAL_TYPE)
        .alias("amount_change"),
    )


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every transaction correction and soft delete as a version, since the staged table keeps no history."""
    target = snapshot_schema(Lake.scratch(spark)).table("transaction_versions")
    source_df = Sources(spark, data_dir).read("raw_transactions")
    target.overwrite(
        build_transaction_versions(
            quarantine_rejected(
                reject_nulls(source_df, TRANSACTION_VERSIONING.version_key),
                target,
                "backfill",
            )
        )
    )
    return target.read()


def preview_snapshot_run(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Preview what the business date's snapshot run would insert, supersede and delete, without applying it."""
    day = as_date(business_date)
    extracts_df = Sources(spark, data_dir).read("account_extracts")
    previous_snapshot_df = materialize(
        nightly_ranges(
            extracts_df.filter(load_day() < day), ACCOUNT_SCD_SPEC, LOADED_AT, NIGHTLY
        ),
        "snapshot",
    )
    batch_df = snapshot.screen(
        filter_by_day(extracts_df, LOADED_AT, day).select(
            *ACCOUNT_SCD_SPEC.version_key
        ),
        ACCOUNT_SCD_SPEC,
    ).accepted
    return snapshot.preview(
        previous_snapshot_df,
        batch_df,
        ACCOUNT_SCD_SPEC,
        deleted_at=nightly_run_time(day),
    )
