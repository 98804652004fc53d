"""Slowly changing dimension (SCD) Type 2 history at daily grain.

A version is valid from its change date through the day before the next version, and the open version through
9999-12-31. Changes are detected by a strictly later change date; other columns are never compared. Input
versions must have passed ``screen``, so a key has at most one per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lead, lit, when
from pyspark.sql.types import DateType

from varve.errors import SchemaMismatch
from varve.functions.dates import OPEN_END, inclusive_end_date
from varve.functions.ids import entity_id
from varve.operators.calendar import daily_window
from varve.operators.screening import Screened, reject_conflicts, reject_nulls
from varve.operators.versioning import VersioningSpec


def require_date_change_column(df: DataFrame, spec: VersioningSpec) -> None:
    """Raise if the change column is not a date, since two changes on one day would invert a validity range."""
    if missing := [name for name in spec.version_key if name not in df.columns]:
        raise SchemaMismatch(f"missing columns {missing}")
    if (actual_type := df.schema[spec.changed_at].dataType) != DateType():
        raise SchemaMismatch(
            f"{spec.changed_at} is {actual_type.simpleString()}, not a date; keep a snapshot instead"
        )


def screen(df: DataFrame, spec: VersioningSpec) -> Screened:
    """Deduplicate versions, rejecting null keys, null dates and conflicting rows for the same key and date."""
    require_date_change_column(df, spec)
    return reject_nulls(df, spec.version_key).then(reject_conflicts, spec.version_key)


def opened(batch: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return every row of a daily batch as an open version."""
    return _add_scd_columns(batch, spec, lit(OPEN_END))


def backfill(versions: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Build the full history in one pass, equivalent to merging the versions day by day."""
    return _add_scd_columns(versions, spec, _day_before_next_version(spec))


def merge(
    history: DataFrame,
    batch: DataFrame,
    spec: VersioningSpec,
    *,
    insert_all: bool = False,
) -> DataFrame:
    """Expire superseded open versions and insert the batch's new ones. The batch must have one row per key.

    Batch rows that are no newer than their key's open version are skipped, so the merge is idempotent.
    With ``insert_all`` they are inserted anyway, which can leave a key with multiple open rows.
    """
    inserts = batch if insert_all else get_new_or_changed_rows(history, batch, spec)
    return expire_open_versions(history, batch, spec).unionByName(opened(inserts, spec))


def expire_open_versions(
    history: DataFrame, batch: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """End-date each open version to the day before its key's batch row, if that row is strictly newer."""
    successors = batch.select(*spec.key, col(spec.changed_at).alias("_successor"))
    is_superseded = is_open(spec) & (col("_successor") > col(spec.valid_from))
    valid_to = when(is_superseded, date_sub("_successor", 1)).otherwise(
        col(spec.valid_to)
    )
    return (
        history.join(successors, [*spec.key], "left")
        .withColumn(spec.valid_to, valid_to)
        .select(*history.columns)
    )


def get_new_or_changed_rows(
    history: DataFrame, batch: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Return the batch rows whose key has no open version, or only strictly older ones."""
    latest_open = (
        current(history, spec)
        .groupBy(*spec.key)
        .agg(F.max(spec.valid_from).alias("_newest"))
    )
    is_newer = col("_newest").isNull() | (col(spec.changed_at) > col("_newest"))
    return (
        batch.join(latest_open, [*spec.key], "left")
        .filter(is_newer)
        .select(*batch.columns)
    )


def filter_newer_than_prior_runs(
    batches: DataFrame, spec: VersioningSpec, run_col: str
) -> DataFrame:
    """Keep the rows whose change time is later than in all prior runs for the same key.

    These are the rows that merging the runs in order would insert. ``batches`` must have one row per key and run.
    """
    prior_runs_window = (
        Window.partitionBy(*spec.key)
        .orderBy(run_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermark = F.max(spec.changed_at).over(prior_runs_window)
    flagged = batches.withColumn(
        "_advances", high_watermark.isNull() | (col(spec.changed_at) > high_watermark)
    )
    return flagged.filter("_advances").drop("_advances")


def get_late_arriving_changes(
    history: DataFrame, versions: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Return the rows that change when ``versions`` are inserted before, between or after the existing ones.

    Versions whose key and date already exist are ignored. Adds ``change_kind`` ('inserted' or
    'shortened') and ``old_valid_to``, the previous end date of a shortened version.
    """
    inserts = opened(versions.join(history, [*spec.version_key], "left_anti"), spec)
    existing = history.join(versions, [*spec.key], "left_semi").withColumn(
        "old_valid_to", col(spec.valid_to)
    )
    return (
        existing.unionByName(inserts, allowMissingColumns=True)
        .withColumn(spec.valid_to, _day_before_next_version(spec))
        .filter(~col(spec.valid_to).eqNullSafe(col("old_valid_to")))
        .withColumn(
            "change_kind",
            when(col("old_valid_to").isNull(), "inserted").otherwise("shortened"),
        )
    )


def is_open(spec: VersioningSpec) -> Column:
    return col(spec.valid_to) == lit(OPEN_END)


def current(history: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return the open versions."""
    return history.filter(is_open(spec))


def get_versions_as_of(
    history: DataFrame, as_of_dates: Sequence[date], spec: VersioningSpec
) -> DataFrame:
    """Return the versions valid on each of ``as_of_dates``, tagged with ``as_of_date``, in one scan of the history."""
    exploded = history.select(
        explode(array(*map(lit, as_of_dates))).alias("as_of_date"), "*"
    )
    return exploded.filter(
        col("as_of_date").between(col(spec.valid_from), col(spec.valid_to))
    )


def drop_scd_columns(history: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Drop the SCD metadata columns from a history."""
    return history.drop(spec.valid_from, spec.valid_to, spec.scd_id, spec.dlet_flag)


def _day_before_next_version(spec: VersioningSpec) -> Column:
    return inclusive_end_date(
        lead(spec.changed_at).over(daily_window(spec.changed_at, spec.key))
    )


def _add_scd_columns(
    versions: DataFrame, spec: VersioningSpec, valid_to: Column
) -> DataFrame:
    return versions.withColumns(
        {
            spec.valid_from: col(spec.changed_at),
            spec.valid_to: valid_to,
            spec.scd_id: entity_id(spec.key),
            spec.dlet_flag: lit(0),
        }
    )
