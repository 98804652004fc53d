"""Sinks that apply a stream to a table. Unless noted, the result does not depend on arrival order.

State that is not part of the target's schema is kept in a companion state table with one row per key. This lets a
stream take over a table populated by backfills and daily runs. In both tables, only changed keys are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, to_date
from pyspark.sql.types import IntegralType

from varve.functions.dates import literal
from varve.functions.nulls import not_null
from varve.loads.history import HistoryLoad
from varve.loads.incremental import IncrementalLoad, last_complete_day
from varve.loads.quarantine import LOAD_ID, quarantine, quarantine_rejected
from varve.loads.snapshot import SnapshotLoad
from varve.loads.summary import Summary
from varve.operators import history
from varve.operators.joins import skew_join, semi_join, anti_join
from varve.operators.rows import greatest, least, row_sort_key
from varve.operators.screening import REJECT_REASON, reject_nulls
from varve.session import can_broadcast, materialize
from varve.sources.lake import LakeTable
from varve.sources.schemas import conform_to_schema
from varve.sources.table import KeyRanges, Partitioning, Transform
from varve.streaming.runner import TableSink

LOAD_DATE = "load_date"
PREVIOUS_ROW = "displaced"


def incremental_sink(load: IncrementalLoad) -> TableSink:
    """Keep all rows from each key's latest load date, which the load's schema may declare as LOAD_DATE.

    Rows for dates already completed by batch loads are ignored. The TARGET_days state table tracks each key's date.
    """
    target, key = load.target, load.key

    def process_batch(df: DataFrame, load_id: str) -> None:
        if last_completed_date := last_complete_day(target):
            df = df.filter(
                (to_date(load.loaded_at) > literal(last_completed_date))
                | isnull(load.loaded_at)
            )
        valid_df = quarantine_rejected(
            reject_nulls(df, (*key, load.loaded_at)), target, load_id
        )
        dated_df = valid_df.withColumn(LOAD_DATE, to_date(load.loaded_at))
        state_df = _update_state(
            _open_state_table(target, "days", df, key),
            dated_df.select(*key, LOAD_DATE),
            key,
            [LOAD_DATE],
            load_id,
        )
        latest_df = skew_join(
            dated_df, state_df.select(*key, LOAD_DATE), [*key, LOAD_DATE], "left_semi"
        )
        output_df = conform_to_schema(
            latest_df, load.schema, target.name, drop_extra=True
        )
        if target.exists():
            target.rewrite_keys(
                state_df.filter(col(LOAD_ID) == load_id).select(*key),
                lambda _: output_df,
                [load_id],
            )
        else:
            target.overwrite(output_df, [load_id])

    return TableSink(target, process_batch)


def history_sink(
    load: HistoryLoad, loaded_at: str, columns: Sequence[str]
) -> TableSink:
    """Merge versions consisting of ``columns`` into the history table, however late they arrive.

    Versions written by a batch load are never replaced. For other dates, streamed rows are deduplicated by keeping
    the earliest loaded, which is tracked in the TARGET_streamed state table.
    """
    target, spec = load.target, load.spec
    key = [*spec.key]
    version_key = [*spec.version_key]

    def process_batch(df: DataFrame, load_id: str) -> None:
        history.require_date_change_column(df, spec)
        validation = reject_nulls(df, version_key)
        quarantine(validation.rejected.select(*columns, REJECT_REASON), target, load_id)
        valid_df = validation.accepted
        state_table = _open_state_table(target, "streamed", df, key)
        target.create(history.opened(df.select(*columns), spec).schema)
        existing_df = target.read_near(valid_df.select(*key))
        batch_loaded_df = existing_df.select(*version_key)
        if state_table.exists():
            batch_loaded_df = batch_loaded_df.join(
                state_table.read_near(valid_df.select(*key)), version_key, "left_anti"
            )
        candidates_df = materialize(anti_join(valid_df, batch_loaded_df), "candidates")
        state_df = _update_state(
            state_table, candidates_df, version_key, [loaded_at], load_id, lowest=True
        )

        updates_df = state_df.filter(col(LOAD_ID) == load_id).select(*columns)
        retained_df = semi_join(existing_df, updates_df.select(*key)).join(
            updates_df, version_key, "left_anti"
        )
        target.delete_insert(
            history.get_late_arriving_changes(retained_df, updates_df, spec).select(
                *existing_df.columns
            ),
            version_key,
            [load_id],
        )

    return TableSink(target, process_batch)


def snapshot_sink(load: SnapshotLoad) -> TableSink:
    """Apply extracts that arrive as whole load dates in date order. A micro-batch may contain any number of them."""
    if load.hard_deletes:
        raise ValueError(
            "a stream cannot apply hard deletes, because a micro-batch is not a full extract"
        )
    return TableSink(load.target, load.run_days)


def latest_row_sink(
    target: LakeTable, key: Sequence[str], order: Sequence[str]
) -> TableSink:
    """Upsert the latest row for each key according to ``order``, whose first column must not be null.

    Tombstones are kept like any other row, so that an older update cannot restore a deleted key.
    """

    def process_batch(df: DataFrame, load_id: str) -> None:
        valid_df = quarantine_rejected(
            reject_nulls(df, (*key, order[0])), target, load_id
        )
        _upsert_rows(
            target,
            _select_rows_to_upsert(target, valid_df, key, order),
            df.columns,
            key,
            load_id,
        )

    return TableSink(target, process_batch)


def summary_sink(summary: Summary, summarize: Transform) -> TableSink:
    """Add each micro-batch's aggregates to a summary table."""
    return TableSink(
        summary.target, lambda df, load_id: summary.add(summarize(df), load_id)
    )


def retracting_sink(
    summary: Summary, key: Sequence[str], loaded_at: str, summarize: Transform
) -> TableSink:
    """Maintain a summary over each key's latest row, retracting the previous row's contribution.

    ``summarize`` receives rows with a ``weight`` of 1 for additions and -1 for retractions. The SUMMARY_latest
    state table stores each key's latest row.
    """

    def process_batch(df: DataFrame, load_id: str) -> None:
        state_table = _open_state_table(summary.target, "latest", df, key)
        valid_df = df.filter(not_null(*key, loaded_at))
        changed_df = _update_state(
            state_table, valid_df, key, [loaded_at], load_id
        ).filter(col(LOAD_ID) == load_id)
        additions_df = changed_df.select(*df.columns, lit(1).alias("weight"))
        retractions_df = changed_df.filter(not_null(PREVIOUS_ROW)).select(
            f"{PREVIOUS_ROW}.*", lit(-1).alias("weight")
        )
        summary.add(summarize(additions_df.unionByName(retractions_df)), load_id)

    return TableSink(summary.target, process_batch)


def distinct_rows_sink(target: LakeTable) -> TableSink:
    """Append the distinct rows that are not yet in the table, using null-safe equality.

    Duplicates always fall into the same partition, so only the partitions touched by the micro-batch are read.
    """

    def process_batch(df: DataFrame, load_id: str) -> None:
        row_struct = struct(*df.columns).alias("_row")
        new_df = df.select(row_struct).distinct()
        if target.exists():
            # The semi join can broadcast a small micro-batch, which avoids shuffling the existing rows.
            duplicates_df = (
                target.read_around(df)
                .select(row_struct)
                .join(new_df, "_row", "left_semi")
            )
            new_df = new_df.join(duplicates_df, "_row", "left_anti")
        # Idempotent without a load id: a retry skips rows that are already stored, even after a partial write.
        target.append(new_df.select("_row.*"))

    return TableSink(target, process_batch)


def _open_state_table(
    target: LakeTable, suffix: str, df: DataFrame, key: Sequence[str]
) -> LakeTable:
    """Open the TARGET_suffix state table and recover any interrupted write.

    The table is partitioned by key range if the first key column is an integer.
    """
    is_integer_key = isinstance(df.schema[key[0]].dataType, IntegralType)
    state_table = target.sibling(
        suffix,
        (
            Partitioning(ranges=KeyRanges(key[0], bits=16, count=4096))
            if is_integer_key
            else None
        ),
    )
    state_table.recover()
    return state_table


def _update_state(
    state_table: LakeTable,
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    load_id: str,
    lowest: bool = False,
) -> DataFrame:
    """Upsert the batch's top-ranked rows once per ``load_id`` and return state covering at least the batch's keys.

    The state table is written before the target, so a retry after a failure between the two sees the same state.
    """
    if not state_table.has_loaded(load_id):
        updates_df = _select_rows_to_upsert(
            state_table, df, key, order, lowest
        ).withColumn(LOAD_ID, lit(load_id))
        _upsert_rows(state_table, updates_df, updates_df.columns, key, load_id)
    return state_table.read_near(df.select(*key))


def _select_rows_to_upsert(
    table: LakeTable,
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    lowest: bool = False,
) -> DataFrame:
    """Return each key's top-ranked batch row if the key is new or the row outranks the existing one.

    The greatest row by ``order`` ranks first, or the least if ``lowest``. The existing row is added as PREVIOUS_ROW.
    """
    keys_df = df.select(*key)
    sort_key = row_sort_key(df, key, order)
    existing_df = table.read_near(keys_df) if table.exists() else df.limit(0)
    if can_broadcast(keys_df):
        # A broadcast semi join avoids shuffling the existing rows. With too many keys it would add a shuffle.
        existing_df = semi_join(existing_df, keys_df)
    previous_df = existing_df.select(*key, struct(*df.columns).alias(PREVIOUS_ROW))
    previous_sort_key = row_sort_key(df, key, order, within=PREVIOUS_ROW)
    should_replace = (
        sort_key < previous_sort_key if lowest else sort_key > previous_sort_key
    )
    candidates_df = (least if lowest else greatest)(df, key, order).join(
        previous_df, [*key], "left"
    )
    return candidates_df.filter(isnull(PREVIOUS_ROW) | should_replace).select(
        *df.columns, PREVIOUS_ROW
    )


def _upsert_rows(
    table: LakeTable,
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    load_id: str,
) -> None:
    """Upsert ``columns`` of ``df``. If they include PREVIOUS_ROW, only keys with a previous row are looked up."""
    if not table.exists():
        table.overwrite(df.select(*columns), [load_id])
        return

    def get_keys_to_replace(updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.filter(not_null(PREVIOUS_ROW))
            if PREVIOUS_ROW in columns
            else updates_df
        ).select(*key)

    table.exchange(df.select(*columns), get_keys_to_replace, [load_id])
