"""Key-based incremental loads into a target table."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from varve.errors import SchemaMismatch
from varve.functions.dates import as_date, literal
from varve.loads.quarantine import LOAD_ID, quarantine_rejected
from varve.operators.calendar import collect_distinct_days
from varve.operators.incremental import (
    OUTCOME,
    latest_batch,
    merge_update,
    resolve_updates,
)
from varve.operators.joins import lookup_join, semi_join
from varve.operators.rows import greatest, filter_by_day
from varve.operators.screening import REJECT_REASON, reject_nulls
from varve.session import materialize
from varve.sources.lake import LakeTable
from varve.sources.schemas import column_types, conform_to_schema
from varve.sources.table import Partitioning, Table


@dataclass(frozen=True)
class IncrementalLoad:
    """Loads a source into ``target``, which has the columns of ``schema``, one load day at a time.

    Each daily batch replaces all existing rows with the same ``key``. ``loaded_at`` is the source's load time column.
    """

    target: Table
    schema: StructType
    key: Sequence[str]
    loaded_at: str

    def __post_init__(self) -> None:
        if (
            isinstance(self.key, str)
            or not self.key
            or not set(self.key) <= set(self.schema.names)
        ):
            raise ValueError(
                f"the key must be a list of the target's columns, not {self.key!r}"
            )

    def run(
        self,
        source: DataFrame,
        business_date: date | str,
        *,
        full_refresh: bool = False,
        load_id: str | None = None,
    ) -> None:
        """Load one business date. The initial load and a full refresh load the entire source instead.

        Only a full refresh may change the target schema. Rerunning a completed day reapplies it. Rerunning an
        interrupted day only completes the pending load.
        """
        day = as_date(business_date)
        load_id = load_id or day.isoformat()
        if load_id in self.target.recover() and not full_refresh:
            return
        if full_refresh or not self.target.exists():
            self.target.rebuild(self._shaped(source), [load_id])
        else:
            self._require_stored_columns()
            self.target.delete_insert(
                self._shaped(filter_by_day(source, self.loaded_at, day)),
                self.key,
                [load_id],
            )

    def backfill(self, source: DataFrame, through: date | str | None = None) -> None:
        """Overwrite the target with the result of replaying every complete load day, in order, into an empty table.

        ``through`` is the last complete day. If it is omitted, the source's latest day is treated as incomplete
        and left to a daily run or to ``catch_up``.
        """
        days = collect_distinct_days(source, self.loaded_at)
        complete_days = (
            days[:-1]
            if through is None
            else [day for day in days if day <= as_date(through)]
        )
        load_day = to_date(self.loaded_at)
        backfill_df = (
            source.filter(load_day <= literal(complete_days[-1]))
            if complete_days
            else source.limit(0)
        )
        load_ids = [day.isoformat() for day in complete_days[-1:]]
        self.target.overwrite(
            self._shaped(latest_batch(backfill_df, self.key, load_day)), load_ids
        )

    def catch_up(
        self, source: DataFrame, through: date | str | None = None
    ) -> list[date]:
        """Load the days after the latest loaded day, in date order, and return them.

        Loaded days are not reprocessed, so if rows are still arriving, pass the last complete day as
        ``through``. Skipped days before the latest loaded day are ignored, since loading them now would overwrite
        newer corrections.

        Each calendar month is committed as one batch: its partitions are rewritten once instead of thirty
        times, and an interruption loses at most one month of work.
        """
        self.target.create(self.schema)
        self._require_stored_columns()
        load_day = to_date(self.loaded_at)
        if through is not None:
            source = source.filter(load_day <= as_date(through))
        days_desc = reversed(collect_distinct_days(source, self.loaded_at))
        pending_days = sorted(
            takewhile(
                lambda day: not self.target.has_loaded(day.isoformat()), days_desc
            )
        )
        for _, group in groupby(pending_days, key=lambda day: (day.year, day.month)):
            month_days = list(group)
            month_df = source.filter(
                load_day.between(literal(month_days[0]), literal(month_days[-1]))
            )
            batch = latest_batch(month_df, self.key, load_day)
            self.target.delete_insert(
                self._shaped(batch), self.key, [day.isoformat() for day in month_days]
            )
        return pending_days

    def upsert(self, source: DataFrame, delete_flag: str, load_id: str) -> None:
        """Upsert the latest source row for each key, or delete the key if that row's ``delete_flag`` is true."""
        valid_df = quarantine_rejected(
            reject_nulls(source, (*self.key, self.loaded_at)), self.target, load_id
        )
        with self.target.frozen(
            greatest(valid_df, self.key, [self.loaded_at])
        ) as latest_df:
            upserts = self._shaped(latest_df.filter(~col(delete_flag).eqNullSafe(True)))
            self.target.rewrite_keys(
                latest_df.select(*self.key), lambda _: upserts, [load_id]
            )

    def _require_stored_columns(self) -> None:
        stored_types = column_types(self.target.schema())
        declared_types = column_types(self.schema)
        if changed_cols := sorted(
            {name for name, _ in stored_types.items() ^ declared_types.items()}
        ):
            raise SchemaMismatch(
                f"{self.target.name}: only a full refresh can change the columns {changed_cols}"
            )

    def _shaped(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema, self.target.name, drop_extra=True)


def last_complete_day(target: LakeTable) -> date | None:
    """Return the latest day recorded as loaded by a backfill, a daily run or a catch-up."""
    days = sorted(
        (
            load_id
            for load_id in target.load_ids()
            if re.fullmatch(r"\d{4}-\d\d-\d\d", load_id)
        ),
        reverse=True,
    )
    return next((as_date(day) for day in days if target.has_loaded(day)), None)


def update_in_place(
    target: Table,
    updates: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    load_id: str,
) -> DataFrame:
    """Update ``update_cols`` in the rows that match on ``key``, and return the target with an ``outcome`` column.

    No rows are inserted. If a key has conflicting updates, its rows are unchanged and the updates go to TARGET_ambiguous.
    """
    target.recover()
    matched_updates = semi_join(
        updates.select(*key, *update_cols), target.read().select(*key)
    )
    with target.frozen(matched_updates) as staged:
        resolved = materialize(resolve_updates(staged, key, update_cols), "updates")
        is_valid = col(OUTCOME) == "updated"
        ambiguous = semi_join(
            staged, resolved.filter(~is_valid).select(*key)
        ).withColumn(REJECT_REASON, lit("ambiguous"))
        target.sibling("ambiguous", Partitioning(LOAD_ID)).put_slice(
            LOAD_ID, load_id, ambiguous
        )
    valid_updates = resolved.filter(is_valid)
    target.rewrite_keys(
        valid_updates.select(*key),
        lambda df: merge_update(df, valid_updates, key).drop(OUTCOME),
        [load_id],
    )
    return lookup_join(target.read(), resolved.select(*key, OUTCOME), key).fillna(
        {OUTCOME: "unmatched"}
    )


def delete_keys(target: Table, keys: DataFrame) -> None:
    """Delete the target rows that match a row of ``keys``."""
    target.rewrite_keys(keys, lambda df: df.limit(0))
