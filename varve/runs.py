"""Entry point for running a business date's daily jobs idempotently and reporting their metrics."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, to_date
from pyspark.sql.types import StructType

from varve.declared import Declaration
from varve.errors import InvalidTarget
from varve.functions.dates import OPEN_END, as_date, as_time
from varve.jobs import (
    ACCOUNT_SCD_SPEC,
    NIGHTLY,
    account_feed,
    account_history,
    account_snapshot,
    staged_transactions,
)
from varve.loads.history import HistoryLoad
from varve.loads.incremental import IncrementalLoad
from varve.loads.snapshot import SnapshotLoad
from varve.operators import history, snapshot
from varve.operators.rows import filter_by_day
from varve.operators.versioning import VersioningSpec
from varve.session import run_in_parallel
from varve.sources.lake import MAX_SMALL_FILES, Lake
from varve.sources.registry import Sources
from varve.sources.schemas import conform_to_schema
from varve.sources.table import Store, Table

log = logging.getLogger(__name__)

# Built-in jobs, which need no declaration.
JOB_NAMES = ("transactions", "history", "snapshot")


class JobResult(NamedTuple):
    """Row count metrics for a job run. ``rows_ended`` counts rows that were deleted or closed."""

    job_name: str
    business_date: date
    rows_added: int
    rows_ended: int
    target_rows: int


@dataclass(frozen=True)
class _Run:
    day: date
    time: datetime
    full_refresh: bool
    load_id: str


class _Job(ABC):
    """A load paired with its source DataFrame."""

    def __init__(
        self,
        name: str,
        load: IncrementalLoad | HistoryLoad | SnapshotLoad,
        source: DataFrame,
    ):
        self.name = name
        self.load = load
        self.source = source
        self.target = load.target

    @abstractmethod
    def apply(self, run: _Run) -> None: ...

    @abstractmethod
    def backfill(self, through: date | None) -> None: ...

    @abstractmethod
    def target_schema(self) -> StructType: ...

    @abstractmethod
    def live_rows(self) -> int:
        """Count the target's current rows without scanning closed rows."""

    def incoming_rows(self, run: _Run) -> int | None:
        """Count the rows the run will add, or return None if the job never deletes and the row count delta suffices."""
        return None

    def run_once(self, run: _Run) -> JobResult:
        """Apply the run idempotently. Pre-run counts are journaled so a retry reports the same metrics after any failure."""
        journal = self.target.journal
        if metrics := journal.get(f"effect-{run.load_id}"):
            log.info("%s: %s is done already", self.name, run.load_id)
            return JobResult(self.name, run.day, **metrics)

        self.target.recover()
        if not self.target.has_loaded(run.load_id):
            journal.put(
                f"before-{run.load_id}",
                {**self._tally(), "incoming": self.incoming_rows(run)},
            )
            self.apply(run)
        counts_after = self._tally()
        counts_before = journal.get(f"before-{run.load_id}") or counts_after

        rows_added = (
            counts_after["rows"] - counts_before["rows"]
            if counts_before.get("incoming") is None
            else counts_before["incoming"]
        )
        rows_ended = counts_before["live"] + rows_added - counts_after["live"]
        metrics = {
            "rows_added": rows_added,
            "rows_ended": rows_ended,
            "target_rows": counts_after["rows"],
        }
        journal.put(f"effect-{run.load_id}", metrics)
        return JobResult(self.name, run.day, **metrics)

    def _tally(self) -> dict[str, int]:
        if not self.target.exists():
            return {"rows": 0, "live": 0}
        return {"rows": self.target.row_count(), "live": self.live_rows()}


class _IncrementalJob(_Job):
    def apply(self, run: _Run) -> None:
        self.load.run(
            self.source, run.day, full_refresh=run.full_refresh, load_id=run.load_id
        )

    def backfill(self, through: date | None) -> None:
        self.load.backfill(self.source, through)

    def target_schema(self) -> StructType:
        return self.load.schema

    def live_rows(self) -> int:
        return self.target.row_count()

    def incoming_rows(self, run: _Run) -> int:
        is_full_load = run.full_refresh or not self.target.exists()
        return (
            self.source
            if is_full_load
            else filter_by_day(self.source, self.load.loaded_at, run.day)
        ).count()


class _HistoryJob(_Job):
    def apply(self, run: _Run) -> None:
        self.load.run(self.source, run.day, load_id=run.load_id)

    def backfill(self, through: date | None) -> None:
        self.load.backfill(
            _filter_through_day(self.source, self.load.spec.changed_at, through)
        )

    def target_schema(self) -> StructType:
        return history.opened(self.source, self.load.spec).schema

    def live_rows(self) -> int:
        return self.target.read_slice(self.load.spec.valid_to, OPEN_END).count()


class _SnapshotJob(_Job):
    def __init__(
        self, name: str, load: SnapshotLoad, source: DataFrame, runs_at: timedelta
    ):
        super().__init__(name, load, source)
        self.runs_at = runs_at

    def apply(self, run: _Run) -> None:
        self.load.run(self.source, run.day, run.time, load_id=run.load_id)

    def backfill(self, through: date | None) -> None:
        self.load.backfill(
            _filter_through_day(self.source, self.load.loaded_at, through), self.runs_at
        )

    def target_schema(self) -> StructType:
        return snapshot.opened(self.source, self.load.spec).schema

    def live_rows(self) -> int:
        return self.target.read_slice(self.load.spec.valid_to, None).count()


def run_jobs(
    sources: Sources,
    store: Store,
    job_names: Sequence[str],
    business_date: date | str,
    run_time: datetime | str,
    *,
    full_refresh: bool = False,
    rerun: bool = False,
    column_prefix: str = "",
    threads: int = 1,
    declared: Mapping[str, Declaration] | None = None,
) -> list[JobResult]:
    """Run the named jobs for one business date. Arguments, sources and targets are validated before any write.

    Jobs already completed for this date are skipped, so repeating the call resumes an interrupted run.
    A ``rerun`` or ``full_refresh`` is a separate run, identified by its run time, and resumes the same way.
    A full refresh rebuilds only incremental tables, because history tables hold data no longer in their sources.

    Job names are resolved against the ``declared`` loads first, then ``JOB_NAMES``.
    """
    day = as_date(business_date)
    time = as_time(run_time)
    load_id = (
        f"{day}-again-{time:%Y%m%dT%H%M%S}"
        if rerun or full_refresh
        else day.isoformat()
    )
    run = _Run(day, time, full_refresh, load_id)
    jobs = _build_validated_jobs(
        sources, store, job_names, column_prefix, declared or {}
    )
    return run_in_parallel(
        sources.spark,
        lambda job: job.run_once(run),
        jobs,
        _effective_thread_count(threads, store),
    )


def backfill_jobs(
    sources: Sources,
    store: Store,
    job_names: Sequence[str],
    through: date | str | None = None,
    *,
    column_prefix: str = "",
    threads: int = 1,
    declared: Mapping[str, Declaration] | None = None,
) -> list[Table]:
    """Backfill and return the named jobs' target tables. Raise ``InvalidTarget`` if any already exists.

    ``through`` is the last complete day; later days are left to daily runs. If omitted, history and snapshot loads
    process all days, and incremental loads process all but the source's latest day.
    """
    last_day = through and as_date(through)
    jobs = _build_validated_jobs(
        sources, store, job_names, column_prefix, declared or {}
    )
    _require_targets_absent(jobs)
    run_in_parallel(
        sources.spark,
        lambda job: job.backfill(last_day),
        jobs,
        _effective_thread_count(threads, store),
    )
    return [job.target for job in jobs]


def import_table(
    sources: Sources,
    store: Store,
    job_name: str,
    df: DataFrame,
    *,
    column_prefix: str = "",
    declared: Mapping[str, Declaration] | None = None,
) -> Table:
    """Initialize a job's target from an externally maintained table, so later runs continue from its state."""
    [job] = _build_validated_jobs(
        sources, store, [job_name], column_prefix, declared or {}
    )
    _require_targets_absent([job])
    job.target.overwrite(
        conform_to_schema(df, job.target_schema().toNullable(), job.target.name)
    )
    return job.target


def compact_targets(
    sources: Sources,
    store: Store,
    job_names: Sequence[str],
    max_small_files: int = MAX_SMALL_FILES,
    *,
    column_prefix: str = "",
    declared: Mapping[str, Declaration] | None = None,
) -> dict[str, int]:
    """Compact small files in the named jobs' targets. Return the number of partitions rewritten per table."""
    if not isinstance(store, Lake):
        raise InvalidTarget("only the tables of a lake have files to compact")
    targets = [
        job.target
        for job in _build_validated_jobs(
            sources, store, job_names, column_prefix, declared or {}
        )
    ]
    return {
        target.name: target.compact(max_small_files)
        for target in targets
        if target.exists()
    }


def _require_targets_absent(jobs: Sequence[_Job]) -> None:
    for job in jobs:
        job.target.recover()
        if job.target.exists():
            raise InvalidTarget(
                f"{job.target.name} exists already and would be replaced"
            )


def _effective_thread_count(threads: int, store: Store) -> int:
    return threads if store.takes_parallel_loads else 1


def _filter_through_day(df: DataFrame, column: str, last_day: date | None) -> DataFrame:
    """Filter to rows on or before ``last_day``, if given. Null dates are kept so the load can quarantine them."""
    return (
        df
        if last_day is None
        else df.filter((to_date(column) <= last_day) | isnull(column))
    )


def _build_validated_jobs(
    sources: Sources,
    store: Store,
    job_names: Sequence[str],
    column_prefix: str,
    declared: Mapping[str, Declaration],
) -> list[_Job]:
    known_names = [*JOB_NAMES, *declared]
    if unknown_names := [name for name in job_names if name not in known_names]:
        raise ValueError(f"unknown jobs {unknown_names}; known are {known_names}")
    jobs = [
        (
            _build_declared_job(declared[name], sources, store, column_prefix)
            if name in declared
            else _build_standard_job(name, sources, store, column_prefix)
        )
        for name in dict.fromkeys(job_names)
    ]
    for job in jobs:
        log.info(
            "%s: %s %s",
            job.name,
            "continuing" if job.target.exists() else "creating",
            job.target.name,
        )
    return jobs


def _build_standard_job(
    name: str, sources: Sources, store: Store, column_prefix: str
) -> _Job:
    account_spec = VersioningSpec(
        ACCOUNT_SCD_SPEC.key, ACCOUNT_SCD_SPEC.changed_at, column_prefix
    )
    if name == "transactions":
        return _IncrementalJob(
            name, staged_transactions(store), sources.read("raw_transactions")
        )
    if name == "history":
        return _HistoryJob(
            name, account_history(store, spec=account_spec), account_feed(sources)
        )
    return _SnapshotJob(
        name,
        account_snapshot(store, spec=account_spec),
        sources.read("account_extracts"),
        NIGHTLY,
    )


def _build_declared_job(
    declaration: Declaration, sources: Sources, store: Store, column_prefix: str
) -> _Job:
    source_df = declaration.rows(sources)
    load = declaration.load(source_df, store, column_prefix)
    if isinstance(load, SnapshotLoad):
        return _SnapshotJob(
            declaration.name, load, source_df, timedelta(hours=declaration.run_hour)
        )
    return (_HistoryJob if isinstance(load, HistoryLoad) else _IncrementalJob)(
        declaration.name, load, source_df
    )
