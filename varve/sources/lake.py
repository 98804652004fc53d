"""Lake tables: files on shared storage, modified through the Spark catalog.

Plain file tables do not support UPDATE or DELETE, so changes are applied in three steps:

1. Stage: write the new contents of partitions with updates or deletes, and the rows to append to other partitions,
   to a staging table. The target is untouched.
2. Commit: record in the journal that the staging table is complete, along with the existing files of the partitions
   being appended to. From this point, the change is guaranteed to be applied.
3. Publish: apply the appends and partition overwrites from the staging table.

A run interrupted before step 2 has changed nothing; after step 2, the next run completes step 3 first. Appends are not
idempotent, so recovery skips an append that has completed. Otherwise it overwrites the append partitions too, with
the rows from their recorded files plus the new rows.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    input_file_name,
    isnotnull,
    substring_index,
)
from pyspark.sql.types import StructType

from varve.errors import InvalidTarget
from varve.functions.dates import literal
from varve.operators.joins import (
    split_by_keys,
    semi_join,
    filter_by_key_range,
    anti_join,
)
from varve.session import (
    can_broadcast,
    materialize,
    scratch_folder,
    shared_folder,
    unique_name,
)
from varve.sources.catalog import (
    catalog_table,
    in_partitions,
    null_safe_isin,
    split_by_partitions,
)
from varve.sources.files import Folder
from varve.sources.journal import FileJournal
from varve.sources.schemas import column_types, conform_to_schema
from varve.sources.staging import StagingArea
from varve.sources.table import Partitioning, Transform, Table, validate_identifier

log = logging.getLogger(__name__)

# Below this size, Spark estimates that opening a file costs more than reading it.
SMALL_FILE_BYTES = 4 << 20
MAX_SMALL_FILES = 4


@dataclass(frozen=True)
class Lake:
    """A catalog schema whose tables are stored under ``root``/``schema``."""

    spark: SparkSession
    root: str
    schema: str = "lake"
    table_format: str = "parquet"

    takes_parallel_loads: ClassVar[bool] = True

    def __post_init__(self) -> None:
        # Fail fast: only large loads need scratch space, so a missing setting would otherwise surface mid-load.
        shared_folder(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = "parquet") -> "Lake":
        """Return an empty lake in the cluster's shared scratch folder."""
        return cls(
            spark, scratch_folder(spark, "lake"), unique_name("lake"), table_format
        )

    @cached_property
    def location(self) -> str:
        return Folder(self.spark, f"{self.root}/{self.schema}").uri()

    def table(self, name: str, partitioning: Partitioning | None = None) -> "LakeTable":
        return LakeTable(self, name, partitioning)

    def beside(self, suffix: str) -> "Lake":
        """Return the lake for the schema ``{schema}_{suffix}`` under the same root."""
        return self.in_schema(f"{self.schema}_{suffix}")

    def in_schema(self, schema: str) -> "Lake":
        return replace(self, schema=validate_identifier(schema))

    def create_schema(self) -> None:
        statement = f"CREATE SCHEMA IF NOT EXISTS {validate_identifier(self.schema)} LOCATION :location"
        self.spark.sql(statement, args={"location": self.location})


@dataclass(frozen=True)
class _StagedChange:
    """The journal record of a staged change. If ``filled`` is None, the change replaces the whole table.

    ``filled``, ``emptied`` and ``gaining`` list the partitions to overwrite, drop and append to, respectively.
    ``schema`` is set if the columns change, and ``row_count`` if the table's row count is being tracked.
    """

    staging: str
    load_ids: Sequence[str]
    filled: list | None = None
    emptied: list | None = None
    gaining: Sequence = ()
    old_files: Sequence[str] = ()
    schema: dict | None = None
    row_count: int | None = None


class LakeTable(Table):
    """A table in a lake. Without ``partitioning``, every change rewrites the whole table."""

    def __init__(self, lake: Lake, name: str, partitioning: Partitioning | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.short_name = name
        self.name = validate_identifier(f"{lake.schema}.{name}")
        self.location = f"{lake.location}/{name}"
        self.partitioning = partitioning
        self.journal_location = f"{lake.location}/_journal/{name}"
        self.journal = FileJournal(Folder(self.spark, self.journal_location))
        self._catalog = catalog_table(
            self.spark, self.name, validate_identifier(lake.table_format)
        )
        self._frozen_batch = StagingArea(
            self.spark, lake.schema, f"{name}__batch", f"{lake.location}/_staging"
        )
        self._next_content = StagingArea(
            self.spark, lake.schema, f"{name}__next", f"{lake.location}/_staging"
        )
        self._redone_content = StagingArea(
            self.spark, lake.schema, f"{name}__redo", f"{lake.location}/_staging"
        )
        self._partition_columns = partitioning.columns if partitioning else []
        self._is_checked = False

    def exists(self) -> bool:
        if not self._is_checked and (
            self.spark.catalog.tableExists(self.name) or self._declare_again()
        ):
            self._check_layout()
            # Another process may have written since this session last listed the files.
            self.spark.catalog.refreshTable(self.name)
            self._is_checked = True
        return self._is_checked

    def read(self) -> DataFrame:
        return self._read(None)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        return self._read(self._partitions_of(df))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, pruned as far as the table's layout allows."""
        return self._visible(self._near(keys_df))

    def read_slice(self, column: str, value: Any) -> DataFrame:
        return self._visible(self._around_slice(column, value)).filter(
            col(column).eqNullSafe(literal(value))
        )

    def read_with_value(self, column: str) -> DataFrame:
        can_prune = self.partitioning and self.partitioning.source == column
        return self._visible(
            self._stored(None).filter(
                isnotnull(self._partition_columns[0] if can_prune else column)
            )
        )

    def row_count(self) -> int:
        """Return the row count, cached in the journal on first use and updated incrementally by partition rewrites."""
        self.recover()
        if (size := self.journal.get("size")) is None:
            size = {"rows": self._stored(None).count()}
            self.journal.put("size", size)
        return size["rows"]

    def load_ids(self) -> list[str]:
        """Return all load IDs in the journal. Use ``has_loaded`` to check whether one is still marked as loaded."""
        prefix = self._loaded_entry("")
        return [
            entry.removeprefix(prefix)
            for entry in self.journal.entries()
            if entry.startswith(prefix)
        ]

    def append(self, df: DataFrame) -> None:
        self.recover()
        if self.exists():
            df = self._laid_out(self._conformed(df))
            self.journal.put("pending", {"append": True})
            self._catalog.append(df)
            self._mark_done(())
        else:
            self._create_from(self._laid_out(df), ())

    def overwrite(self, df: DataFrame, load_ids: Sequence[str] = ()) -> None:
        self.recover()
        if self.exists():
            self._replace(None, self._conformed(df), load_ids)
        else:
            self._create_from(self._laid_out(df), load_ids)

    def rebuild(self, df: DataFrame, load_ids: Sequence[str] = ()) -> None:
        self.recover()
        if self.exists() and column_types(df.schema) != column_types(self.schema()):
            staged_df = self._stage(df)
            self._commit(
                _StagedChange(
                    self._next_content.location,
                    load_ids,
                    schema=staged_df.schema.jsonValue(),
                )
            )
        else:
            self.overwrite(df, load_ids)

    def put_slice(self, column: str, value: Any, df: DataFrame) -> None:
        if self.partitioning != Partitioning(column):
            raise InvalidTarget(f"{self.name} is not partitioned by {column}")
        self.recover()
        slice_df = df.withColumn(column, literal(value))
        if self.exists():
            self._note_size(None)
            self._catalog.overwrite_partition(
                self._conformed(slice_df), [column], [value]
            )
        else:
            self._create_from(slice_df, ())

    def rewrite_slice(
        self,
        column: str,
        value: Any,
        transform: Transform,
        load_ids: Sequence[str] = (),
    ) -> None:
        self.recover()
        if (
            self.partitioning
            and self.partitioning.source == column
            and not self.partitioning.ranges
        ):
            partitions = {(self.partitioning.partition_of(value),)}
        else:
            partitions = self._partitions_of(self._around_slice(column, value))
        target_df = self._read(partitions)
        in_slice = col(column).eqNullSafe(literal(value))
        transformed_df = conform_to_schema(
            transform(target_df.filter(in_slice)), target_df.schema, self.name
        )
        self._replace(
            partitions,
            transformed_df.unionByName(target_df.filter(~in_slice)),
            load_ids,
        )

    def rewrite_keys(
        self, keys_df: DataFrame, transform: Transform, load_ids: Sequence[str] = ()
    ) -> None:
        self.recover()
        partitions, keys_df = self._locate(keys_df)
        target_df = self._read(partitions)
        matched_df, unmatched_df = split_by_keys(target_df, keys_df)
        self._replace(
            partitions,
            unmatched_df.unionByName(
                conform_to_schema(transform(matched_df), target_df.schema, self.name)
            ),
            load_ids,
        )

    def delete_insert(
        self,
        batch_df: DataFrame,
        key_columns: Sequence[str],
        load_ids: Sequence[str] = (),
    ) -> None:
        self.exchange(batch_df, lambda df: df.select(*key_columns), load_ids)

    def exchange(
        self,
        batch_df: DataFrame,
        get_delete_keys: Transform,
        load_ids: Sequence[str] = (),
    ) -> None:
        """Delete the rows matching the keys returned by ``get_delete_keys``, and insert ``batch_df``.

        The keys are derived from a materialized copy of the batch. That copy is also the first part of the staged
        change, so the batch is staged only once.
        """
        self.recover()
        staged_df = self._visible(self._stage(self._conformed(batch_df)))
        self._frozen_batch.drop()
        try:
            partitions, keys_df = self._locate(get_delete_keys(staged_df))
            self._next_content.add(anti_join(self._stored(partitions), keys_df))
        except Exception:
            self._next_content.drop()
            raise
        self._commit_staged(partitions, load_ids)

    def rewrite_partitions(
        self, affected_df: DataFrame, transform: Transform, load_ids: Sequence[str] = ()
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to by applying ``transform`` to all their rows."""
        self.recover()
        partitions = self._partitions_of(affected_df)
        self._replace(
            partitions, self._conformed(transform(self._read(partitions))), load_ids
        )

    def compact(
        self, tolerated: int = MAX_SMALL_FILES, small_bytes: int = SMALL_FILE_BYTES
    ) -> int:
        """Compact partitions with more than ``tolerated`` small files, and return how many were rewritten.

        The data is unchanged, and finding these partitions scans only the small files. An unpartitioned table counts
        as one partition.
        """
        self.recover()
        df = self._stored(None).filter(col("_metadata.file_size") < small_bytes)
        file_counts = df.groupBy(*self._partition_columns).agg(
            count_distinct("_metadata.file_path").alias("_files")
        )
        to_compact = set(
            map(
                tuple,
                file_counts.filter(col("_files") > tolerated).drop("_files").collect(),
            )
        )
        if to_compact and self.partitioning:
            self._replace(to_compact, self._read(to_compact), ())
        elif to_compact:
            self._replace(None, self.read().hint("rebalance"), ())
        return len(to_compact)

    def freeze(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a staging table, which is kept until the next batch replaces it."""
        self.lake.create_schema()
        return self._frozen_batch.fill(df)

    @contextmanager
    def frozen(self, df: DataFrame) -> Iterator[DataFrame]:
        batch_df = self.freeze(df)
        try:
            yield batch_df
        finally:
            self._frozen_batch.drop()

    def recover(self) -> list[str]:
        change = self.journal.get("pending")
        if change is None:
            return []
        log.warning("%s: settling a change that was stopped midway", self.name)
        self.lake.create_schema()
        self._frozen_batch.drop_leftovers()
        match change:
            case {"publish": details}:
                self._redo(_StagedChange(**details))
                return details["load_ids"]
            case {"create": load_ids}:
                self._forget_first_write(load_ids)
            case {"append": _}:
                # The append may have written to new partitions that are not yet registered in the catalog.
                if self.exists() and self.partitioning:
                    self._catalog.find_partitions()
                self._mark_done(())
        return []

    def publish(
        self, staged_df: DataFrame, to_overwrite: list | None, to_drop: list | None
    ) -> None:
        """Overwrite and drop the given partitions (step 3). If ``to_overwrite`` is None, overwrite the whole table."""
        if to_overwrite is None:
            self._catalog.overwrite_all(staged_df)
        else:
            self._catalog.overwrite_partitions(
                staged_df, self._partition_columns, to_overwrite, to_drop
            )

    def sibling(
        self, suffix: str, partitioning: Partitioning | None = None
    ) -> "LakeTable":
        return self.lake.table(f"{self.short_name}_{suffix}", partitioning)

    def _check_layout(self) -> None:
        """Validate that the catalog entry matches this table. A partition overwrite could wipe a mismatched table."""
        actual = self._catalog.describe()
        if actual.is_view:
            raise InvalidTarget(f"{self.name} is a view, not a table")
        if Folder(self.spark, actual.location).uri() != self.location:
            raise InvalidTarget(
                f"{self.name} lies in {actual.location}, not in {self.location}"
            )
        if actual.table_format.lower() != self.lake.table_format.lower():
            raise InvalidTarget(
                f"{self.name} is stored as {actual.table_format}, not {self.lake.table_format}"
            )
        if self.partitioning and actual.partition_columns != self._partition_columns:
            raise InvalidTarget(
                f"{self.name} is not partitioned by {', '.join(self._partition_columns)}"
            )

    def _declare_again(self) -> bool:
        """Re-register an existing table in a catalog that does not persist across sessions."""
        layout = self.journal.get("layout")
        if layout is None:
            return False
        if not Folder(self.spark, self.location).exists():
            raise InvalidTarget(
                f"the files of {self.name} are gone; to start over, remove {self.journal_location} too"
            )
        self.lake.create_schema()
        # Tables from version 0.1 have at most one partition column, stored under a legacy key.
        columns = layout.get("partition_columns") or list(
            filter(None, [layout.get("partition_column")])
        )
        self._catalog.declare(
            StructType.fromJson(layout["schema"]), columns, self.location
        )
        if columns:
            self._catalog.find_partitions()
        return True

    def _create_from(self, df: DataFrame, load_ids: Sequence[str]) -> None:
        """Create the table without staging, since this can only overwrite an incomplete earlier attempt."""
        folder = Folder(self.spark, self.location)
        if folder.names() and self.journal.get("abandoned") is None:
            raise InvalidTarget(
                f"{self.location} holds files that are not those of {self.name}"
            )
        self.lake.create_schema()
        self.journal.put("pending", {"create": list(load_ids)})
        folder.create()
        self._catalog.declare(df.schema, self._partition_columns, self.location)
        self._catalog.overwrite_all(df.select(*self.spark.table(self.name).columns))
        self._note_layout(df.schema.jsonValue())
        self._mark_done(load_ids)
        self._is_checked = True

    def _forget_first_write(self, load_ids: Sequence[str]) -> None:
        """Drop a partially created table from the catalog, so the next load runs as an initial load."""
        self.journal.put("abandoned", {})
        for entry in ("layout", *map(self._loaded_entry, load_ids)):
            self.journal.put(entry, None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.journal.put("pending", None)
        self._is_checked = False

    def _replace(
        self, partitions: set | None, df: DataFrame, load_ids: Sequence[str]
    ) -> None:
        """Replace ``partitions`` (the whole table if None) with ``df``. Rows for other partitions are appended."""
        self._stage(df)
        self._commit_staged(partitions, load_ids)

    def _stage(self, df: DataFrame) -> DataFrame:
        """Start a change by staging ``df`` without a shuffle. Rows are clustered by partition at publish time."""
        return self._next_content.fill(
            self.partitioning.add_to(df) if self.partitioning else df
        )

    def _commit_staged(self, partitions: set | None, load_ids: Sequence[str]) -> None:
        change = _StagedChange(self._next_content.location, load_ids)
        if partitions is not None:
            staged_partitions = self._partitions_of(self._staged(change))
            to_append = staged_partitions - partitions
            if to_append and self._catalog.commits_at_once:
                # A separate append would be a second commit, exposing a partially applied change to readers.
                self._next_content.add(self._stored(to_append))
                partitions, to_append = partitions | to_append, set()
            old_files = (
                {
                    path.rpartition("/")[2]
                    for path in self._stored(to_append).inputFiles()
                }
                if to_append
                else set()
            )
            to_append = to_append if old_files else set()
            to_overwrite = list(staged_partitions - to_append)
            to_drop = list(partitions - staged_partitions)
            change = replace(
                change,
                filled=to_overwrite,
                emptied=to_drop,
                gaining=list(to_append),
                old_files=list(old_files),
            )
            if size := self.journal.get("size"):
                row_delta = (
                    self._staged(change).count() - self._stored(partitions).count()
                )
                change = replace(change, row_count=size["rows"] + row_delta)
        self._commit(change)

    def _commit(self, change: _StagedChange) -> None:
        self.journal.put("pending", {"publish": asdict(change)})
        self._finish(change)

    def _finish(self, change: _StagedChange, has_gains: bool = False) -> None:
        if change.schema:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._catalog.declare(
                StructType.fromJson(change.schema),
                self._partition_columns,
                self.location,
            )
            self._note_layout(change.schema)
        staged_df = self._staged(change)
        if change.gaining:
            append_df, staged_df = split_by_partitions(
                staged_df, self._partition_columns, change.gaining
            )
            if not has_gains:
                self._catalog.append(self._laid_out(append_df))
        self.publish(self._laid_out(staged_df), change.filled, change.emptied)
        self._mark_done(change.load_ids, change.row_count)
        self._next_content.drop()

    def _redo(self, change: _StagedChange) -> None:
        """Complete an interrupted change whose append may have been partially or fully applied.

        The original change stays in the journal until recovery finishes. Data staged during recovery is recorded in
        a separate entry.
        """
        if change.gaining:
            redo = self.journal.get("redo") or {}
            if redo.get("of") != change.staging:
                if self.exists():
                    self._catalog.find_partitions()
                in_old_file = substring_index(input_file_name(), "/", -1).isin(
                    change.old_files
                )
                target_df = self._stored(change.gaining)
                staged_df = self._staged(change)
                append_df, _ = split_by_partitions(
                    staged_df, self._partition_columns, change.gaining
                )
                if target_df.filter(~in_old_file).count() == append_df.count():
                    self._finish(change, has_gains=True)
                    return
                self._redone_content.fill(
                    target_df.filter(in_old_file).union(staged_df)
                )
                redo = {"of": change.staging, "staging": self._redone_content.location}
                self.journal.put("redo", redo)
            change = replace(
                change,
                staging=redo["staging"],
                filled=[*change.filled, *change.gaining],
                gaining=(),
            )
        self._finish(change)
        self._redone_content.drop()

    def _staged(self, change: _StagedChange) -> DataFrame:
        return self.spark.read.schema(self._stored(None).schema).parquet(change.staging)

    def _mark_done(self, load_ids: Sequence[str], row_count: int | None = None) -> None:
        self._note_size(row_count)
        for load_id in load_ids:
            self.journal.put(self._loaded_entry(load_id), {})
        self.journal.put("pending", None)

    def _note_size(self, row_count: int | None) -> None:
        if self.journal.get("size"):
            self.journal.put("size", None if row_count is None else {"rows": row_count})

    def _note_layout(self, schema: dict) -> None:
        self.journal.put(
            "layout", {"schema": schema, "partition_columns": self._partition_columns}
        )

    def _stored(self, partitions: Collection | None) -> DataFrame:
        if not self.exists():
            raise InvalidTarget(f"{self.name} does not exist")
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(in_partitions(self._partition_columns, partitions))
        )

    def _read(self, partitions: Collection | None) -> DataFrame:
        return self._visible(self._stored(partitions))

    def _visible(self, df: DataFrame) -> DataFrame:
        return self.partitioning.hide_in(df) if self.partitioning else df

    def _around_slice(self, column: str, value: Any) -> DataFrame:
        if not self.partitioning or self.partitioning.source != column:
            return self._stored(None)
        return self._stored(None).filter(
            null_safe_isin(
                self._partition_columns[0], [self.partitioning.partition_of(value)]
            )
        )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        ranges = self.partitioning and self.partitioning.ranges
        if ranges and ranges.source in keys_df.columns:
            return filter_by_key_range(
                self._stored(None),
                keys_df.withColumn(ranges.column, ranges.value()),
                ranges.column,
            )
        return filter_by_key_range(self._stored(None), keys_df)

    def _locate(self, keys_df: DataFrame) -> tuple[set | None, DataFrame]:
        """Return the partitions containing any key in ``keys_df``, and the keys to join against them.

        Most keys in a large batch are new, so keeping only existing keys makes that side of the join much smaller.
        """
        if self.partitioning is None:
            return None, keys_df
        matched_df = semi_join(self._near(keys_df), keys_df)
        if not can_broadcast(keys_df):
            columns = dict.fromkeys([*keys_df.columns, *self._partition_columns])
            matched_df = materialize(
                matched_df.select(*columns).distinct(), "stored_keys"
            )
            keys_df = matched_df.select(*keys_df.columns)
        return self._partitions_of(matched_df), keys_df

    def _partitions_of(self, df: DataFrame) -> set | None:
        """Collect the distinct partition values of ``df``. The result is bounded by the table's partition count."""
        if self.partitioning is None:
            return None
        return set(
            map(
                tuple,
                self.partitioning.add_to(df)
                .select(*self._partition_columns)
                .distinct()
                .collect(),
            )
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema(), self.name)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition to write fewer, larger files. Rebalancing splits skewed partitions across tasks."""
        if self.partitioning is None:
            return df
        rebalanced_df = self.partitioning.add_to(df).hint(
            "rebalance", *self._partition_columns
        )
        return self.partitioning.in_file_order(rebalanced_df)
