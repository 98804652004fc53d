"""Common interface for load targets, covering both lake tables and relational database tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from typing import Any, ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    pmod,
    shiftright,
    to_date,
    trunc,
)
from pyspark.sql.types import StructType

from varve.operators.rows import create_literal_df

# Takes existing rows and returns their replacements.
Transform = Callable[[DataFrame], DataFrame]


def validate_identifier(name: str) -> str:
    """Reject a table or schema name that is unsafe to use unquoted in a SQL statement."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table or schema name")
    return name


@dataclass(frozen=True)
class KeyRanges:
    """Assigns ranges of 2 ** ``bits`` consecutive integer keys round-robin to ``count`` partitions.

    New ids are close together and so touch few partitions, while the partition count never exceeds ``count``,
    however the ids are distributed. Null is treated as 0.
    """

    source: str
    bits: int = 20
    count: int = 256

    @property
    def column(self) -> str:
        """The partition column name. It encodes the settings, so a table partitioned differently is rejected."""
        return f"{self.source}_range_{self.bits}_{self.count}"

    def value(self) -> Column:
        return pmod(
            shiftright(coalesce(self.source, lit(0)), self.bits), lit(self.count)
        ).cast("int")


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the ``source`` column, or by its day or month, and then by key ``ranges``.

    Both levels are optional. Derived partition columns are hidden from readers.
    """

    source: str | None = None
    grain: Literal["day", "month"] | None = None
    ranges: KeyRanges | None = None

    @property
    def columns(self) -> list[str]:
        top_level_col = f"{self.source}_{self.grain}" if self.grain else self.source
        return [
            name for name in (top_level_col, self.ranges and self.ranges.column) if name
        ]

    def partition_of(self, value: Any) -> Any:
        """Return the top-level partition value for a value of the ``source`` column."""
        if self.grain is None or value is None:
            return value
        return date(value.year, value.month, value.day if self.grain == "day" else 1)

    def add_to(self, df: DataFrame) -> DataFrame:
        if self.grain and self.columns[0] not in df.columns:
            day = to_date(self.source)
            df = df.withColumn(
                self.columns[0], day if self.grain == "day" else trunc(day, "month")
            )
        if self.ranges and self.ranges.column not in df.columns:
            df = df.withColumn(self.ranges.column, self.ranges.value())
        return df

    def hide_in(self, df: DataFrame) -> DataFrame:
        return df.drop(*[name for name in self.columns if name != self.source])

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort within partitions by partition columns and key, so that selective lookups can skip most file pages."""
        return df.sortWithinPartitions(
            *self.columns, *([self.ranges.source] if self.ranges else [])
        )


class Journal(Protocol):
    """A durable key-value store for small metadata entries about one table."""

    def get(self, entry: str) -> dict | None: ...

    def put(self, entry: str, content: dict | None) -> None: ...


class Store(Protocol):
    """A database schema that contains target tables."""

    takes_parallel_loads: ClassVar[bool]

    def table(self, name: str, partitioning: Partitioning | None = None) -> "Table": ...

    def beside(self, suffix: str) -> "Store": ...

    def in_schema(self, schema: str) -> "Store": ...


class Table(ABC):
    """A persistent table that supports one writer at a time.

    Columns are matched by name, and a mismatch raises an error before anything is written. Operations that
    take ``load_ids`` are atomic, and those ids are marked as loaded if and only if the operation commits.
    """

    spark: SparkSession
    name: str
    journal: Journal

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Raise if the name refers to a view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table. The result is lazy, so it is valid only until the next write."""

    @abstractmethod
    def read_slice(self, column: str, value: Any) -> DataFrame:
        """Read the rows where ``column`` equals ``value``, which may be None."""

    @abstractmethod
    def row_count(self) -> int:
        """Return the row count without fetching the rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data, creating the table if needed.

        On plain files, an interruption at the very end of the write can leave a partial append.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame, load_ids: Sequence[str] = ()) -> None:
        """Create the table from ``df``, or replace all its rows. ``df`` may read from this table."""

    @abstractmethod
    def rebuild(self, df: DataFrame, load_ids: Sequence[str] = ()) -> None:
        """Like ``overwrite``, but also replace the table's schema with that of ``df``."""

    @abstractmethod
    def put_slice(self, column: str, value: Any, df: DataFrame) -> None:
        """Overwrite the slice where ``column = value`` with ``df``, creating the table if needed.

        Intended for data that is not read from this table, so that a failed call can safely be retried.
        """

    @abstractmethod
    def rewrite_slice(
        self,
        column: str,
        value: Any,
        transform: Transform,
        load_ids: Sequence[str] = (),
    ) -> None:
        """Replace the rows where ``column`` equals ``value``, which may be None."""

    @abstractmethod
    def rewrite_keys(
        self, keys_df: DataFrame, transform: Transform, load_ids: Sequence[str] = ()
    ) -> None:
        """Replace the rows that match a row of ``keys_df`` on all its columns. Null keys never match.

        ``keys_df`` is evaluated more than once, so materialize it with ``frozen`` first if its source can change.
        """

    @abstractmethod
    def frozen(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize ``df`` for the duration of a load, isolating it from changes to its source."""

    @abstractmethod
    def recover(self) -> list[str]:
        """Recover from an interrupted run and return the ids of the loads completed by the recovery."""

    @abstractmethod
    def sibling(self, suffix: str, partitioning: Partitioning | None = None) -> "Table":
        """Return the companion table named NAME_suffix."""

    def schema(self) -> StructType:
        """Return the table's schema."""
        return self.read().schema

    def read_with_value(self, column: str) -> DataFrame:
        """Read the rows where ``column`` is not null."""
        return self.read().filter(isnotnull(column))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.recover()
        if not self.exists():
            self.overwrite(create_literal_df(self.spark, [], schema))

    def delete_insert(
        self, batch_df: DataFrame, key_cols: Sequence[str], load_ids: Sequence[str] = ()
    ) -> None:
        """Delete the rows whose key appears in the batch, then insert every batch row."""
        with self.frozen(batch_df) as staged_df:
            self.rewrite_keys(
                staged_df.select(*key_cols), lambda _: staged_df, load_ids
            )

    def has_loaded(self, load_id: str) -> bool:
        return self.journal.get(self._loaded_entry(load_id)) is not None

    @staticmethod
    def _loaded_entry(load_id: str) -> str:
        return f"loaded-{load_id}"
