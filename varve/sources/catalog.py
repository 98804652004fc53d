"""Catalog DDL and write operations for lake tables."""

import json
import secrets
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import takewhile, zip_longest
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, from_json, lit, struct
from pyspark.sql.types import StructType

from varve.functions.dates import literal


class TableDescription(NamedTuple):
    is_view: bool
    table_format: str
    location: str
    partition_columns: list[str]


def null_safe_isin(column: str, values: Collection) -> Column:
    """Like ``isin``, but None matches null."""
    condition = col(column).isin(
        [literal(value) for value in values if value is not None]
    )
    return condition | col(column).isNull() if None in values else condition


def in_partitions(columns: Sequence[str], partitions: Collection[Sequence]) -> Column:
    """Build a predicate matching rows in any of ``partitions``, each given as one value per partition column.

    Supports one or two ``columns``. The second, if present, holds integer key range IDs.
    """
    if len(columns) == 1 or not partitions:
        return null_safe_isin(columns[0], [partition[0] for partition in partitions])
    range_ids = defaultdict(list)
    for parent, range_id in partitions:
        range_ids[parent].append(f"{range_id:d}")
    # A SQL string sends an IN list of any length to the JVM in a single call.
    range_filters = {
        parent: expr(f"`{columns[1]}` IN ({', '.join(ids)})")
        for parent, ids in range_ids.items()
    }
    return _any_of(
        [
            null_safe_isin(columns[0], [parent]) & in_ranges
            for parent, in_ranges in range_filters.items()
        ]
    )


def split_by_partitions(
    rows: DataFrame, columns: Sequence[str], partitions: Collection[Sequence]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those in ``partitions`` and the rest, for data not physically partitioned by ``columns``.

    This costs one hash lookup per row, whereas ``in_partitions`` would compare each row with every partition.
    """
    payload = json.dumps(
        [
            [None if value is None else str(value) for value in partition]
            for partition in partitions
        ]
    )
    partitions_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode(from_json(lit(payload), "array<array<string>>")).alias("_texts")
    )
    values = [
        col("_texts")[level].cast(rows.schema[name].dataType).alias(name)
        for level, name in enumerate(columns)
    ]
    lookup_df = broadcast(partitions_df.select(struct(*values).alias("_partition")))
    join_condition = struct(*columns) == lookup_df["_partition"]
    return rows.join(lookup_df, join_condition, "left_semi"), rows.join(
        lookup_df, join_condition, "left_anti"
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` with OR as a balanced tree, to avoid deep recursion in the optimizer."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


class FileTable:
    """A catalog table backed by plain files, such as Parquet or ORC. Input must match the table's column order.

    Every INSERT sets its partition overwrite mode explicitly, so the session setting has no effect.
    """

    commits_at_once = False

    def __init__(self, spark: SparkSession, name: str, table_format: str):
        self.spark = spark
        self.name = name
        self.table_format = table_format

    def declare(
        self, schema: StructType, partition_columns: Sequence[str], location: str
    ) -> None:
        partition_ddl = (
            f"PARTITIONED BY (`{'`, `'.join(partition_columns)}`)"
            if partition_columns
            else ""
        )
        columns = schema.toNullable().toDDL()
        statement = f"CREATE TABLE {self.name} ({columns}) USING {self.table_format} {partition_ddl} LOCATION :location"
        self.spark.sql(statement, args={"location": location})

    def describe(self) -> TableDescription:
        entries = [
            row[:2]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        ]
        details = dict(entries)
        labels = [label for label, _ in entries]
        # Partition columns are listed under their own heading, up to the next blank line.
        partition_labels = (
            labels[labels.index("# col_name") + 1 :] if "# col_name" in labels else []
        )
        return TableDescription(
            is_view=details.get("Type") == "VIEW",
            table_format=details.get("Provider", ""),
            location=details.get("Location", ""),
            partition_columns=list(takewhile(bool, partition_labels)),
        )

    def find_partitions(self) -> None:
        """Discover the partitions under the table's location and register them in the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def append(self, rows: DataFrame) -> None:
        self._insert("INTO", rows)

    def overwrite_all(self, rows: DataFrame) -> None:
        self._insert("OVERWRITE", rows)

    def overwrite_partition(
        self, rows: DataFrame, columns: Sequence[str], partition: Sequence
    ) -> None:
        clause, params = _partition_clause(columns, partition)
        self._insert(
            "OVERWRITE",
            rows.drop(*columns[: len(partition)]),
            partition=clause,
            **params,
        )

    def overwrite_partitions(
        self, rows: DataFrame, columns: Sequence[str], to_overwrite: list, to_drop: list
    ) -> None:
        """Overwrite the partitions in ``to_overwrite``, which must match those of ``rows``, and drop ``to_drop``."""
        if to_overwrite:
            self._insert("OVERWRITE", rows, mode="dynamic")
        for partition in to_drop:
            self.overwrite_partition(rows.limit(0), columns, partition)
            clause, params = _partition_clause(columns, partition)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {clause}", args=params
            )
        # Dropping the last subpartition would otherwise leave its parent behind as an empty folder.
        maybe_empty = {partition[0] for partition in to_drop} - {
            partition[0] for partition in to_overwrite
        }
        for parent in maybe_empty if len(columns) > 1 else ():
            if (
                self.spark.table(self.name)
                .filter(null_safe_isin(columns[0], [parent]))
                .isEmpty()
            ):
                self.overwrite_partition(rows.limit(0), columns, [parent])

    def _insert(
        self,
        keyword: str,
        rows: DataFrame,
        mode: str = "static",
        partition: str = "",
        **params: Any,
    ) -> None:
        # Writes with the same attempt ID share a temporary folder and would commit files left there by a killed job.
        attempt = (
            f"'mapreduce.job.application.attempt.id' = '{1 + secrets.randbelow(2**30)}'"
        )
        statement = f"INSERT {keyword} {self.name} WITH (partitionOverwriteMode = '{mode}', {attempt}) {partition}"
        rows.sparkSession.sql(statement + " TABLE {rows}", args=params, rows=rows)
        # Micro-batches run in a cloned session, so the original session needs a refresh to see their writes.
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)


class TransactionalTable(FileTable):
    """A Delta or Iceberg table, which tracks its own partitions and replaces them in one atomic commit."""

    commits_at_once = True

    def find_partitions(self) -> None:
        pass

    def append(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).append()

    def overwrite_all(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).overwrite(lit(True))

    def overwrite_partition(
        self, rows: DataFrame, columns: Sequence[str], partition: Sequence
    ) -> None:
        self.overwrite_partitions(rows, columns, [partition], [])

    def overwrite_partitions(
        self, rows: DataFrame, columns: Sequence[str], to_overwrite: list, to_drop: list
    ) -> None:
        rows.writeTo(self.name).overwrite(
            in_partitions(columns, to_overwrite + to_drop)
        )


def catalog_table(spark: SparkSession, name: str, table_format: str) -> FileTable:
    table_class = (
        TransactionalTable if table_format in ("delta", "iceberg") else FileTable
    )
    return table_class(spark, name, table_format)


def _partition_clause(
    columns: Sequence[str], partition: Sequence
) -> tuple[str, dict[str, str | None]]:
    """Build a PARTITION clause and its bind parameters. Trailing columns without a value are dynamic."""
    params = {
        f"level{level}": None if value is None else str(value)
        for level, value in enumerate(partition)
    }
    specs = [
        f"`{column}` = :{name}" if name else f"`{column}`"
        for column, name in zip_longest(columns, params)
    ]
    return f"PARTITION ({', '.join(specs)})", params
