"""Temporary tables cached in executor memory."""

from pyspark.sql import DataFrame


class MemoryTable:
    """A cached temporary view, available to SQL until ``drop`` is called or the ``with`` block exits.

    Data that does not fit in memory spills to disk, and partitions lost with an executor are recomputed.
    """

    def __init__(self, rows: DataFrame, name: str):
        self.name = name
        self._spark = rows.sparkSession
        rows.createTempView(name)
        self._spark.catalog.cacheTable(name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def drop(self) -> None:
        """Drop the view and release its cached data."""
        self._spark.catalog.dropTempView(self.name)

    def __enter__(self) -> "MemoryTable":
        return self

    def __exit__(self, *_) -> None:
        self.drop()
