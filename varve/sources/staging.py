"""Temporary staging tables that hold data for the duration of a load."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from varve.session import UNIQUE_SUFFIX_PATTERN, unique_name
from varve.sources.files import Folder

log = logging.getLogger(__name__)


class StagingArea:
    """Manages external tables named ``prefix`` plus a unique suffix, each in a new folder under ``root``.

    One table is active at a time. Only folders created by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession, schema: str, prefix: str, root: str):
        self._spark = spark
        self._schema = schema
        self._stem = prefix.lower()
        self._root = root
        self._in_use: str | None = None
        self._own_folders: dict[str, Folder] = {}

    @property
    def location(self) -> str:
        return f"{self._root}/{self._in_use}"

    def fill(self, df: DataFrame) -> DataFrame:
        """Drop any previous staging table, write ``df`` to a new one, and return a DataFrame that reads from it."""
        self.drop()
        self._in_use = unique_name(self._stem)
        self._own_folders[self._in_use] = Folder(self._spark, self.location)
        df.write.saveAsTable(
            f"{self._schema}.{self._in_use}", "parquet", path=self.location
        )
        return self._spark.table(f"{self._schema}.{self._in_use}")

    def add(self, df: DataFrame) -> None:
        df.write.saveAsTable(f"{self._schema}.{self._in_use}", "parquet", mode="append")

    def drop(self) -> None:
        self._in_use = None
        self.drop_leftovers()

    def drop_leftovers(self) -> None:
        """Drop all inactive staging tables. Tables from other runs are dropped without deleting their files."""
        for table in self._spark.sql(
            f"SHOW TABLES IN {self._schema} LIKE '{self._stem}_*'"
        ).collect():
            name = table.tableName
            if name == self._in_use or not re.fullmatch(
                self._stem + UNIQUE_SUFFIX_PATTERN, name
            ):
                continue
            self._spark.sql(f"DROP TABLE IF EXISTS {self._schema}.{name}")
            if folder := self._own_folders.pop(name, None):
                folder.remove()
            else:
                log.warning(
                    "%s/%s was left by a stopped run and is no longer needed",
                    self._root,
                    name,
                )
