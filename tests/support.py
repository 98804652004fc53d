"""Helpers for building small DataFrames and comparing them as multisets of rows."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark equivalents of DuckDB types whose names differ. DuckDB sums integers as 128-bit HUGEINT.
SPARK_TYPES = {
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2024-{month_and_day}")


def make_timestamp(month_day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-{month_day_and_time}")


def create_df(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def bag(rows, *columns: str) -> Counter:
    """Count the occurrences of each row in a DataFrame or list, for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def data_files(table) -> set[str]:
    """Return the data file paths of a lake table, relative to the table directory."""
    table_dir = Path(urlparse(table.location).path)
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*")}


def table_names(lake) -> set[str]:
    return {
        row.tableName
        for row in lake.spark.sql(f"SHOW TABLES IN {lake.schema}").collect()
        if not row.isTemporary
    }


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list, query: str, data_dir: Path
) -> None:
    """Assert that column names, types and rows match a DuckDB query. ``dtypes`` comes from ``DataFrame.dtypes``."""
    expected = connect_duckdb(data_dir).sql(query)
    assert dtypes == [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert bag(rows) == bag(expected.fetchall())


def executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scratch_rows(monkeypatch) -> list[int]:
    """Return a list that records the row count of each subsequent write to a staging table or scratch directory."""
    counts = []

    def record_row_counts(write_method):
        def wrapper(writer, *args, **kwargs):
            counts.append(writer._df.count())
            write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, record_row_counts(getattr(DataFrameWriter, name))
        )
    return counts


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
