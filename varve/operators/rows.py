"""Selecting and combining rows: date filters, deduplication by key, unions and row replication."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from varve.session import get_shuffle_partitions

COPIES_PER_TASK = 100_000


def filter_by_day(rows: DataFrame, date_col: str, day: date) -> DataFrame:
    """Keep the rows whose date or timestamp falls on ``day``. This is pushed down to the source as a range predicate."""
    return rows.filter(to_date(date_col) == lit(day))


def greatest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the other columns in schema order.

    Nulls sort lowest, false sorts below true, and strings compare bytewise, so the result is deterministic.
    """
    sort_cols = _sort_columns(rows, key, order)
    if len(sort_cols) == 1 and _is_orderable(rows.schema):
        # Spark uses a hash aggregate for the max of a number or date, but a sort aggregate for the max of a struct.
        return _select_row_per_key(
            rows, key, struct(F.max(sort_cols[0]).alias(sort_cols[0]))
        )
    return _select_row_per_key(rows, key, _top_row_agg(rows, key, order, F.max, max_by))


def least(rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Return the smallest row per key, using the same ordering as ``greatest``."""
    return _select_row_per_key(rows, key, _top_row_agg(rows, key, order, F.min, min_by))


def get_agreed_values(
    rows: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per key, with a struct of its non-key values in ``output_col``, or null if its rows conflict."""
    sort_key = row_sort_key(rows, key)
    agreed_values = when(
        F.min(sort_key) == F.max(sort_key), _top_row_agg(rows, key, (), F.max, max_by)
    )
    return rows.groupBy(*key).agg(agreed_values.alias(output_col))


def row_sort_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    within: str | None = None,
) -> Column:
    """Build a sort key for rows that share a key. Maps and variants are not orderable, so they compare as JSON.

    If ``within`` names a struct column holding such a row, the sort key is built from its fields instead.
    """

    def to_orderable(name: str) -> Column:
        value = col(within)[name] if within else col(name)
        return (
            value if _is_orderable(rows.schema[name].dataType) else to_json(value)
        ).alias(name)

    return struct(*map(to_orderable, _sort_columns(rows, key, order)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(ArrayType(schema)))
    )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``dfs``, ignoring their case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times in its ``count`` column, distributing one row's copies across tasks."""
    chunk_starts = sequence(lit(0), col(count) - 1, lit(COPIES_PER_TASK))
    chunks = rows.filter(col(count) > 0).withColumn("_start", explode(chunk_starts))
    chunk_size = F.least(col(count) - col("_start"), lit(COPIES_PER_TASK))
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count, "_start", "_copy")
    )


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], row_agg: Column
) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(row_agg.alias("_row"))
        .select(*key, "_row.*")
        .select(*rows.columns)
    )


def _top_row_agg(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> Column:
    """Build an aggregate for the top row's values. Orderable values are their own sort key, which halves the shuffle."""
    sort_key = row_sort_key(rows, key, order)
    return (
        agg_fn(sort_key)
        if _is_orderable(rows.schema)
        else agg_by_fn(struct(*_sort_columns(rows, key, order)), sort_key)
    )


def _sort_columns(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [
        *dict.fromkeys(order),
        *[name for name in rows.columns if name not in (*key, *order)],
    ]


def _is_orderable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_orderable(field.dataType) for field in data_type)
        case ArrayType():
            return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
