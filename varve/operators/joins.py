"""Joins for a skewed left side, where one key or one set of exact duplicates may make up a large share of the rows.

If the left side has few rows per key, prefer a plain ``join``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from varve.operators.rows import unique_column_name
from varve.session import (
    can_broadcast,
    materialize,
    shared_folder,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.001
HOT_KEY_ROWS = 20_000
# Enough to cover every key with more than 0.5% of the rows. Less frequent keys are left to adaptive query execution.
MAX_SALTED_KEYS = 200
# Every scanned row is compared with each range, and the JVM does not compile a long chain of comparisons.
MAX_SCAN_RANGES = 8


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join without sending a hot key of ``left`` to a single task.

    If neither side is known to be small, some work runs eagerly. ``right`` is materialized to get its actual
    size, which often lets Spark broadcast it and avoid shuffling ``left``. Otherwise, hot keys are salted;
    adaptive query execution alone would miss skew from duplicates, because it relies on compressed size.
    ``keys_like`` is an optional cheaper DataFrame to size and sample, with roughly the same keys as ``left``.
    """
    # Fail fast if the session could not materialize a large side, even when the inputs are small.
    shared_folder(left.sparkSession)
    sample_source = left if keys_like is None else keys_like
    hot_hashes = []
    if not can_broadcast(sample_source) and not can_broadcast(right):
        right = materialize(right, "join_side")
        if not can_broadcast(right):
            hot_hashes = hot_key_hashes(sample_source, key)
    joined = (
        _salted_join(left, right, key, how, hot_hashes)
        if hot_hashes
        else left.join(right, [*key], how)
    )
    output_cols = [
        *left.columns,
        *[name for name in joined.columns if name not in left.columns],
    ]
    return joined.select(*[f"`{name.replace('`', '``')}`" for name in output_cols])


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join the lookup ``table``, which must have one row per key. Its columns are null for unmatched rows."""
    return skew_join(rows, table, key, "left", keys_like=keys_like)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns."""
    return skew_join(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, including all those with a null in the join key."""
    return skew_join(rows, keys.distinct(), keys.columns, "left_anti")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of both ``semi_join`` and ``anti_join``, sizing and sampling the inputs only once."""
    flagged = lookup_join(
        rows, keys.distinct().withColumn("_matched", lit(True)), keys.columns
    )
    return flagged.filter(isnotnull("_matched")).drop("_matched"), flagged.filter(
        isnull("_matched")
    ).drop("_matched")


def filter_by_key_range(
    rows: DataFrame, keys: DataFrame, group_col: str | None = None
) -> DataFrame:
    """Filter ``rows`` to the min/max range of each integer column of ``keys``, without dropping any match.

    Ids increase over time, so file statistics let the scan skip most of a large table. ``group_col`` may name one
    of those columns with low cardinality. Each value then gets its own ranges, so one old outlier id cannot widen them all.
    Beyond ``MAX_SCAN_RANGES`` values, the closest ranges are merged, which bounds the per-row cost for any ``keys``.
    """
    int_cols = [
        field.name for field in keys.schema if isinstance(field.dataType, IntegralType)
    ]
    if not int_cols:
        return rows
    bounds_expr = struct(
        *[array(F.min(name), F.max(name)).alias(name) for name in int_cols]
    ).alias("_span")
    key_stats = (
        keys.dropna()
        .groupBy([group_col] if group_col else [])
        .agg(bounds_expr, count("*").alias("_keys"))
    )
    ranges = sorted(row["_span"] for row in key_stats.collect() if row["_keys"])
    if not ranges:
        return rows.filter("false")

    def build_predicate(name: str, group: list[Row]) -> str:
        return f"`{name}` BETWEEN {min(bounds[name][0] for bounds in group)} AND {max(bounds[name][1] for bounds in group)}"

    if group_col:
        rows = rows.filter(
            f"`{group_col}` IN ({', '.join(str(bounds[group_col][0]) for bounds in ranges)})"
        )
    return rows.filter(
        " OR ".join(
            " AND ".join(build_predicate(name, group) for name in int_cols)
            for group in _group_ranges(ranges)
        )
    )


def hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys in a sample. They affect only partitioning, never results."""
    sample = rows.select(xxhash64(*key).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    hot_keys = (
        sample.groupBy("key_hash")
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    )
    return [
        row.key_hash
        for row in hot_keys.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
    ]


def _group_ranges(ranges: list[Row]) -> list[list[Row]]:
    """Split sorted ranges into at most ``MAX_SCAN_RANGES`` groups, at the widest gaps in their first column."""
    split_points = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][0][1] - ranges[i][0][0]
    )
    return [
        ranges[start:end]
        for start, end in pairwise(
            [0, *sorted(split_points[: MAX_SCAN_RANGES - 1]), len(ranges)]
        )
    ]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    hot_hashes: list[int],
) -> DataFrame:
    """Salt the hot keys of ``left`` to spread them across tasks, and replicate matching ``right`` rows per salt value.

    The salt comes from a row's input partition id. Unlike a random number, it is stable across task retries.
    """
    key_hash = xxhash64(
        *[
            col(field.name).try_cast(field.dataType)
            for field in left.select(*key).schema
        ]
    )
    is_hot = key_hash.isin(hot_hashes)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salt_col = unique_column_name("_salt", left, right)
    salted_left = left.withColumn(
        salt_col, when(is_hot, spark_partition_id() % num_partitions).otherwise(0)
    )
    replicated_right = right.withColumn(
        salt_col,
        explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))),
    )
    return salted_left.join(replicated_right, [*key, salt_col], how).drop(salt_col)
