"""Incremental loads by key: delete+insert, multi-batch loads and in-place updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from varve.functions.nulls import not_null
from varve.operators.joins import lookup_join, anti_join
from varve.operators.rows import get_agreed_values

OUTCOME = "outcome"


def delete_insert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target rows whose key is not in the batch, plus every batch row.

    This is not an upsert: duplicate keys in the batch are all kept, and null keys never match.
    """
    return anti_join(target, batch.select(*key)).unionByName(batch)


def latest_batch(
    feed: DataFrame,
    key: Sequence[str],
    batch_id: Column,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute, in a single pass, the result of applying ``delete_insert`` to each batch in ascending order.

    Each key keeps every row of its latest batch. Rows with a null in the key are all kept, and rows
    with a null ``batch_id`` are dropped. See ``skew_join`` for ``keys_like``.
    """
    batched = feed.withColumn("_batch", batch_id).filter(col("_batch").isNotNull())
    # Only keys that appear in multiple batches lose rows, so filter to those to keep the lookup side small.
    multi_batch_keys = (
        batched.filter(not_null(*key))
        .groupBy(*key)
        .agg(F.min("_batch").alias("_earliest"), F.max("_batch").alias("_latest"))
        .filter(col("_earliest") < col("_latest"))
    )
    should_keep = col("_latest").isNull() | (col("_batch") == col("_latest"))
    return (
        lookup_join(batched, multi_batch_keys, key, keys_like=keys_like)
        .filter(should_keep)
        .select(*feed.columns)
    )


def resolve_updates(
    updates: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key: OUTCOME 'updated' with its ``values``, or 'ambiguous' if its updates conflict."""
    resolved = get_agreed_values(
        updates.select(*key, *update_cols).filter(not_null(*key)), key, "values"
    )
    return resolved.withColumn(
        OUTCOME, when(col("values").isNotNull(), "updated").otherwise("ambiguous")
    )


def merge_update(
    target: DataFrame, resolved: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the result of ``resolve_updates`` to the matching rows, without inserting or deleting any.

    Adds OUTCOME: 'updated', 'ambiguous' (left unchanged) or 'unmatched'.
    """
    update_cols = resolved.schema["values"].dataType.names
    joined = lookup_join(target, resolved.withColumnRenamed("values", "_values"), key)
    is_updated = col(OUTCOME) == "updated"
    return (
        joined.withColumns(
            {
                name: when(is_updated, col("_values")[name]).otherwise(col(name))
                for name in update_cols
            }
        )
        .drop("_values")
        .fillna({OUTCOME: "unmatched"})
    )
