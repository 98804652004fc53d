"""Bitemporal history: when a version was valid (valid time) and when that was known (transaction time)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    getbit,
    inline,
    last,
    lead,
    length,
    lit,
    sequence,
    struct,
    when,
)

from varve.functions.dates import inclusive_end_date
from varve.functions.nulls import not_null
from varve.operators.calendar import daily_window
from varve.operators.versioning import VersioningSpec


def build_bitemporal_history(
    feed: DataFrame, spec: VersioningSpec, known_on: Column
) -> DataFrame:
    """Return one row for each end date a version has ever had, with inclusive ``known_from`` and ``known_to``.

    On the day a version becomes known, it is end-dated by the next version known at that time, and it revises the
    end date of the previous one. End dates never change otherwise, so each version adds at most two rows.
    """
    versions = (
        feed.select(
            *spec.key, col(spec.changed_at).alias("starts"), known_on.alias("known")
        )
        .filter(not_null(*spec.key, "starts", "known"))
        .groupBy(*spec.key, "starts")
        .agg(F.min("known").alias("known"))
    )
    new_interval = struct(
        col("starts").alias("this"), col("_next.starts").alias("next")
    )
    revised_interval = struct(
        col("_previous.starts").alias("this"), col("starts").alias("next")
    )
    intervals = array_compact(
        array(
            new_interval, when(col("_previous.known") < col("known"), revised_interval)
        )
    )
    history = (
        _with_known_neighbours(versions, spec.key)
        .select(*spec.key, "known", inline(intervals))
        .select(
            *spec.key,
            col("this").alias(spec.valid_from),
            inclusive_end_date(col("next")).alias(spec.valid_to),
            col("known").alias("known_from"),
        )
    )
    revised_on = lead("known_from").over(
        daily_window("known_from", (*spec.key, spec.valid_from))
    )
    return history.withColumn("known_to", inclusive_end_date(revised_on))


def _with_known_neighbours(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``_previous`` and ``_next``: the nearest versions by start date that were known no later than this one.

    Each key's load days are ranked, then grouped at each level into blocks of 2 ** level days. Versions in a block's
    later half search those in its earlier half; at level 0 they search those from the same day. This covers every
    earlier day exactly once, in O(n log n) for n versions.
    """
    level, day_index = col("_level"), col("_day")
    last_level = length(F.bin(F.max(day_index).over(Window.partitionBy(*key))))
    with_levels = (
        versions.withColumn(
            "_day", dense_rank().over(Window.partitionBy(*key).orderBy("known")) - 1
        )
        .withColumn("_last_level", last_level)
        .withColumn("_level", explode(sequence(lit(0), "_last_level")))
    )
    in_later_half = getbit(2 * day_index, level) == 1
    block_window = Window.partitionBy(*key, level, expr("shiftright(_day, _level)"))
    candidate = when(~in_later_half, struct("starts", "known"))

    def find_nearest(order: Column) -> Column:
        preceding_rows = block_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return when(
            in_later_half | (level == 0),
            last(candidate, ignorenulls=True).over(preceding_rows),
        )

    return (
        with_levels.withColumns(
            {
                "_previous": find_nearest(asc("starts")),
                "_next": find_nearest(desc("starts")),
            }
        )
        .groupBy(*key, "starts", "known")
        .agg(F.max("_previous").alias("_previous"), F.min("_next").alias("_next"))
    )
