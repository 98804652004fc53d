"""Skew-tolerant lag, lead and row number per key, ordered by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    hour,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from varve.operators.joins import hot_key_hashes
from varve.session import can_broadcast

PREVIOUS = "_previous"
NEXT = "_next"
POSITION = "_position"


def add_adjacent_rows(
    rows: DataFrame,
    key: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    *,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Add PREVIOUS and NEXT, structs of the adjacent rows' ``time_col`` and ``carry`` columns, and a 1-based POSITION.

    Times must be unique within a key. Hot key detection runs eagerly, on ``keys_like`` if provided.
    """
    payload = struct(time_col, *carry)
    sample_source = rows if keys_like is None else keys_like
    if not can_broadcast(sample_source) and hot_key_hashes(sample_source, key):
        return _add_adjacent_rows_by_minute(rows, key, time_col, payload)
    window = Window.partitionBy(*key).orderBy(time_col)
    window_exprs = {PREVIOUS: lag(payload), NEXT: lead(payload), POSITION: count("*")}
    return rows.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )


def _add_adjacent_rows_by_minute(
    rows: DataFrame, key: Sequence[str], time_col: str, payload: Column
) -> DataFrame:
    """Window by key and minute, then link across minutes using only the first and last row of each.

    Partition size is bounded by the microseconds in a minute in the first window, and by the minutes in the
    calendar in the second. POSITION costs a third shuffle, which Spark prunes if the column is unused.
    """
    minute = (
        unix_date(to_date(time_col)).cast("bigint") * 1440
        + hour(time_col) * 60
        + F.minute(time_col)
    )
    minute_window = Window.partitionBy(*key, "_minute").orderBy(time_col)
    bucketed = rows.withColumn("_minute", minute).withColumns(
        {
            PREVIOUS: lag(payload).over(minute_window),
            NEXT: lead(payload).over(minute_window),
            "_place": row_number().over(minute_window),
        }
    )

    is_first = col(PREVIOUS).isNull()
    is_last = col(NEXT).isNull()
    # Interior rows already have both neighbours, so they stay partitioned by minute, apart from the boundary rows.
    boundary_window = Window.partitionBy(
        *key, when(~is_first & ~is_last, col("_minute"))
    ).orderBy(time_col)
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    linked = bucketed.withColumns(
        {
            PREVIOUS: coalesce(PREVIOUS, lag(payload).over(boundary_window)),
            NEXT: coalesce(NEXT, lead(payload).over(boundary_window)),
            "_in_earlier_minutes": coalesce(
                F.sum(when(is_last, col("_place"))).over(preceding_window), lit(0)
            ),
        }
    )
    position = first("_in_earlier_minutes").over(minute_window) + col("_place")
    return linked.select(*rows.columns, PREVIOUS, NEXT, position.alias(POSITION))
