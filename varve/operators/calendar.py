"""Operators for daily-grain data: one row per key and day, so the date range bounds the rows per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    date_sub,
    desc_nulls_first,
    explode,
    last,
    lead,
    sequence,
    struct,
    to_date,
    when,
)

from varve.functions.nulls import not_null


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates of a date or timestamp column, in ascending order."""
    return sorted(
        row[0]
        for row in df.filter(not_null(column))
        .select(to_date(column))
        .distinct()
        .collect()
    )


def daily_window(date_col: str, key: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by key and ordered by date. Use it only on rows that are unique per key and day."""
    return Window.partitionBy(*key).orderBy(date_col)


def running_sum(
    measure: Column | str, date_col: str, key: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of a daily measure, up to and including each day."""
    return F.sum(measure).over(
        daily_window(date_col, key).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )


def fill_missing_days(
    df: DataFrame, date_col: str, key: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for every calendar day that is missing between a key's first and last day."""
    fill_until = coalesce(
        date_sub(lead(date_col).over(daily_window(date_col, key)), 1), col(date_col)
    )
    exploded = df.withColumn("_until", fill_until).withColumn(
        "_day", explode(sequence(date_col, "_until"))
    )
    value_cols = [name for name in df.columns if name not in (*key, date_col)]
    is_original = col("_day") == col(date_col)
    return exploded.select(
        *key,
        *[when(is_original, col(name)).alias(name) for name in value_cols],
        col("_day").alias(date_col)
    ).select(*df.columns)


def join_daily_facts(df: DataFrame, facts: DataFrame, date_col: str) -> DataFrame:
    """Left join ``facts`` on date. With at most one narrow row per calendar day, it is safe to broadcast."""
    return df.join(broadcast(facts), date_col, "left")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Add the columns of the key's latest event on or before each row's ``date_col``; null if there is none.

    Both sides must have at most one row per key and day, and share only the key columns. To enrich a larger
    table, run this on its distinct keys and dates, then join the result back with ``lookup_join``: a range join
    would compare each of its rows with every event for that key.
    """
    return _fill_from_events(
        df,
        events,
        key,
        date_col,
        event_date_col,
        [asc(date_col), col("_event").isNull().asc()],
    )


def forward_as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Like ``as_of_join``, but match the key's earliest event strictly after each row's ``date_col``."""
    descending_order = [desc_nulls_first(date_col), col("_event").isNull().desc()]
    return _fill_from_events(
        df, events, key, date_col, event_date_col, descending_order
    )


def _fill_from_events(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    date_col: str,
    event_date_col: str,
    order: list[Column],
) -> DataFrame:
    """Union ``df`` with ``events`` (at most two rows per key and day) and forward-fill the last event in ``order``."""
    payload = struct(*[name for name in events.columns if name not in key])
    valid_events = events.filter(not_null(*key, event_date_col)).select(
        *key, col(event_date_col).alias(date_col), payload.alias("_event")
    )
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(valid_events, allowMissingColumns=True)
        .withColumn("_nearest", last("_event", ignorenulls=True).over(fill_window))
        .filter(col("_event").isNull())
        .select(*df.columns, "_nearest.*")
    )
