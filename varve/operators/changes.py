"""Change detection between consecutive versions of a key, or between consecutive full extracts.

Inputs are first reduced to one row per key and day, so the date range bounds the size of every window here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from varve.functions.dates import inclusive_end_date
from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.operators.calendar import daily_window, running_sum, join_daily_facts
from varve.operators.versioning import VersioningSpec


def compact(
    versions: DataFrame, spec: VersioningSpec, fields: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with equal ``fields`` into one validity range, counting them in ``version_count``."""
    window = daily_window(spec.changed_at, spec.key)
    tracked_values = struct(*fields)
    range_starts = versions.withColumns(
        {
            "_differs": ~tracked_values.eqNullSafe(lag(tracked_values).over(window)),
            "_number": row_number().over(window),
            "_versions": count("*").over(Window.partitionBy(*spec.key)),
        }
    ).filter("_differs")
    next_row_number = coalesce(lead("_number").over(window), col("_versions") + 1)
    return range_starts.select(
        *spec.key,
        *fields,
        col(spec.changed_at).alias(spec.valid_from),
        inclusive_end_date(lead(spec.changed_at).over(window)).alias(spec.valid_to),
        (next_row_number - col("_number")).alias("version_count"),
    )


def field_changes(
    versions: DataFrame, spec: VersioningSpec, fields: Sequence[str]
) -> DataFrame:
    """Return one row per version and changed field, with the number of days the old value was in effect."""
    window = daily_window(spec.changed_at, spec.key)
    with_previous = versions.withColumns(
        {
            "_before": lag(struct(*fields)).over(window),
            "_first_day": F.min(spec.changed_at).over(window),
        }
    ).filter(col("_before").isNotNull())

    def build_comparison(name: str) -> Column:
        old = col("_before")[name].cast("string")
        new = col(name).cast("string")
        return struct(
            lit(name).alias("field_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    comparisons = inline(array(*map(build_comparison, fields)))
    unpivoted = with_previous.select(
        *spec.key, col(spec.changed_at).alias("change_date"), "_first_day", comparisons
    )
    changes = unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))
    held_since = coalesce(
        lag("change_date").over(daily_window("change_date", (*spec.key, "field_name"))),
        "_first_day",
    )
    return changes.withColumn("days_held", datediff("change_date", held_since)).drop(
        "_first_day"
    )


def diff_extracts(
    extracts: DataFrame, spec: VersioningSpec, date_col: str
) -> DataFrame:
    """Compare each full extract with the previous one, emitting a row per inserted, updated, stale or deleted key.

    Returns ``date_col``, the key, ``change_kind`` and the previous and current change times, as old_* and new_*.
    """
    presence = _presence_by_extract(
        extracts, spec.key, date_col, F.max(spec.changed_at).alias("_now")
    )
    presence = presence.withColumn(
        "_before",
        when(~col("_arrives"), lag("_now").over(daily_window(date_col, spec.key))),
    )
    current = col("_now")
    previous = col("_before")

    def build_change(
        change_date_col: str, kind: Column, old: Column, new: Column
    ) -> Column:
        old = old.alias(f"old_{spec.changed_at}")
        new = new.alias(f"new_{spec.changed_at}")
        return struct(
            col(change_date_col).alias(date_col),
            *spec.key,
            kind.alias("change_kind"),
            old,
            new,
        )

    kind = first_matching_label(
        {
            "insert": col("_arrives"),
            "update": current > previous,
            "stale": current < previous,
        }
    )
    current_change = build_change(date_col, kind, previous, current)
    delete_change = build_change(
        "_missing_on",
        when(col("_missing_on").isNotNull(), "delete"),
        current,
        lit(None),
    )
    return presence.select(inline(array(current_change, delete_change))).filter(
        not_null("change_kind")
    )


def presence_spells(
    extracts: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Return each key's runs of consecutive extracts (gaps and islands). Days with no extract do not break a run."""
    spell_no = running_sum(col("_arrives").cast("int"), date_col, key).cast("int")
    return (
        _presence_by_extract(extracts, key, date_col)
        .withColumn("spell_no", spell_no)
        .groupBy(*key, "spell_no")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count("*").alias("extract_count"),
            F.max("_missing_on").alias("missing_date"),
        )
    )


def _presence_by_extract(
    extracts: DataFrame, key: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and extract in which it appears.

    ``_arrives`` is true if the key was absent from the previous extract. ``_missing_on`` is the date of the
    next extract if the key is absent from it, and null otherwise.
    """
    dated_extracts = extracts.filter(not_null(date_col))
    extract_dates = (
        dated_extracts.select(date_col)
        .distinct()
        .withColumn("_next_extract", lead(date_col).over(daily_window(date_col)))
    )
    presence = (
        dated_extracts.filter(not_null(*key))
        .groupBy(*key, date_col)
        .agg(count("*").alias("_rows"), *aggregates)
    )
    window = daily_window(date_col, key)
    next_extract = col("_next_extract")
    return join_daily_facts(presence, extract_dates, date_col).withColumns(
        {
            "_arrives": ~lag(next_extract).over(window).eqNullSafe(col(date_col)),
            "_missing_on": when(
                ~lead(date_col).over(window).eqNullSafe(next_extract), next_extract
            ),
        }
    )
