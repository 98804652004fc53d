"""Detect anomalous daily loads before they are merged.

Each day is scored against the preceding eight weeks only, so its result does not change as later loads arrive.
The baseline volume lies between the lower and upper median of earlier loads on the same weekday. A weekday's first
load has no volume baseline, so it fails the volume check only if it is empty. Baseline error rates are the medians
over all days in the lookback window. Deviations are standardized with variance-stabilizing transforms (square root
and arcsine), which give sampling noise unit variance, and then divided by the source's day-to-day variability.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    collect_list,
    count,
    dayofweek,
    get,
    greatest,
    lag,
    least,
    lit,
    nullifzero,
    shiftright,
    size,
    sort_array,
    sqrt,
    when,
)

from varve.functions.dates import as_date, literal
from varve.functions.nulls import not_null
from varve.functions.text import all_matching_labels
from varve.jobs import LOADED_AT
from varve.operators.calendar import daily_window, fill_missing_days
from varve.operators.rows import union_all
from varve.plans.common import load_day
from varve.session import materialize
from varve.sources.registry import Sources

SOURCE_KEYS = {
    "raw_transactions": "transaction_id",
    "raw_accounts": "account_id",
    "account_extracts": "account_id",
}
ERROR_RATE_METRICS = ("null_key_share", "repeated_key_share", "null_value_share")
METRICS = ("row_count", *ERROR_RATE_METRICS)

LOOKBACK_WEEKS = 8
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826
ANOMALY_THRESHOLD = 4.0
# On large feeds even tiny shifts are statistically significant, so also require a minimum effect size.
MIN_VOLUME_CHANGE = 0.05
MIN_RATE_INCREASE = 0.01


def detect_abnormal_loads(
    spark: SparkSession, data_dir: str, business_date: date | str | None = None
) -> DataFrame:
    """Score each daily load of the three feeds through the business date and flag anomalous batches with reasons."""
    return score_load_days(
        profile_load_days(Sources(spark, data_dir), SOURCE_KEYS, business_date)
    )


def profile_load_days(
    sources: Sources, keys: Mapping[str, str], end_date: date | str | None = None
) -> DataFrame:
    """Compute the row count and error rates per source and calendar day, including days with no data.

    Dates range from each source's first load to ``end_date``, which defaults to the latest load date of any source.
    """
    profiles = materialize(
        union_all(
            _profile_source(name, sources.read(name), key) for name, key in keys.items()
        ),
        "profiles",
    )
    last_day = literal(
        as_date(end_date) if end_date else profiles.agg(F.max("load_date")).first()[0]
    ).cast("date")
    profiles = profiles.filter(col("load_date") <= last_day)
    stale_sources = (
        profiles.groupBy("source_name")
        .agg(F.max("load_date").alias("latest"))
        .filter(col("latest") < last_day)
    )
    padded = profiles.unionByName(
        stale_sources.select("source_name", last_day.alias("load_date")),
        allowMissingColumns=True,
    )
    return fill_missing_days(padded, "load_date", ["source_name"]).fillna(
        {"row_count": 0}
    )


def score_load_days(profiles: DataFrame) -> DataFrame:
    """Add ``expected_rows``, ``anomaly_score``, ``hold_back`` and ``reasons`` to daily profiles."""
    scored = (
        profiles.withColumns(
            {f"before_{name}": lag(name).over(_source_window()) for name in METRICS}
        )
        .withColumn("normal_row_count", _baseline_volume())
        .withColumns(
            {
                f"normal_{name}": _median(col(name), _lookback_window())
                for name in ERROR_RATE_METRICS
            }
        )
        .withColumns({f"score_{name}": _anomaly_score(name) for name in METRICS})
    )
    is_load_expected = (
        coalesce(
            *[
                _median(col("row_count"), window)
                for window in (_same_weekday_window(), _lookback_window())
            ]
        )
        > 0
    )
    row_count = col("row_count")
    expected_rows = col("normal_row_count")
    volume_score = col("score_row_count")
    meets_min_change = (
        F.abs(row_count - expected_rows) >= MIN_VOLUME_CHANGE * expected_rows
    )
    anomaly_conditions = {
        "no_rows": (row_count == 0) & is_load_expected,
        "too_few_rows": (row_count > 0)
        & meets_min_change
        & (volume_score < -ANOMALY_THRESHOLD),
        "too_many_rows": meets_min_change & (volume_score > ANOMALY_THRESHOLD),
    }
    for name in ERROR_RATE_METRICS:
        rate_increase = col(name) - col(f"normal_{name}")
        anomaly_conditions[f"high_{name}"] = (
            col(f"score_{name}") > ANOMALY_THRESHOLD
        ) & (rate_increase >= MIN_RATE_INCREASE)
    reasons = all_matching_labels(anomaly_conditions)
    return scored.select(
        "source_name",
        "load_date",
        "row_count",
        expected_rows.alias("expected_rows"),
        *ERROR_RATE_METRICS,
        greatest(
            lit(0.0),
            F.abs(volume_score),
            *[f"score_{name}" for name in ERROR_RATE_METRICS],
        ).alias("anomaly_score"),
        reasons.isNotNull().alias("hold_back"),
        reasons.alias("reasons"),
    )


def _source_window() -> WindowSpec:
    return daily_window("load_date", ["source_name"])


def _lookback_window() -> WindowSpec:
    return _source_window().rowsBetween(-7 * LOOKBACK_WEEKS, -1)


def _same_weekday_window() -> WindowSpec:
    same_weekday = Window.partitionBy("source_name", dayofweek("load_date"))
    return same_weekday.orderBy("load_date").rowsBetween(-LOOKBACK_WEEKS, -1)


def _median_bounds(value: Column, window: WindowSpec) -> list[Column]:
    """Return the lower and upper median of the non-null values in the window."""
    sorted_values = sort_array(collect_list(value).over(window))
    return [
        get(sorted_values, shiftright(size(sorted_values) - offset, 1))
        for offset in (1, 0)
    ]


def _median(value: Column, window: WindowSpec) -> Column:
    return sum(_median_bounds(value, window)) / 2


def _baseline_volume() -> Column:
    """Return the day's row count clamped to its weekday's median bounds, or null if that weekday has no prior load.

    A source's initial load is excluded from the baseline because it often contains a full backfill.
    """
    volume = when(not_null("before_row_count"), nullifzero("row_count"))
    lower, upper = _median_bounds(volume, _same_weekday_window())
    return when(lower.isNotNull(), greatest(lower, least(upper, "row_count"))).cast(
        "double"
    )


def _anomaly_score(metric: str) -> Column:
    """Return the metric's deviation from its baseline, scaled by its typical day-to-day variation."""
    median_abs_change = _median(
        F.abs(_standardized_difference(metric, f"before_{metric}")), _lookback_window()
    )
    return _standardized_difference(metric, f"normal_{metric}") / greatest(
        MAD_SCALE_FACTOR * median_abs_change, lit(1.0)
    )


def _standardized_difference(metric: str, reference_column: str) -> Column:
    """Return the metric's difference from a reference value, in standard deviations of sampling noise."""
    if metric == "row_count":
        return 2 * (sqrt(metric) - sqrt(reference_column))
    return 2 * sqrt("row_count") * (asin(sqrt(metric)) - asin(sqrt(reference_column)))


def _profile_source(source_name: str, df: DataFrame, key: str) -> DataFrame:
    nulls_in_row = sum(col(name).isNull().cast("int") for name in df.columns)
    key_counts = (
        df.filter(not_null(LOADED_AT))
        .groupBy(load_day().alias("load_date"), key)
        .agg(count("*").alias("rows"), F.sum(nulls_in_row).alias("nulls"))
    )
    has_key = col(key).isNotNull()
    row_count = F.sum("rows")
    return key_counts.groupBy(lit(source_name).alias("source_name"), "load_date").agg(
        row_count.alias("row_count"),
        (F.sum(when(has_key, 0).otherwise(col("rows"))) / row_count).alias(
            "null_key_share"
        ),
        (F.sum(when(has_key, col("rows") - 1).otherwise(0)) / row_count).alias(
            "repeated_key_share"
        ),
        (F.sum("nulls") / row_count / len(df.columns)).alias("null_value_share"),
    )
