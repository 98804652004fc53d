"""Key validation checks that split a batch into rows to load and rows to quarantine."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.operators.joins import semi_join
from varve.operators.rows import get_agreed_values, greatest, row_sort_key

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Screened:
    """The accepted and rejected rows of a check. Rejected rows are computed lazily because they can require a join."""

    accepted: DataFrame
    find_rejected: Callable[[], DataFrame]

    @cached_property
    def rejected(self) -> DataFrame:
        """The rejected input rows, with a REJECT_REASON column added."""
        return self.find_rejected()

    def then(self, check: Callable[..., "Screened"], *args) -> "Screened":
        """Apply another check to the accepted rows, accumulating the rejected rows of both."""
        result = check(self.accepted, *args)
        return Screened(
            result.accepted, lambda: self.rejected.unionByName(result.rejected)
        )


def reject_where(rows: DataFrame, conditions: Mapping[str, Column]) -> Screened:
    """Reject the rows that match any of ``conditions``, using the name of the first match as the reason."""
    reason = first_matching_label(conditions)
    return Screened(
        rows.filter(reason.isNull()),
        lambda: rows.filter(reason.isNotNull()).withColumn(REJECT_REASON, reason),
    )


def reject_nulls(rows: DataFrame, columns: Sequence[str]) -> Screened:
    """Reject the rows with a null in any of ``columns``, with the reason 'null_COLUMN'."""
    is_complete = not_null(*columns)
    reason = first_matching_label({f"null_{name}": isnull(name) for name in columns})
    return Screened(
        rows.filter(is_complete),
        lambda: rows.filter(~is_complete).withColumn(REJECT_REASON, reason),
    )


def reject_conflicts(rows: DataFrame, key: Sequence[str]) -> Screened:
    """Deduplicate keys whose rows are all identical, and reject every row of the other keys as 'conflict'."""
    groups = get_agreed_values(rows, key, "_row")
    accepted = (
        groups.filter(isnotnull("_row")).select(*key, "_row.*").select(*rows.columns)
    )
    conflicting_keys = groups.filter(isnull("_row")).select(*key)
    return Screened(
        accepted,
        lambda: semi_join(rows, conflicting_keys).withColumn(
            REJECT_REASON, lit("conflict")
        ),
    )


def keep_greatest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> Screened:
    """Accept the greatest row per key, and reject the rest, including exact duplicates, as 'surplus'."""
    return Screened(
        greatest(rows, key, order),
        lambda: _get_duplicate_rows(rows, key, order).withColumn(
            REJECT_REASON, lit("surplus")
        ),
    )


def _get_duplicate_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows except the greatest per key.

    Two-stage ranking avoids sending a hot key to a single task: rows are first ranked within their input
    partition (``_heat``), and only the top row of each partition is then ranked globally for its key.
    """
    duplicate_keys = rows.groupBy(*key).count().filter(col("count") > 1).select(*key)
    sort_order = row_sort_key(rows, key, order).desc()
    local_window = Window.partitionBy(*key, "_heat").orderBy(sort_order)
    global_window = Window.partitionBy(
        *key, when(~col("_won_heat"), col("_heat"))
    ).orderBy(sort_order)
    return (
        semi_join(rows.withColumn("_heat", spark_partition_id()), duplicate_keys)
        .withColumn("_won_heat", row_number().over(local_window) == 1)
        .withColumn(
            "_won_final", col("_won_heat") & (row_number().over(global_window) == 1)
        )
        .filter(~col("_won_final"))
        .select(*rows.columns)
    )
