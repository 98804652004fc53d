"""Summary tables of counts and sums, maintained incrementally from each load's deltas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import DataType

from varve.session import materialize
from varve.sources.lake import LakeTable


@dataclass(frozen=True)
class Summary:
    """A table with one row per null-safe ``group`` key. All other columns, including ``count``, are additive measures."""

    target: LakeTable
    group: Sequence[str]
    count: str

    def add(self, deltas: DataFrame, load_id: str) -> None:
        """Apply ``deltas`` idempotently, once per ``load_id``. Groups whose count drops to 0 are deleted.

        Only the affected groups are re-aggregated, and only the partitions that contain them are rewritten.
        """
        if self.has_added(load_id):
            return
        if not self.target.exists():
            self.target.overwrite(self._summed(deltas), [load_id])
            return
        deltas = materialize(deltas, "differences")
        affected_groups = deltas.select(self._as_one())

        def join_affected(existing: DataFrame, how: str) -> DataFrame:
            return (
                existing.select("*", self._as_one())
                .join(affected_groups, "_group", how)
                .drop("_group")
            )

        def apply_deltas(existing: DataFrame) -> DataFrame:
            updated = self._summed(
                join_affected(existing, "left_semi").unionByName(deltas)
            )
            return join_affected(existing, "left_anti").unionByName(updated)

        self.target.rewrite_partitions(
            join_affected(self.target.read_around(deltas), "left_semi"),
            apply_deltas,
            [load_id],
        )

    def has_added(self, load_id: str) -> bool:
        self.target.recover()
        return self.target.has_loaded(load_id)

    def preview(self, deltas: DataFrame) -> DataFrame:
        """Return the stored measures as old_* (0 if absent) and their new values. Expects one delta row per group."""
        group_key = self._as_one()
        measures = self._figures(deltas)
        existing = self.target.read_around(deltas).select(
            group_key, struct(*measures).alias("_old")
        )
        old_values = {name: coalesce(col("_old")[name], lit(0)) for name in measures}
        return (
            deltas.select("*", group_key)
            .join(existing, "_group", "left")
            .select(
                *self.group,
                *[old_values[name].alias(f"old_{name}") for name in measures],
                *[
                    (old_values[name] + col(name)).cast(data_type).alias(name)
                    for name, data_type in measures.items()
                ],
            )
        )

    def _as_one(self) -> Column:
        """Pack the group columns into a struct for use as a null-safe join key."""
        return struct(*self.group).alias("_group")

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self._figures(df).items()
        ]
        return df.groupBy(*self.group).agg(*sums).filter(col(self.count) != 0)

    def _figures(self, df: DataFrame) -> dict[str, DataType]:
        return {
            field.name: field.dataType
            for field in df.schema
            if field.name not in self.group
        }
