"""Data quality rules for constraints that a source declares but does not enforce: count violations or flag them per row.

Every rule has ``mark``, which flags the violating rows. Rules that compare rows with each other also have
``weigh``, which returns ``broken`` and ``count`` per group. That is enough for counting and avoids a row-level join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from varve.functions.nulls import not_null
from varve.functions.text import all_matching_labels
from varve.operators.joins import lookup_join
from varve.operators.rows import union_all


@dataclass(frozen=True)
class ConditionRule:
    """Row-level check, violated by rows for which ``condition`` is true."""

    condition: Column

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, self.condition)


@dataclass(frozen=True)
class UniqueRule:
    """Unique constraint, violated by all rows with duplicate ``values``. Rows with a null in any of them pass."""

    values: Sequence[Column]

    def weigh(self, source_df: DataFrame) -> DataFrame:
        key_cols = self._named()
        key_counts = source_df.withColumns(key_cols).groupBy(*key_cols).count()
        return key_counts.withColumn("broken", not_null(*key_cols) & (col("count") > 1))

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        key_cols = self._named()
        duplicate_keys = (
            self.weigh(source_df)
            .filter("broken")
            .select(*key_cols, col("broken").alias(flag_col))
        )
        return lookup_join(
            df.withColumns(key_cols),
            duplicate_keys,
            list(key_cols),
            keys_like=source_df.withColumns(key_cols),
        ).drop(*key_cols)

    def _named(self) -> dict[str, Column]:
        return {f"_unique_{i}": value for i, value in enumerate(self.values)}


@dataclass(frozen=True)
class ForeignKeyRule:
    """Foreign key constraint, violated by rows whose ``column`` value is missing from the same column of ``parent``."""

    column: str
    parent: DataFrame
    allow_null: bool = True

    def weigh(self, source_df: DataFrame) -> DataFrame:
        key_counts = source_df.groupBy(self.column).count()
        return key_counts.join(self._known(), self.column, "left").withColumn(
            "broken", self._is_broken()
        )

    def mark(self, df: DataFrame, source_df: DataFrame, flag_col: str) -> DataFrame:
        joined = lookup_join(df, self._known(), [self.column], keys_like=source_df)
        return joined.withColumn(flag_col, self._is_broken()).drop("_known")

    def _known(self) -> DataFrame:
        return (
            self.parent.select(self.column).distinct().withColumn("_known", lit(True))
        )

    def _is_broken(self) -> Column:
        is_unmatched = col("_known").isNull()
        return is_unmatched & not_null(self.column) if self.allow_null else is_unmatched


Rule = ConditionRule | UniqueRule | ForeignKeyRule


def count_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per rule, including passing rules, with ``rule_name``, ``violations`` and ``checked_rows``."""
    conditions = {
        name: rule.condition
        for name, rule in rules.items()
        if isinstance(rule, ConditionRule)
    }
    reports = [
        _build_violation_report(rules[name].weigh(df), {name: col("broken")})
        for name in rules
        if name not in conditions
    ]
    if conditions:
        reports.append(
            _build_violation_report(df.withColumn("count", lit(1)), conditions)
        )
    return union_all(reports)


def add_violated_rules(
    df: DataFrame, rules: Mapping[str, Rule], output_col: str = "reasons"
) -> DataFrame:
    """Add a comma-separated list of the rules that each row violates, in rule order, or null if there are none."""
    flag_cols = {name: f"_broken_{i}" for i, name in enumerate(rules)}
    flagged = df
    for name, rule in rules.items():
        flagged = rule.mark(flagged, df, flag_cols[name])
    return flagged.select(
        *df.columns,
        all_matching_labels(
            {name: col(flag) for name, flag in flag_cols.items()}
        ).alias(output_col),
    )


def _build_violation_report(
    group_counts: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            count_rows_where(condition).alias("violations"),
        )
        for name, condition in conditions.items()
    ]
    totals = group_counts.agg(
        array(*rule_results).alias("_lines"),
        count_rows_where(lit(True)).alias("checked_rows"),
    )
    return totals.select(inline("_lines"), "checked_rows")
