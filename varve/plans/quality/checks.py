"""Data quality checks for constraints that the sources declare but do not enforce."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.jobs import LOADED_AT
from varve.operators.rows import union_all
from varve.operators.rules import (
    ForeignKeyRule,
    ConditionRule,
    Rule,
    UniqueRule,
    count_violations,
    add_violated_rules,
)
from varve.plans.common import has_invalid_type, load_day
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNT_VERSIONS, DECLARED_SCHEMAS, column_differences
from varve.sources.table import Partitioning, Table

log = logging.getLogger(__name__)


def transaction_rules(accounts: DataFrame) -> dict[str, Rule]:
    """Return all validation rules declared for transactions."""
    transaction_id = col("transaction_id")
    return {
        "null_id": ConditionRule(transaction_id.isNull()),
        "repeated_id": UniqueRule([transaction_id]),
        "repeated_id_in_day": UniqueRule([transaction_id, load_day()]),
        "null_account": ConditionRule(col("account_id").isNull()),
        "unknown_account": ForeignKeyRule("account_id", accounts),
        "bad_type": ConditionRule(has_invalid_type()),
        "null_load_timestamp": ConditionRule(col(LOADED_AT).isNull()),
        "ends_before_start": ConditionRule(col("end_time") < col("start_time")),
    }


def loading_rules(accounts: DataFrame) -> dict[str, Rule]:
    """Return the rules a transaction must pass to be loaded. An ID may reappear on a later day as a correction."""
    all_rules = {
        **transaction_rules(accounts),
        "unknown_account": ForeignKeyRule("account_id", accounts, allow_null=False),
    }
    required_names = (
        "null_id",
        "repeated_id_in_day",
        "unknown_account",
        "bad_type",
        "null_load_timestamp",
    )
    return {name: all_rules[name] for name in required_names}


def account_rules() -> dict[str, dict[str, Rule]]:
    """Return the validation rules for each account source."""
    account_id = col("account_id")
    start_date = col("start_date")
    start_time = col("start_time")

    def build_rules(start: Column, end: Column, unique_per: Column) -> dict[str, Rule]:
        return {
            "null_id": ConditionRule(account_id.isNull()),
            "null_start": ConditionRule(start.isNull()),
            "null_load_timestamp": ConditionRule(col(LOADED_AT).isNull()),
            "ends_before_start": ConditionRule(end < start),
            "repeated_key": UniqueRule([account_id, unique_per]),
        }

    return {
        "raw_accounts": build_rules(start_date, col("end_date"), unique_per=start_date),
        "account_extracts": build_rules(
            start_date, col("end_date"), unique_per=load_day()
        ),
        "account_records": build_rules(
            start_time, col("end_time"), unique_per=start_time
        ),
    }


def check_source(sources: Sources, name: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Count violations per rule. Missing and extra columns are logged; missing columns also raise an error."""
    missing, extra = column_differences(
        sources.read_as_stored(name), DECLARED_SCHEMAS[name]
    )
    if missing or extra:
        log.warning(
            "%s differs from its declaration: missing columns %s, extra columns %s",
            name,
            missing,
            extra,
        )
    return count_violations(sources.read(name), rules)


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Rule], target: Table, quarantine: Table
) -> None:
    """Overwrite ``target`` with the valid rows, adding ``load_date``, and ``quarantine`` with the invalid rows."""
    with target.frozen(add_violated_rules(df, rules)) as checked:
        is_valid = col("reasons").isNull()
        quarantine.overwrite(checked.filter(~is_valid))
        target.overwrite(
            checked.filter(is_valid).drop("reasons").withColumn("load_date", load_day())
        )


def check_transactions_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that violate each declared rule."""
    sources = Sources(spark, data_dir)
    return check_source(
        sources, "raw_transactions", transaction_rules(sources.read("raw_accounts"))
    )


def check_account_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule for each of the three account sources."""
    sources = Sources(spark, data_dir)
    return union_all(
        check_source(sources, name, rules).select(lit(name).alias("source_name"), "*")
        for name, rules in account_rules().items()
    )


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into valid and quarantine tables, and return the quarantined rows with rejection reasons."""
    sources = Sources(spark, data_dir)
    target = Lake.scratch(spark).table("transactions", Partitioning("load_date"))
    quarantine = target.sibling("quarantine")
    split_by_rules(
        sources.read("raw_transactions"),
        loading_rules(sources.read("raw_accounts")),
        target,
        quarantine,
    )
    return quarantine.read()


def find_batch_key_violations(sources: Sources) -> DataFrame:
    """Return one row per source, batch and account with a key violation. Null keys form their own groups."""
    group_columns = ("source_name", "batch_date", "account_id")
    source_rows = union_all(
        sources.read(name).select(
            lit(name).alias("source_name"),
            to_date(date_column).alias("batch_date"),
            *ACCOUNT_VERSIONS.names
        )
        for name, date_column in (
            ("raw_accounts", "start_date"),
            ("account_extracts", LOADED_AT),
        )
    )
    violation = first_matching_label(
        {
            "no_batch": col("batch_date").isNull(),
            "null_key": col("account_id").isNull(),
            "conflict": col("variant_count") > 1,
            "repeated": col("row_count") > 1,
        }
    )
    return (
        source_rows.groupBy(*source_rows.columns)
        .count()
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .select(
            *group_columns, violation.alias("problem"), "row_count", "variant_count"
        )
        .filter(not_null("problem"))
    )


def check_history_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting account keys in each history and snapshot batch. Nothing is written."""
    return find_batch_key_violations(Sources(spark, data_dir))
