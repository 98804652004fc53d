"""Run the three standard daily jobs, and backfill jobs defined in a settings file."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from varve.declared import Declaration
from varve.functions.dates import OPEN_END
from varve.operators.rows import create_literal_df, union_all
from varve.plans.common import BUSINESS_DATE, nightly_run_time
from varve.runs import JOB_NAMES, backfill_jobs, run_jobs
from varve.settings import Settings
from varve.sources.lake import Lake
from varve.sources.registry import Sources

JOB_RESULT_SCHEMA = "job_name string, business_date date, rows_added bigint, rows_ended bigint, target_rows bigint"


def run_business_date(
    spark: SparkSession,
    data_dir: str,
    business_dates: Sequence[date | str] = (
        BUSINESS_DATE - timedelta(days=1),
        BUSINESS_DATE,
    ),
) -> DataFrame:
    """Run the transaction, history and snapshot jobs for each date and return their row count metrics."""
    sources = Sources(spark, data_dir)
    lake = Lake.scratch(spark)
    results = [
        result
        for day in business_dates
        for result in run_jobs(
            sources, lake, JOB_NAMES, day, nightly_run_time(day), threads=len(JOB_NAMES)
        )
    ]
    return create_literal_df(spark, results, JOB_RESULT_SCHEMA)


def run_declared_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the loads in declared_loads.toml and return each target row's key, change time and end time."""
    settings = Settings.from_file(Path(__file__).with_name("declared_loads.toml"))
    lake = Lake.scratch(spark)
    # Schemas are shared across the session, so prefix them with the scratch schema name to avoid collisions.
    loads = {
        name: replace(load, schema=f"{lake.schema}_{load.schema}")
        for name, load in settings.loads.items()
    }
    sources = Sources(spark, data_dir)
    tables = backfill_jobs(
        sources, lake, list(loads), OPEN_END, threads=settings.threads, declared=loads
    )
    return union_all(
        _select_load_summary(load, table.read())
        for load, table in zip(loads.values(), tables)
    )


def _select_load_summary(load: Declaration, target_df: DataFrame) -> DataFrame:
    ended_at_by_strategy = {
        "incremental": lit(None),
        "history": nullif("valid_to", lit(OPEN_END)),
        "snapshot": col("valid_to"),
    }
    return target_df.select(
        lit(load.name).alias("load_name"),
        col(load.key).cast("bigint").alias("key_value"),
        col(load.changed_at).cast("timestamp_ntz").alias("changed_at"),
        ended_at_by_strategy[load.strategy].cast("timestamp_ntz").alias("ended_at"),
    )
