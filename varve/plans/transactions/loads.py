"""The delete-and-insert load: first run, daily run, full refresh and backfill."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit
from pyspark.sql.types import StructType

from varve.errors import SchemaMismatch
from varve.functions.dates import OPEN_END, as_date
from varve.functions.money import total
from varve.jobs import LOADED_AT, staged_transactions
from varve.loads.incremental import IncrementalLoad
from varve.plans.common import BUSINESS_DATE, load_day, init_load_from_lake
from varve.session import materialize
from varve.sources.lake import Lake
from varve.sources.registry import Sources

MIGRATED_SCHEMA = (
    "transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount decimal(20,4), "
    "transaction_type string, start_time date, end_time timestamp_ntz, delete_flag boolean, "
    "load_timestamp timestamp_ntz"
)


def stage_transactions_first_run(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Create the staged table from the whole source. The initial load does not filter by date."""
    load = staged_transactions(Lake.scratch(spark))
    load.run(Sources(spark, data_dir).read("raw_transactions"), business_date)
    return load.target.read()


def stage_transactions_daily(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Run an initial load of rows before the business date, then apply that day's batch as a delete-and-insert by id."""
    day = as_date(business_date)
    source_df = Sources(spark, data_dir).read("raw_transactions")
    load = staged_transactions(Lake.scratch(spark))
    load.run(
        source_df.filter(col(LOADED_AT).isNull() | (load_day() < day)),
        day,
        load_id="first-run",
    )
    load.run(source_df, day)
    return load.target.read()


def stage_transactions_full_refresh(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Rebuild an existing staged table from the whole source, and compare each partition before and after."""
    sources = Sources(spark, data_dir)
    load = init_load_from_lake(sources, Lake.scratch(spark))

    def compute_partition_totals(suffix: str) -> DataFrame:
        aggregations = [
            count("*").alias(f"rows_{suffix}"),
            total("amount").alias(f"amount_{suffix}"),
        ]
        return load.target.read().groupBy("start_time").agg(*aggregations)

    before_df = materialize(compute_partition_totals("before"), "partition_totals")
    load.run(sources.read("raw_transactions"), business_date, full_refresh=True)
    return (
        before_df.unionByName(
            compute_partition_totals("after"), allowMissingColumns=True
        )
        .groupBy("start_time")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("rows_before", "rows_after")
            ],
            *[total(name).alias(name) for name in ("amount_before", "amount_after")],
        )
    )


def migrate_staged_columns(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Migrate an existing staged table to a new schema, then load each day from the business date onward.

    A daily run fails on the schema mismatch, so the migration starts with a full refresh.
    """
    day = as_date(business_date)
    sources = Sources(spark, data_dir)
    source_df = sources.read("raw_transactions")
    schema = StructType.fromDDL(MIGRATED_SCHEMA)
    load = replace(init_load_from_lake(sources, Lake.scratch(spark)), schema=schema)
    historical_df = source_df.filter(isnull(LOADED_AT) | (load_day() < day))
    previous_day = day - timedelta(days=1)
    try:
        load.run(historical_df, previous_day)
    except SchemaMismatch:
        load.run(historical_df, previous_day, full_refresh=True)
    load.catch_up(source_df.filter(load_day() >= day))
    return load.target.read().select(*schema.names)


def stage_transactions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the staged table with each id's rows from its latest load date, assuming all days are complete."""
    load = staged_transactions(Lake.scratch(spark))
    load.backfill(Sources(spark, data_dir).read("raw_transactions"), through=OPEN_END)
    return load.target.read()


def lineitem_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delete-and-insert load on line items, using a non-unique composite key and batching by ship date."""
    lineitem_df = Sources(spark, data_dir).read("lineitem")
    target = Lake.scratch(spark).table("lineitem")
    load = IncrementalLoad(
        target,
        lineitem_df.schema,
        key=("l_orderkey", "l_linenumber"),
        loaded_at="l_shipdate",
    )
    load.backfill(lineitem_df, through=OPEN_END)
    return target.read()
