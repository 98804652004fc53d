"""Plans for catalog tables: alternative file formats, in-memory tables and full copies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from varve.functions.dates import as_date
from varve.functions.money import total
from varve.jobs import LOADED_AT
from varve.operators.rows import filter_by_day, union_all
from varve.plans.common import BUSINESS_DATE, load_day
from varve.session import materialize, run_in_parallel, unique_name
from varve.sources.lake import Lake
from varve.sources.memory import MemoryTable
from varve.sources.registry import Sources
from varve.sources.table import Partitioning

ORDER_CATALOG = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def warehouse_orc_table(
    spark: SparkSession,
    data_dir: str,
    business_date: date | str = BUSINESS_DATE,
    file_format: str = "orc",
) -> DataFrame:
    """Write the extracts to a catalog table partitioned by load date, then deduplicate one day's partition."""
    load_date = as_date(business_date)
    table = Lake.scratch(spark, file_format).table(
        "account_extracts", Partitioning("load_date")
    )
    table.append(
        Sources(spark, data_dir)
        .read("account_extracts")
        .withColumn("load_date", load_day())
    )
    table.rewrite_slice("load_date", load_date, lambda df: df.distinct())
    return spark.table(table.name)


def memory_scratch_table(
    spark: SparkSession, data_dir: str, business_date: date | str = BUSINESS_DATE
) -> DataFrame:
    """Cache a daily batch in memory and compute its control totals, overall and per transaction type."""
    batch = filter_by_day(
        Sources(spark, data_dir).read("raw_transactions"),
        LOADED_AT,
        as_date(business_date),
    )
    metrics = [
        count("*").alias("row_count"),
        count_distinct("account_id").alias("account_count"),
        total("amount").alias("total_amount"),
    ]
    with MemoryTable(batch, unique_name("batch")) as scratch:
        per_type = (
            scratch.read()
            .groupBy(lit("type").alias("grain"), "transaction_type")
            .agg(*metrics)
        )
        overall = scratch.read().select(lit("batch").alias("grain"), *metrics)
        return materialize(
            per_type.unionByName(overall, allowMissingColumns=True), "control_totals"
        )


def scan_sample_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the order catalog's tables into the lake, and profile each copy using its first column as the key."""
    sources = Sources(spark, data_dir)
    lake = Lake.scratch(spark)

    def copy_and_profile(name: str) -> DataFrame:
        table = lake.table(name)
        table.overwrite(sources.read(name))
        df = table.read()
        key = col(df.columns[0]).cast("bigint")
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(
        run_in_parallel(
            spark, copy_and_profile, ORDER_CATALOG, threads=len(ORDER_CATALOG)
        )
    )
