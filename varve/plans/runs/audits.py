"""Run log audits: validate logged runs and find rows that no run processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from varve.functions.dates import parse_date
from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.jobs import LOADED_AT
from varve.operators.joins import lookup_join
from varve.operators.rows import union_all
from varve.plans.runs.replay import join_batches_to_runs
from varve.runs import JOB_NAMES
from varve.sources.registry import Sources

# Maps each job to its source table and the column that determines a row's batch date.
BATCH_SOURCES = {
    "transactions": ("raw_transactions", LOADED_AT),
    "history": ("raw_accounts", "start_date"),
    "snapshot": ("account_extracts", LOADED_AT),
}
BATCH_KEY = ("job_name", "batch_date")


def classify_runs(sources: Sources) -> DataFrame:
    """Return one row per logged run, with its status and batch row count."""
    runs = _read_runs_with_batch_date(sources)
    batch_rows = union_all(
        join_batches_to_runs(
            sources.read(table),
            to_date(date_column),
            runs.filter(col("job_name") == job),
        ).select("run_id")
        for job, (table, date_column) in BATCH_SOURCES.items()
    )
    batch_sizes = batch_rows.groupBy("run_id").count()
    first_runs = runs.groupBy(*BATCH_KEY).agg(F.min("run_id").alias("first_run_id"))
    is_known_job = col("job_name").isin(*JOB_NAMES)
    has_valid_date = col("batch_date").isNotNull()
    status = first_matching_label(
        {
            "unknown_job": ~is_known_job,
            "bad_date": ~has_valid_date,
            "rerun": col("run_id") > col("first_run_id"),
            "ok": lit(True),
        }
    )
    enriched_runs = runs.join(first_runs, [*BATCH_KEY], "left").join(
        batch_sizes, "run_id", "left"
    )
    return enriched_runs.select(
        "run_id",
        "job_name",
        col("batch_date").alias("business_date"),
        status.alias("run_status"),
        when(is_known_job & has_valid_date, coalesce("count", lit(0))).alias(
            "batch_rows"
        ),
    )


def audit_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged run's job and date, detect reruns, and count the batch rows available at run time."""
    return classify_runs(Sources(spark, data_dir))


def find_missed_batches(sources: Sources) -> DataFrame:
    """Return one row per job and batch with missed rows. All missed rows in a batch have the same reason."""
    source_rows = union_all(
        sources.read(table).select(
            lit(job).alias("job_name"),
            to_date(date_column).alias("batch_date"),
            LOADED_AT,
        )
        for job, (table, date_column) in BATCH_SOURCES.items()
    )
    last_runs = (
        _read_runs_with_batch_date(sources)
        .groupBy(*BATCH_KEY)
        .agg(F.max("run_ts").alias("last_run_ts"))
    )
    reason = first_matching_label(
        {
            "no_date": col("batch_date").isNull(),
            "no_run": col("last_run_ts").isNull(),
            "after_run": col(LOADED_AT) > col("last_run_ts"),
        }
    )
    return (
        lookup_join(source_rows, last_runs, BATCH_KEY)
        .groupBy(*BATCH_KEY, reason.alias("reason"))
        .count()
        .groupBy(*BATCH_KEY)
        .agg(
            F.max("reason").alias("reason"),
            F.sum(when(col("reason").isNotNull(), col("count"))).alias("missed_rows"),
            F.sum("count").alias("batch_rows"),
        )
        .filter(not_null("reason"))
    )


def rows_missed_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batches with rows that no logged run processed, and the reason, to identify dates to reload."""
    return find_missed_batches(Sources(spark, data_dir))


def _read_runs_with_batch_date(sources: Sources) -> DataFrame:
    return sources.read("load_runs").withColumn(
        "batch_date", parse_date(col("business_date"))
    )
