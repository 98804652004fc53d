"""Predict a transaction's type and whether it will be corrected."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat,
    datediff,
    exists,
    struct,
    to_date,
    when,
)

from varve.functions.dates import as_date
from varve.functions.nulls import not_null
from varve.jobs import LOADED_AT
from varve.plans.common import BUSINESS_DATE, has_invalid_type, load_day
from varve.plans.models.classifier import (
    log2_bucket,
    score,
    token,
    train_classifier,
    words,
)
from varve.session import scratch_folder
from varve.sources.registry import Sources

# A later record counts as a correction if it is loaded within this many days of the first.
CORRECTION_WINDOW_DAYS = 7


def predict_transaction_type(
    spark: SparkSession, data_dir: str, train_before: date | str = BUSINESS_DATE
) -> DataFrame:
    """Train a credit/debit classifier on description and amount, then score all rows outside the training set."""
    feed = Sources(spark, data_dir).read("raw_transactions")
    df = feed.select(
        "transaction_id", LOADED_AT, "amount", "description", "transaction_type"
    )
    is_training_row = ~has_invalid_type() & (
        load_day() < as_date(train_before)
    ).eqNullSafe(True)
    model_path = scratch_folder(spark, "type_model")
    train_classifier(
        df.filter(is_training_row),
        _payment_tokens(),
        col("transaction_type") == "credit",
        model_path,
    )
    scored = score(
        df.filter(~is_training_row), _payment_tokens(), model_path, "credit_probability"
    )
    return scored.withColumn(
        "predicted_type",
        when(col("credit_probability") >= 0.5, "credit").otherwise("debit"),
    )


def predict_corrections(
    spark: SparkSession, data_dir: str, train_before: date | str = "2024-10-21"
) -> DataFrame:
    """Predict the probability that each new transaction is corrected within a week of its first load.

    Only IDs first loaded after all training labels were known are scored, using only their earliest record.
    """
    train_cutoff = as_date(train_before)
    first_load_date = col("first_load_date")
    label_cutoff = train_cutoff + timedelta(days=CORRECTION_WINDOW_DAYS)
    feed = Sources(spark, data_dir).read("raw_transactions")
    context_tokens = array(
        token("type", col("transaction_type")),
        token(
            "age", log2_bucket(datediff(first_load_date, to_date("transaction_date")))
        ),
        token("delay", log2_bucket(datediff(first_load_date, to_date("start_time")))),
    )
    tokens = concat(_payment_tokens(), context_tokens)
    model_path = scratch_folder(spark, "correction_model")
    training_data = get_first_deliveries(feed.filter(load_day() < label_cutoff)).filter(
        first_load_date < train_cutoff
    )
    train_classifier(training_data, tokens, col("is_corrected"), model_path)
    new_transactions = get_first_deliveries(feed).filter(
        first_load_date >= label_cutoff
    )
    scored = score(new_transactions, tokens, model_path, "correction_probability")
    return scored.select("transaction_id", "first_load_date", "correction_probability")


def get_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the earliest record per transaction ID, with its ``first_load_date`` and an ``is_corrected`` flag.

    The aggregation state holds only one record and the distinct load dates per ID, regardless of its row count.
    """
    record = struct(
        LOADED_AT,
        "transaction_date",
        "amount",
        "transaction_type",
        "description",
        "start_time",
    )
    is_corrected = exists(
        "load_days",
        lambda day: datediff(day, load_day()).between(1, CORRECTION_WINDOW_DAYS),
    )
    return (
        feed.filter(not_null("transaction_id", LOADED_AT))
        .groupBy("transaction_id")
        .agg(
            F.min(record).alias("earliest"), collect_set(load_day()).alias("load_days")
        )
        .select("transaction_id", "earliest.*", "load_days")
        .withColumns({"first_load_date": load_day(), "is_corrected": is_corrected})
    )


def _payment_tokens() -> Column:
    return array_append(
        words(col("description")), token("amount", log2_bucket(col("amount")))
    )
