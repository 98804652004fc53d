"""Parse account changes from JSON messages in any of the schemas that producers use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    col,
    explode,
    json_object_keys,
    lit,
    sort_array,
    to_date,
    when,
)

from varve.functions.dates import parse_date, parse_timestamp
from varve.functions.formats import (
    is_json_object,
    json_is_absent,
    parse_json_fields,
    json_value,
)
from varve.functions.nulls import not_null
from varve.functions.text import first_matching_label
from varve.operators.calendar import join_daily_facts
from varve.sources.schemas import ACCOUNT_RECORDS, HOLDER_FIELDS

STATUS, OK = "message_status", "ok"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a row with a STATUS. Valid messages get parsed values; the rest keep their ``body``.

    ``start_date`` falls back to the date of ``start_time`` only if it is missing or null in the body.
    """
    body, fields = col("body"), col("_members")
    field_names = (
        "account_id",
        *HOLDER_FIELDS,
        "start_date",
        "start_time",
        "delete_flag",
    )
    fallback_start_date = to_date(
        parse_timestamp(json_value(fields["start_time"], "string"))
    )
    parsed_columns = {
        "account_id": json_value(fields["account_id"], "bigint"),
        **{name: json_value(fields[name], "string") for name in HOLDER_FIELDS},
        "start_date": when(
            json_is_absent(fields["start_date"]), fallback_start_date
        ).otherwise(parse_date(json_value(fields["start_date"], "string"))),
        "delete_flag": json_value(fields["delete_flag"], "boolean").eqNullSafe(True),
    }
    status = first_matching_label(
        {
            "malformed": ~is_json_object(body),
            "bad_id": col("account_id").isNull(),
            "bad_start": col("start_date").isNull(),
            OK: lit(True),
        }
    )
    is_ok = col(STATUS) == OK
    return (
        messages_df.withColumn("_members", parse_json_fields(body, field_names))
        .withColumns(parsed_columns)
        .withColumn(STATUS, status)
        .select(
            "message_id",
            STATUS,
            *[when(is_ok, col(name)).alias(name) for name in parsed_columns],
            when(~is_ok, body).alias("body"),
        )
    )


def count_field_presence(
    messages_df: DataFrame,
    declared_fields: tuple[str, ...] = tuple(ACCOUNT_RECORDS.names),
) -> DataFrame:
    """Count, per day, the well-formed messages that contain and that lack each declared or observed field."""
    keys = array_distinct(json_object_keys("body"))
    # Producers use few distinct key sets, so aggregating by key set first leaves few rows to explode.
    key_set_counts = (
        messages_df.filter(not_null("received_at") & is_json_object(col("body")))
        .groupBy(
            to_date("received_at").alias("received_date"),
            sort_array(keys).alias("_keys"),
        )
        .count()
    )
    field_name = col("field_name")
    field_counts = (
        key_set_counts.withColumn(
            "field_name", explode(array_union("_keys", lit(list(declared_fields))))
        )
        .groupBy("received_date", "field_name")
        .agg(
            F.sum(
                when(array_contains("_keys", field_name), col("count")).otherwise(0)
            ).alias("present_count")
        )
    )
    daily_totals = key_set_counts.groupBy("received_date").agg(
        F.sum("count").alias("_messages")
    )
    return join_daily_facts(field_counts, daily_totals, "received_date").select(
        "received_date",
        "field_name",
        field_name.isin(*declared_fields).alias("is_declared"),
        "present_count",
        (col("_messages") - col("present_count")).alias("missing_count"),
    )
