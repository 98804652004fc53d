"""Streaming ingestion of CSV exports from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from varve.loads.quarantine import LOAD_ID, quarantine
from varve.operators.screening import REJECT_REASON
from varve.session import materialize
from varve.sources.exports import (
    FILE_NAME,
    LINE_TEXT,
    number_lines,
    parse_lines,
    read_line_stream,
    drop_headers,
)
from varve.sources.lake import Lake, LakeTable
from varve.sources.table import Partitioning
from varve.streaming.runner import TableSink


def load_exports(
    landing_path: str,
    schema: StructType,
    lake: Lake,
    table_name: str,
    line_sep: str = "\n",
) -> LakeTable:
    """Load the unprocessed files in ``landing_path`` and quarantine their malformed lines.

    The table is created even if no files have arrived yet.
    """
    target = lake.table(table_name, Partitioning(LOAD_ID))

    def process_batch(lines_df: DataFrame, load_id: str) -> None:
        records_df = drop_headers(materialize(number_lines(lines_df), "lines"))
        with target.frozen(parse_lines(records_df, schema)) as parsed_df:
            is_valid = col(REJECT_REASON).isNull()
            quarantine(
                parsed_df.filter(~is_valid).select(FILE_NAME, LINE_TEXT, REJECT_REASON),
                target,
                load_id,
            )
            target.put_slice(
                LOAD_ID,
                load_id,
                parsed_df.filter(is_valid).select(FILE_NAME, *schema.names),
            )

    TableSink(target, process_batch).drain(
        read_line_stream(lake.spark, landing_path, line_sep)
    )
    string_type = StringType()
    target.create(
        StructType(
            [
                StructField(FILE_NAME, string_type),
                *schema,
                StructField(LOAD_ID, string_type),
            ]
        )
    )
    return target
