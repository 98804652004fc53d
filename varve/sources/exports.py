"""Read and write CSV exports in a landing folder.

The folder holds either one file per export, or one ``file_name=NAME`` folder per export with any number of part files.
The first line of every file is treated as a header, regardless of its content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from varve.functions.formats import split_csv_line, csv_text, parse_value
from varve.functions.text import first_matching_label
from varve.operators.joins import anti_join
from varve.operators.screening import REJECT_REASON
from varve.sources.files import Folder

FILE_NAME, LINE_TEXT = "file_name", "line_text"
LINES_PER_PART = 1_000_000


def header_line(schema: StructType) -> str:
    return ",".join(schema.names)


def land_lines(lines_df: DataFrame, landing: str, schema: StructType) -> None:
    """Write rows with FILE_NAME, ``line_no`` and LINE_TEXT columns to the landing folder as exports.

    Large exports are split into part files. Any part without line 1 gets a header generated from ``schema``.
    """
    parts = lines_df.filter("line_no >= 1").withColumn(
        "part", floor((col("line_no") - 1) / LINES_PER_PART)
    )
    headerless_parts = (
        parts.groupBy(FILE_NAME, "part")
        .agg(F.min("line_no").alias("line_no"))
        .filter("line_no > 1")
    )
    headers = headerless_parts.withColumns(
        {"line_no": lit(1), LINE_TEXT: lit(header_line(schema))}
    )
    files = (
        parts.unionByName(headers)
        .repartition(FILE_NAME, "part")
        .sortWithinPartitions(FILE_NAME, "part", "line_no")
    )
    files.select(FILE_NAME, "part", LINE_TEXT).write.mode("append").partitionBy(
        FILE_NAME, "part"
    ).text(landing)


def read_line_stream(
    spark: SparkSession, landing: str, line_end: str = "\n"
) -> DataFrame:
    """Return FILE_NAME, LINE_TEXT and ``split`` for every line, as a stream so Spark reads each file only once."""
    reader = spark.readStream.option("lineSep", line_end)
    if any(name.startswith(f"{FILE_NAME}=") for name in Folder(spark, landing).names()):
        lines_df, name = reader.schema(f"value string, {FILE_NAME} string").text(
            landing
        ), col(FILE_NAME)
    else:
        escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
        lines_df, name = reader.text(landing), url_decode(escaped_name)
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return lines_df.select(
        coalesce(name, lit("")).alias(FILE_NAME), col("value").alias(LINE_TEXT), split
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column to a micro-batch from ``read_line_stream``.

    Positions increase within a file split but are nondeterministic, so materialize the result before using them.
    """
    return lines_df.withColumn("position", monotonically_increasing_id())


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header: the line with the lowest ``position`` in the split that starts at byte 0."""
    headers = (
        lines_df.filter("split.file_block_start = 0")
        .groupBy("split")
        .agg(F.min("position").alias("position"))
    )
    return anti_join(lines_df, headers.select("position"))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines strictly against ``schema``. Values are not trimmed, and empty fields become null.

    Returns FILE_NAME, the typed columns and REJECT_REASON. Lines that fail to parse get a reject reason and
    keep their LINE_TEXT.
    """
    line = col(LINE_TEXT)
    raw_values = {
        field.name: col(f"_text_{index}") for index, field in enumerate(schema)
    }
    typed_df = (
        lines_df.withColumn("_fields", split_csv_line(line, len(schema)))
        .withColumns(
            {
                f"_text_{index}": csv_text(get("_fields", index))
                for index in range(len(schema))
            }
        )
        .withColumns(
            {
                field.name: parse_value(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
    )
    reject_conditions = {
        "empty_line": line == "",
        "bad_layout": col("_fields").isNull(),
        **{
            f"bad_{name}": raw_value.isNotNull() & col(name).isNull()
            for name, raw_value in raw_values.items()
        },
    }
    validated_df = typed_df.withColumn(
        REJECT_REASON, first_matching_label(reject_conditions)
    )
    return validated_df.select(
        FILE_NAME,
        *schema.names,
        REJECT_REASON,
        when(col(REJECT_REASON).isNotNull(), line).alias(LINE_TEXT),
    )
