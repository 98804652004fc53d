"""Strict parsing of CSV lines and JSON objects.

Spark's built-in readers are permissive: they accept unterminated quotes and ignore trailing content after a
JSON value. Loads that quarantine malformed records need to detect both cases.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_variant_null,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substr,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from varve.functions.dates import parse_date, parse_timestamp
from varve.functions.money import parse_amount

# A quoted field with inner quotes doubled, or a field that does not begin with a quote.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_line(line: Column, n_fields: int) -> Column:
    """Split a CSV line, preserving quotes. Return null unless it has exactly ``n_fields`` well-formed fields."""
    is_well_formed = line.rlike(
        rf"\A(?:(?:{_CSV_FIELD}),){{{n_fields - 1}}}(?:{_CSV_FIELD})\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1),
    )


def csv_text(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Strictly parse ``text`` as ``data_type`` without trimming, returning null if invalid."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return when(text.rlike(r"\A[-+]?[0-9]+\z"), text.try_cast(data_type))
        case DecimalType():
            return parse_amount(text, data_type)
        case BooleanType():
            return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast(data_type))
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_timestamp(text)
    raise TypeError(f"text cannot be read strictly as {data_type.simpleString()}")


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. The result is never null.

    The text is parsed wrapped in an array and wrapped in an object, since no trailing content is valid in both.
    """
    in_array = from_json(
        concat(lit("["), text, lit("]")), "array<struct<>>", _STRICT_JSON_OPTIONS
    )
    in_object = from_json(
        concat(lit('{"":'), text, lit("}")),
        "map<string,struct<>>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        text.isNotNull()
        & text.rlike(r"\A\s*\{")
        & in_array.isNotNull()
        & in_object.isNotNull()
    )


def parse_json_fields(text: Column, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of variants, preserving their JSON types."""
    return from_json(
        text,
        StructType([StructField(name, VariantType()) for name in names]),
        _STRICT_JSON_OPTIONS,
    )


def json_value(field: Column, data_type: str) -> Column:
    """Return the field's value if its type matches ``data_type`` ('string', 'bigint' or 'boolean'), else null."""
    return when(
        schema_of_variant(field) == data_type.upper(), field.try_cast(data_type)
    )


def json_is_absent(field: Column) -> Column:
    """Check whether the field is missing or a JSON null."""
    return field.isNull() | is_variant_null(field)
