"""Schema definitions and validation for the account and transaction tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from varve.errors import SchemaMismatch

HOLDER_FIELDS = ("first_name", "last_name", "address", "email", "mobile")
TRANSACTION_TYPES = ("credit", "debit")


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)
_HOLDER_STRUCT_FIELDS = _struct_fields(
    account_id=_ID, **dict.fromkeys(HOLDER_FIELDS, _TEXT)
)
_RECORD_STATE_FIELDS = _struct_fields(
    start_time=_TIME, end_time=_TIME, delete_flag=_FLAG, load_timestamp=_TIME
)
_TRANSACTION_ID_FIELDS = _struct_fields(transaction_id=_ID, account_id=_ID)
_PAYMENT_FIELDS = _struct_fields(
    amount=_AMOUNT, transaction_type=_TEXT, description=_TEXT
)

TRANSACTIONS = StructType(
    _TRANSACTION_ID_FIELDS
    + _struct_fields(transaction_date=_TIME)
    + _PAYMENT_FIELDS
    + _RECORD_STATE_FIELDS
)
STAGED_TRANSACTIONS = StructType(
    _TRANSACTION_ID_FIELDS
    + _struct_fields(transaction_date=_DATE)
    + _PAYMENT_FIELDS
    + _struct_fields(start_time=_DATE)
)
ACCOUNT_VERSIONS = StructType(_HOLDER_STRUCT_FIELDS + _struct_fields(start_date=_DATE))
ACCOUNT_RANGES = StructType(
    _HOLDER_STRUCT_FIELDS + _struct_fields(start_date=_DATE, end_date=_DATE)
)
ACCOUNTS = StructType(
    _HOLDER_STRUCT_FIELDS
    + _struct_fields(start_date=_DATE, end_date=_DATE, load_timestamp=_TIME)
)
ACCOUNT_RECORDS = StructType(_HOLDER_STRUCT_FIELDS + _RECORD_STATE_FIELDS)
ACCOUNT_SNAPSHOT = StructType(
    ACCOUNTS.fields
    + _struct_fields(scd_id=_TEXT, updated_at=_TIME, valid_from=_TIME, valid_to=_TIME)
)

DECLARED_SCHEMAS = {
    "raw_transactions": TRANSACTIONS,
    "raw_accounts": ACCOUNTS,
    "account_extracts": ACCOUNTS,
    "account_records": ACCOUNT_RECORDS,
    "lake_transactions": STAGED_TRANSACTIONS,
    "lake_accounts": ACCOUNT_RANGES,
    "lake_snapshot": ACCOUNT_SNAPSHOT,
    "transaction_dump": StructType(
        _struct_fields(file_name=_TEXT, line_no=_ID, line_text=_TEXT)
    ),
    "account_messages": StructType(
        _struct_fields(message_id=_ID, received_at=_TIME, body=_TEXT)
    ),
    "load_runs": StructType(
        _struct_fields(
            run_id=_ID,
            job_name=_TEXT,
            business_date=_TEXT,
            full_refresh=_FLAG,
            run_ts=_TIME,
        )
    ),
}


def column_differences(
    df: DataFrame, schema: StructType
) -> tuple[list[str], list[str]]:
    """Return the missing and extra columns of ``df`` compared to ``schema``, ignoring case."""
    actual = {name.lower() for name in df.columns}
    expected = {name.lower() for name in schema.names}
    missing = [name for name in schema.names if name.lower() not in actual]
    extra = [name for name in df.columns if name.lower() not in expected]
    return missing, extra


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, *, drop_extra: bool = False
) -> DataFrame:
    """Match columns to ``schema`` by name and cast them as an INSERT would.

    Monetary amounts are never rounded: a value that exceeds its column's decimal scale fails the job that reads it.
    """
    missing, extra = column_differences(df, schema)
    if missing:
        raise SchemaMismatch(f"{table_name}: missing columns {missing}")
    if extra and not drop_extra:
        raise SchemaMismatch(f"{table_name}: unexpected columns {extra}")
    checked_casts = {
        field.name: _cast_without_rounding(field, table_name)
        for field in schema
        if _may_lose_precision(
            field.dataType,
            next(src for src in df.schema if src.name.lower() == field.name.lower()),
        )
    }
    return (df.withColumns(checked_casts) if checked_casts else df).to(schema)


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, for schema comparisons that ignore order, case and nullability."""
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _may_lose_precision(target: DataType, source: StructField) -> bool:
    is_fractional = isinstance(target, DecimalType) and isinstance(
        source.dataType, FractionalType
    )
    return is_fractional and not (
        isinstance(source.dataType, DecimalType)
        and source.dataType.scale <= target.scale
    )


def _cast_without_rounding(field: StructField, table_name: str) -> Column:
    value = col(field.name)
    error_msg = concat(
        lit(f"{table_name}: {field.simpleString()} would round "), value.cast("string")
    )
    return when(value.cast(field.dataType) != value, raise_error(error_msg)).otherwise(
        value.cast(field.dataType)
    )
