"""Parsing and aggregation of monetary amounts as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, regexp_replace, when
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(28, 2)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def parse_amount(text: Column, amount_type: DecimalType) -> Column:
    """Parse digits with an optional minus sign and fraction, rounding half to even. Return null on failure.

    Digits beyond ``scale + 1`` decimal places only matter for breaking rounding ties. A nonzero tail is first
    collapsed to a single 1, because the cast would otherwise cause double rounding on very long fractions.
    """
    scale = amount_type.scale
    collapsed = regexp_replace(text, rf"(?<=\.[0-9]{{{scale + 1}}})0*[1-9][0-9]*", "1")
    rounded = bround(collapsed.try_cast(DecimalType(38, scale + 2)), scale)
    return when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), rounded.try_cast(amount_type))
