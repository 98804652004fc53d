"""Text normalization and conditional labels."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)


def one_line(text: Column) -> Column:
    """Replace each newline with a comma and a space."""
    return replace(text, lit("\n"), lit(", "))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or null if none match."""
    labels = concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
    return nullif(labels, lit(""))


def comparable_email(email: Column) -> Column:
    """Trim an email and lowercase its ASCII letters. Return null if it is empty or a ``.invalid`` placeholder."""
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return when((normalized != "") & ~normalized.endswith(".invalid"), normalized)


def comparable_mobile(mobile: Column) -> Column:
    """Strip non-digit characters from a phone number, returning null if no digits remain."""
    return nullif(regexp_replace(mobile, "[^0-9]", ""), lit(""))
