"""Surrogate keys for history tables. Key parts are joined with '|' before hashing, with nulls as empty strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, upper
from pyspark.sql.types import DateType, StructField

from varve.functions.dates import format_time


def entity_id(key_cols: Sequence[str]) -> Column:
    """Return the uppercase hex MD5 of the business key, shared by all versions of an entity."""
    return upper(_md5_key(map(col, key_cols)))


def version_id(key_cols: Sequence[str], changed_at: StructField) -> Column:
    """Return a per-version id: the lowercase hex MD5 of the business key and change time, e.g. of '7|2024-10-01'."""
    change_time = col(changed_at.name)
    return _md5_key(
        [
            *map(col, key_cols),
            (
                change_time
                if changed_at.dataType == DateType()
                else format_time(change_time)
            ),
        ]
    )


def _md5_key(parts: Iterable[Column]) -> Column:
    return md5(
        concat_ws("|", *[coalesce(part.cast("string"), lit("")) for part in parts])
    )
