"""Tests for SCD Type 2 history operators and loads."""

import pytest

from tests.support import bag, day, create_df
from varve.functions.dates import OPEN_END
from varve.operators import history
from varve.operators.versioning import VersioningSpec

SCD_SPEC = VersioningSpec("id", "since")
SCHEMA = "id bigint, address string, since date"
RANGE_COLUMNS = ("address", "valid_from", "valid_to")
FIRST_BATCH = [(1, "A", day("10-13")), (2, "B", day("10-13"))]
SECOND_BATCH = [(1, "A2", day("11-01")), (3, "C", day("11-01"))]
EXPECTED_HISTORY = [
    ("A", day("10-13"), day("10-31")),
    ("A2", day("11-01"), OPEN_END),
    ("B", day("10-13"), OPEN_END),
    ("C", day("11-01"), OPEN_END),
]


@pytest.fixture
def stored(spark):
    return history.backfill(
        create_df(spark, SCHEMA, *FIRST_BATCH, *SECOND_BATCH), SCD_SPEC
    )


def test_incremental_merge_matches_backfill(spark, stored):
    merged_df = history.merge(
        history.opened(create_df(spark, SCHEMA, *FIRST_BATCH), SCD_SPEC),
        create_df(spark, SCHEMA, *SECOND_BATCH),
        SCD_SPEC,
    )
    assert bag(merged_df, *RANGE_COLUMNS) == bag(EXPECTED_HISTORY)
    assert bag(merged_df) == bag(stored)


@pytest.mark.parametrize(
    "batch",
    [SECOND_BATCH, [(2, "B0", day("10-01"))], []],
    ids=["rerun", "stale", "empty"],
)
def test_stale_or_replayed_rows_are_inserted_only_in_insert_all_mode(
    spark, stored, batch
):
    batch_df = create_df(spark, SCHEMA, *batch)
    assert bag(history.merge(stored, batch_df, SCD_SPEC), *RANGE_COLUMNS) == bag(
        EXPECTED_HISTORY
    )
    extra_open_versions = [
        (address, valid_from, OPEN_END) for _, address, valid_from in batch
    ]
    assert bag(
        history.merge(stored, batch_df, SCD_SPEC, insert_all=True), *RANGE_COLUMNS
    ) == bag(EXPECTED_HISTORY + extra_open_versions)


def test_validity_range_bounds_are_inclusive(stored):
    versions_df = history.get_versions_as_of(
        stored.filter("id = 1"), [day("10-12"), day("10-31"), day("11-01")], SCD_SPEC
    )
    assert bag(versions_df, "as_of_date", "address") == bag(
        [(day("10-31"), "A"), (day("11-01"), "A2")]
    )
