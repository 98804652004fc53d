"""Tests for mock source data generation."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import make_timestamp, bag, day
from varve.plans.exchange.mock_sources import (
    generate_mock_accounts,
    generate_mock_transactions,
)
from varve.sources import mock
from varve.sources.registry import Sources

RUN_TIME = make_timestamp("11-03 12:00")


def test_accounts_are_well_formed_and_varied(spark):
    rows = mock.mock_accounts(spark, 500, "2024-11-12").collect()
    assert sorted(row.account_id for row in rows) == list(range(1, 501))
    assert {row.start_date for row in rows} == {day("10-13")}
    for row in rows:
        assert re.fullmatch(r"[^\n,]+(, [^\n,]+)+", row.address) and re.fullmatch(
            r"[^@]+@[^@]+", row.email
        )
        assert sum(map(str.isdigit, row.mobile)) >= 7
    assert all(len({row[column] for row in rows}) > 400 for column in range(1, 6))


def test_transactions_are_sampled_uniformly_and_independently(spark):
    rows = mock.mock_transactions(
        spark, 16_000, accounts=10, run_time=RUN_TIME
    ).collect()
    assert {row[6:] for row in rows} == {
        (RUN_TIME, None, False, RUN_TIME + timedelta(days=1))
    }
    assert all(row.amount in range(10_000) for row in rows[:200])
    counts = Counter(
        (row.account_id, RUN_TIME - row.transaction_date, row.transaction_type)
        for row in rows
    )
    ages = [timedelta(days=days) for days in (2, 3, 4, 5)]
    assert set(counts) == {
        (key, age, txn_type)
        for key in range(1, 11)
        for age in ages
        for txn_type in ("credit", "debit")
    }
    assert list(counts.values()) == pytest.approx([200] * 80, abs=60)


def test_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch):
    def generate_rows(seed):
        return bag(mock.mock_transactions(spark, 200, 10, RUN_TIME, seed))

    baseline = generate_rows(seed=1)
    monkeypatch.setattr(mock, "ROWS_PER_TASK", 3)
    assert generate_rows(seed=1) == baseline != generate_rows(seed=2)


@pytest.mark.parametrize(
    ("plan", "source"),
    [
        (generate_mock_accounts, "raw_accounts"),
        (generate_mock_transactions, "raw_transactions"),
    ],
)
def test_mock_tables_match_source_row_counts(spark, awkward_dir, plan, source):
    assert (
        plan(spark, str(awkward_dir)).count()
        == Sources(spark, str(awkward_dir)).read(source).count()
    )
