"""End-to-end tests for the daily jobs, through the library API and the CLI."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support import make_timestamp, bag, day, create_df, spark_settings
from varve.cli import main
from varve.errors import SchemaMismatch
from varve.jobs import staged_transactions
from varve.loads.incremental import IncrementalLoad
from varve.operators.incremental import delete_insert
from varve.runs import JOB_NAMES, run_jobs
from varve.sources.lake import LakeTable
from varve.sources.registry import Sources
from varve.sources.schemas import ACCOUNTS, TRANSACTIONS


def make_transactions(spark, *rows):
    """Build a transactions DataFrame from (id, amount, load date) tuples."""
    full_rows = [
        (
            key,
            1,
            timestamp,
            Decimal(amount),
            "debit",
            "test",
            timestamp,
            None,
            False,
            timestamp,
        )
        for key, amount, load_date in rows
        for timestamp in [make_timestamp(f"{load_date} 08:00")]
    ]
    return create_df(spark, TRANSACTIONS, *full_rows)


def read_target_amounts(load):
    return bag(load.target.read(), "transaction_id", "amount")


@pytest.fixture
def sources(spark):
    transactions_df = make_transactions(
        spark, (1, 10, "11-03"), (1, 11, "11-04"), (None, 5, "11-04")
    )
    versions = [
        (1, *[None] * 5, day(load_date), None, make_timestamp(f"{load_date} 06:00"))
        for load_date in ("11-03", "11-04")
    ]
    accounts_df = create_df(spark, ACCOUNTS, *versions)
    readers = {
        "raw_transactions": lambda: transactions_df,
        "raw_accounts": lambda: accounts_df,
    }
    return Sources(spark, readers={**readers, "account_extracts": lambda: accounts_df})


def crash_during_publish(monkeypatch, table_name):
    original_publish = LakeTable.publish

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        if table.short_name == table_name:
            monkeypatch.undo()
            raise InterruptedError

    monkeypatch.setattr(LakeTable, "publish", publish_and_crash)


def test_interrupted_run_resumes_without_reapplying_jobs(sources, lake, monkeypatch):
    run_jobs(sources, lake, JOB_NAMES, "2024-11-03", "2024-11-03 23:00:00")
    crash_during_publish(monkeypatch, "account_history")
    with pytest.raises(InterruptedError):
        run_jobs(sources, lake, JOB_NAMES, "2024-11-04", "2024-11-04 23:00:00")

    job_results = run_jobs(
        sources, lake, JOB_NAMES, "2024-11-04", "2024-11-04 23:30:00"
    )
    assert [result[2:] for result in job_results] == [(2, 2, 3), (1, 1, 2), (1, 1, 2)]
    assert read_target_amounts(staged_transactions(lake)) == {(1, 11): 1, (None, 5): 2}


@pytest.mark.parametrize(
    ("jobs", "business_date", "run_time"),
    [
        (["transactions", "Snapshot"], "2024-11-04", "2024-11-04 23:00:00"),
        (JOB_NAMES, "2024-11-31", "2024-11-04 23:00:00"),
        (JOB_NAMES, "2024-11-04", "tonight"),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, sources, lake, jobs, business_date, run_time
):
    with pytest.raises(ValueError):
        run_jobs(sources, lake, jobs, business_date, run_time)
    assert not spark.catalog.databaseExists(lake.schema)


def test_rejects_missing_source_column_before_writing(spark, sources, lake):
    extracts_df = sources.read("account_extracts").drop("mobile")
    sources.readers["account_extracts"] = lambda: extracts_df
    with pytest.raises(SchemaMismatch, match="account_extracts.*mobile"):
        run_jobs(sources, lake, JOB_NAMES, "2024-11-04", "2024-11-04 23:00:00")
    assert not spark.catalog.databaseExists(lake.schema)


def test_retry_of_interrupted_load_inserts_null_ids_once(
    spark, sources, lake, monkeypatch
):
    load = staged_transactions(lake)
    source_df = sources.read("raw_transactions")
    load.run(make_transactions(spark, (1, 10, "11-03")), "2024-11-03")
    crash_during_publish(monkeypatch, "staged_transactions")
    with pytest.raises(InterruptedError):
        load.run(source_df, "2024-11-04")
    load.run(source_df, "2024-11-04")
    assert read_target_amounts(load) == {(1, 11): 1, (None, 5): 1}


def test_full_refresh_is_not_treated_as_retry_of_interrupted_load(
    spark, sources, lake, monkeypatch
):
    load = staged_transactions(lake)
    source_df = sources.read("raw_transactions")
    load.run(make_transactions(spark, (7, 70, "11-03")), "2024-11-03")
    crash_during_publish(monkeypatch, "staged_transactions")
    with pytest.raises(InterruptedError):
        load.run(source_df, "2024-11-04")
    load.run(source_df, "2024-11-04", full_refresh=True)
    assert read_target_amounts(load) == bag(source_df, "transaction_id", "amount")


def test_interrupted_catch_up_resumes_without_duplicates(spark, lake, monkeypatch):
    source_df = make_transactions(
        spark,
        (1, 10, "10-30"),
        (None, 1, "10-31"),
        (1, 11, "11-02"),
        (None, 2, "11-03"),
    )
    crash_during_publish(monkeypatch, "staged_transactions")
    with pytest.raises(InterruptedError):
        staged_transactions(lake).catch_up(source_df)
    assert staged_transactions(lake).catch_up(source_df) == [day("11-02"), day("11-03")]
    assert read_target_amounts(staged_transactions(lake)) == bag(
        [(1, 11), (None, 1), (None, 2)]
    )


@pytest.mark.parametrize("key", ["transaction_id", [], ["id"]])
def test_key_must_be_non_empty_list_of_schema_columns(lake, key):
    with pytest.raises(ValueError, match="key"):
        IncrementalLoad(lake.table("items"), TRANSACTIONS, key, "load_timestamp")


def test_plan_runs_from_cli(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "plan",
                "check_transactions_source",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 8
