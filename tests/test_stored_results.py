"""Tests for the secondary tables that jobs write, and for idempotent reruns."""

import pytest
from pyspark.sql.functions import lit

from tests.support import bag, day
from varve.errors import SchemaMismatch
from varve.jobs import LOADED_AT, TRANSACTION_KEY
from varve.loads.quarantine import LOAD_ID, get_quarantine_table
from varve.loads.summary import Summary
from varve.operators.incremental import delete_insert
from varve.operators.rows import filter_by_day
from varve.plans.exchange.ingest import load_messages
from varve.plans.marts.balances import account_totals, update_account_totals
from varve.plans.quality.checks import check_source, loading_rules, split_by_rules
from varve.plans.transactions.merges import delete_flagged_accounts, flagged_accounts
from varve.sources.lake import Lake
from varve.sources.registry import Sources
from varve.sources.schemas import STAGED_TRANSACTIONS
from varve.sources.table import Partitioning


@pytest.fixture
def sources(spark, awkward_dir):
    return Sources(spark, str(awkward_dir))


def test_union_of_accepted_and_quarantined_rows_equals_source_after_rerun(
    sources, lake
):
    source_df = sources.read("raw_transactions")
    rules = loading_rules(sources.read("raw_accounts"))
    accepted = lake.table("accepted", Partitioning("load_date"))
    quarantine = lake.table("refused")
    for _ in range(2):
        split_by_rules(source_df, rules, accepted, quarantine)
    assert bag(accepted.read(), *source_df.columns) + bag(
        quarantine.read(), *source_df.columns
    ) == bag(source_df)


def test_incremental_summary_matches_full_recompute(sources, lake):
    staged_df = sources.read("lake_transactions")
    batch_df = filter_by_day(
        sources.read("raw_transactions"), LOADED_AT, day("11-04")
    ).to(STAGED_TRANSACTIONS)
    table = lake.table("totals", Partitioning("transaction_date", "month"))
    summary = Summary(table, ["account_id", "transaction_date"], count="row_count")
    summary.add(account_totals(staged_df, lit(1)), "initial")

    assert (
        not update_account_totals(summary, staged_df, batch_df, "day")
        .filter("row_count = 0")
        .isEmpty()
    )
    assert update_account_totals(summary, staged_df, batch_df, "day").isEmpty()
    assert bag(table.read()) == bag(
        account_totals(delete_insert(staged_df, batch_df, TRANSACTION_KEY), lit(1))
    )


def test_flagged_accounts_are_also_deleted_from_history(
    spark, sources, lake, monkeypatch
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    delete_flagged_accounts(spark, sources.folder)
    flagged_ids = {
        row.account_id
        for row in flagged_accounts(sources.read("account_records")).collect()
    }
    expected = [
        row
        for row in sources.read("lake_accounts").collect()
        if row.account_id not in flagged_ids
    ]
    assert flagged_ids and bag(lake.table("accounts").read()) == bag(expected)


def test_every_message_is_loaded_or_quarantined_with_its_body(sources, lake):
    messages_df = sources.read("account_messages")
    target = lake.table("messages", Partitioning(LOAD_ID))
    for _ in range(2):
        load_messages(messages_df, target, "today")
    rejected_df = messages_df.join(target.read(), "message_id", "left_anti")
    assert bag(get_quarantine_table(target).read(), "message_id", "body") == bag(
        rejected_df, "message_id", "body"
    )
    assert target.read().count() + rejected_df.count() == messages_df.count()


def test_extra_and_missing_source_columns_are_reported(sources, caplog):
    source_df = sources.read("raw_transactions")
    rules = loading_rules(sources.read("raw_accounts"))
    sources.readers["raw_transactions"] = lambda: source_df.withColumn(
        "channel", lit("web")
    )
    check_source(sources, "raw_transactions", rules)
    assert "extra columns ['channel']" in caplog.text
    sources.readers["raw_transactions"] = lambda: source_df.drop("end_time")
    with pytest.raises(SchemaMismatch, match="end_time"):
        check_source(sources, "raw_transactions", rules)
