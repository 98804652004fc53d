"""Tests for approximate and predictive plans, checked against error bounds and accuracy on held-out rows."""

import bisect
import math
from datetime import timedelta

import pytest

from tests.support import day, connect_duckdb, create_df
from varve.plans.common import load_day
from varve.plans.models.predictions import predict_corrections, predict_transaction_type
from varve.plans.quality import anomalies, sketches
from varve.sources.registry import Sources


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return data_root / "sf0.01" if request.param == "sample" else awkward_dir


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    estimates = sketches.approx_distinct_keys(spark, str(folder)).collect()
    connection = connect_duckdb(folder)
    [(num_load_days,)] = connection.sql(
        "SELECT count(DISTINCT load_timestamp::DATE) FROM raw_transactions"
    ).fetchall()
    assert len(estimates) == num_load_days
    query = """SELECT count(*) FILTER (loaded = $1), count(DISTINCT transaction_id) FILTER (loaded = $1),
                          count(DISTINCT account_id) FILTER (loaded = $1),
                          count(DISTINCT transaction_id), count(DISTINCT account_id)
                   FROM (SELECT *, load_timestamp::DATE AS loaded FROM raw_transactions) WHERE loaded <= $1"""
    for load_date, row_count, *estimated_counts in estimates:
        [(expected_row_count, *exact_counts)] = connection.execute(
            query, [load_date]
        ).fetchall()
        assert row_count == expected_row_count and estimated_counts == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_incremental_sketches_match_full_recompute(spark, awkward_dir, lake):
    transactions_df = Sources(spark, str(awkward_dir)).read("raw_transactions")
    table = lake.table("sketches")
    sketches.store_key_sketches(
        transactions_df.filter(load_day() <= day("11-04")), table
    )
    sketches.store_key_sketches(
        transactions_df.filter(load_day() >= day("11-04")), table
    )
    expected_df = sketches.approx_distinct_keys(spark, str(awkward_dir))
    assert sorted(sketches.estimate_distinct_keys(table.read()).collect()) == sorted(
        expected_df.collect()
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = """SELECT load_timestamp::DATE, list_sort(list((epoch_us(load_timestamp) - epoch_us(transaction_date))))
                   FROM raw_transactions WHERE load_timestamp IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1"""
    lags = {
        load_date: [lag // 10**6 for lag in micros]
        for load_date, micros in connect_duckdb(folder).sql(query).fetchall()
    }
    quantiles = sketches.approx_load_lag_quantiles(spark, str(folder)).collect()
    assert len(quantiles) == 3 * len(lags)
    for load_date, percentile, row_count, lag in quantiles:
        min_rank = bisect.bisect_left(lags[load_date], lag) + 1
        max_rank = bisect.bisect_right(lags[load_date], lag)
        tolerance = 0.005 * row_count + 1
        assert row_count == len(lags[load_date]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile / 100 * row_count <= max_rank + tolerance
        )


def test_finds_hot_accounts_when_cardinality_exceeds_sketch_capacity(spark, data_root):
    data_dir = data_root / "sf0.1"
    query = "SELECT account_id, count(*) FROM raw_transactions WHERE account_id IS NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(data_dir).sql(query).fetchall())
    total = sum(counts.values())
    hot_accounts = sketches.approx_hot_accounts(spark, str(data_dir)).collect()
    assert len(counts) > sketches.MAX_TRACKED_KEYS
    assert {key for key, count in counts.items() if count >= total / 100} <= {
        row.account_id for row in hot_accounts
    }
    for account_id, estimate, total_rows in hot_accounts:
        assert total_rows == total and counts[account_id] >= total / 200 >= abs(
            estimate - counts[account_id]
        )


def test_merges_sketches_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_TASK", 3)
    df = spark.range(100_000, numPartitions=10).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS key"
    )
    [(key, estimate, total_rows)] = sketches.find_frequent_keys(df, "key").collect()
    assert (key, total_rows) == (-1, 100_000) and estimate == pytest.approx(
        1000, abs=200
    )
    assert sketches.find_frequent_keys(df.limit(0), "key").isEmpty()


def test_predicts_transaction_type_for_held_out_rows(spark, folder):
    rows = predict_transaction_type(spark, str(folder)).collect()
    [(expected_count,)] = (
        connect_duckdb(folder)
        .sql(
            """SELECT count(*) FROM raw_transactions
           WHERE (transaction_type IN ('credit', 'debit') AND load_timestamp < '2024-11-04') IS NOT TRUE"""
        )
        .fetchall()
    )
    assert len(rows) == expected_count and all(
        0 <= row.credit_probability <= 1 for row in rows
    )
    assert len({row[2:4] for row in rows}) == len(
        {(*row[2:4], row.credit_probability) for row in rows}
    )
    is_correct = [
        row.predicted_type == row.transaction_type
        for row in rows
        if row.transaction_type in ("credit", "debit")
    ]
    assert len(is_correct) < 1000 or sum(is_correct) / len(is_correct) >= 0.85


def test_correction_predictions_meet_auc_threshold(spark, folder):
    rows = predict_corrections(spark, str(folder)).collect()
    query = """SELECT transaction_id, bool_or(loaded - first BETWEEN 1 AND 7) FROM (
                       SELECT transaction_id, load_timestamp::DATE AS loaded,
                              min(loaded) OVER (PARTITION BY transaction_id) AS first FROM raw_transactions
                   ) WHERE transaction_id IS NOT NULL AND first >= '2024-10-28' GROUP BY 1"""
    labels = dict(connect_duckdb(folder).sql(query).fetchall())
    assert sorted(row.transaction_id for row in rows) == sorted(labels)
    assert all(0 <= row.correction_probability <= 1 for row in rows)

    eval_rows = [row for row in rows if row.first_load_date <= day("11-03")]
    if len(eval_rows) >= 1000:
        negative_scores, positive_scores = (
            sorted(row[2] for row in eval_rows if labels[row[0]] == label)
            for label in (False, True)
        )
        u_statistic = (
            sum(
                bisect.bisect_left(negative_scores, score)
                + bisect.bisect_right(negative_scores, score)
                for score in positive_scores
            )
            / 2
        )
        assert u_statistic / len(negative_scores) / len(positive_scores) >= 0.70


def test_flags_volume_and_error_rate_anomalies_but_not_weekend_seasonality(spark):
    load_dates = [day("09-02") + timedelta(days=offset) for offset in range(42)]
    profiles = {
        load_date: [
            int(
                (4000 if load_date.weekday() > 4 else 10_000)
                + 90 * math.sin(load_date.day)
            ),
            0.002,
        ]
        for load_date in load_dates
    }
    profiles[day("09-11")][0] = 4000
    profiles[day("09-15")][0] = 10_000
    profiles[day("09-19")] = [0, None]
    profiles[day("09-24")][1] = 0.2
    schema = "source_name string, load_date date, row_count bigint, " + ", ".join(
        f"{name} double" for name in anomalies.ERROR_RATE_METRICS
    )
    scored_df = anomalies.score_load_days(
        create_df(
            spark,
            schema,
            *[
                ("feed", load_date, *profiles[load_date], 0.01, 0.1)
                for load_date in load_dates
            ],
        )
    )
    assert {
        row.load_date: row.reasons for row in scored_df.collect() if row.hold_back
    } == {
        day("09-11"): "too_few_rows",
        day("09-15"): "too_many_rows",
        day("09-19"): "no_rows",
        day("09-24"): "high_null_key_share",
    }


def test_flags_missing_and_truncated_extracts(spark, data_root):
    scored_rows = anomalies.detect_abnormal_loads(
        spark, str(data_root / "sf0.01")
    ).collect()
    flagged_loads = {
        (row.source_name, row.load_date) for row in scored_rows if row.hold_back
    }
    assert {
        load_date for source, load_date in flagged_loads if source == "account_extracts"
    } == {day("10-31"), day("11-08")}
    assert len(flagged_loads) <= len(scored_rows) / 10


@pytest.mark.parametrize("length", [10, 21, 28])
def test_short_clean_history_has_no_false_positives(spark, length):
    load_dates = [day("09-02") + timedelta(days=offset) for offset in range(length)]
    rows = [
        (
            "feed",
            load_date,
            int(
                (4000 if load_date.weekday() > 4 else 10_000)
                + 90 * math.sin(load_date.day)
            ),
        )
        for load_date in load_dates
    ]
    profiles_df = create_df(
        spark, "source_name string, load_date date, row_count bigint", *rows
    )
    scored_df = anomalies.score_load_days(
        profiles_df.selectExpr(
            "*", *[f"0.01D {name}" for name in anomalies.ERROR_RATE_METRICS]
        )
    )
    assert scored_df.filter("hold_back").isEmpty()


@pytest.mark.parametrize(
    ("last_load", "through"), [("10-31", None), ("10-30", "2024-10-31")]
)
def test_flags_missing_extract_on_the_day_it_is_due(
    spark, data_root, last_load, through
):
    full_sources = Sources(spark, str(data_root / "sf0.001"))
    filtered_dfs = {
        name: full_sources.read(name).filter(load_day() <= day(last_load))
        for name in anomalies.SOURCE_KEYS
    }
    sources = Sources(
        spark, readers={name: lambda df=df: df for name, df in filtered_dfs.items()}
    )
    scored_df = anomalies.score_load_days(
        anomalies.profile_load_days(sources, anomalies.SOURCE_KEYS, through)
    )
    assert (
        scored_df.filter(
            "source_name = 'account_extracts' AND load_date = '2024-10-31'"
        )
        .first()
        .reasons
        == "no_rows"
    )
