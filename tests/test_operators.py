"""Tests for the generic operators against hand-computed results and pure Python reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_timestamp, bag, day, create_df
from varve.operators import sequences
from varve.operators import rows as row_operators
from varve.operators.calendar import as_of_join, fill_missing_days, forward_as_of_join
from varve.operators.components import connected_components
from varve.operators.incremental import (
    delete_insert,
    latest_batch,
    merge_update,
    resolve_updates,
)
from varve.operators.joins import lookup_join, semi_join, anti_join
from varve.operators.rows import greatest, least, filter_by_day, repeat_rows
from varve.operators.rules import (
    ForeignKeyRule,
    ConditionRule,
    UniqueRule,
    count_violations,
    add_violated_rules,
)
from varve.operators.screening import keep_greatest, reject_conflicts, reject_nulls
from varve.operators.sequences import NEXT, POSITION, PREVIOUS, add_adjacent_rows


def test_filter_by_day_includes_start_and_excludes_next_midnight(spark):
    expected = [
        (make_timestamp("11-04 00:00"),),
        (make_timestamp("11-04 23:59:59.999999"),),
    ]
    df = create_df(
        spark,
        "loaded timestamp_ntz",
        *expected,
        (make_timestamp("11-05 00:00"),),
        (make_timestamp("11-03 23:59:59.999999"),),
        (None,),
    )
    assert bag(filter_by_day(df, "loaded", day("11-04"))) == bag(expected)


def test_delete_insert_keeps_duplicate_and_null_keys(spark):
    target_df = create_df(
        spark, "id int, amount int", (1, 100), (2, 200), (2, 201), (None, 5)
    )
    batch_df = create_df(
        spark, "amount int, id int", (250, 2), (250, 2), (300, 3), (5, None)
    )
    expected = [(1, 100), (2, 250), (2, 250), (3, 300), (None, 5), (None, 5)]
    assert bag(delete_insert(target_df, batch_df, ["id"])) == bag(expected)
    assert bag(delete_insert(target_df, batch_df.limit(0), ["id"])) == bag(target_df)


def test_latest_batch_matches_sequential_loads(spark):
    rng = random.Random(1)
    source_rows = [
        tuple(rng.choice([None, 1, 2, 3, 4]) for _ in range(3)) for _ in range(200)
    ]
    expected = []
    for batch_id in (1, 2, 3, 4):
        batch = [row for row in source_rows if row[2] == batch_id]
        keys = {row[:2] for row in batch if None not in row[:2]}
        expected = [row for row in expected if row[:2] not in keys] + batch
    assert bag(
        latest_batch(
            create_df(spark, "a int, b int, batch int", *source_rows),
            ["a", "b"],
            col("batch"),
        )
    ) == bag(expected)


def test_merge_update_assigns_nulls_and_skips_ambiguous_keys(spark):
    target_df = create_df(
        spark,
        "id int, amount int, note string",
        (1, 10, "a"),
        (2, 20, "b"),
        (3, 30, "c"),
        (None, 40, "d"),
    )
    updates_df = create_df(
        spark,
        "id int, amount int",
        (1, None),
        (1, None),
        (2, 21),
        (2, None),
        (9, 90),
        (None, 41),
    )
    assert bag(
        merge_update(target_df, resolve_updates(updates_df, ["id"], ["amount"]), ["id"])
    ) == bag(
        [
            (1, None, "a", "updated"),
            (2, 20, "b", "ambiguous"),
            (3, 30, "c", "unmatched"),
            (None, 40, "d", "unmatched"),
        ]
    )


def test_joins_match_int_and_bigint_keys_but_not_nulls(spark):
    df = create_df(spark, "note string, id int", ("a", 1), ("b", 2), ("c", None))
    keys_df = create_df(spark, "id bigint", (1,), (1,), (2**40,), (None,))
    assert bag(semi_join(df, keys_df)) == bag([("a", 1)])
    assert bag(anti_join(df, keys_df)) == bag([("b", 2), ("c", None)])
    joined_df = lookup_join(
        df, keys_df.distinct().withColumn("found", lit(True)), ["id"]
    )
    assert bag(joined_df) == bag([("a", 1, True), ("b", 2, None), ("c", None, None)])


def test_as_of_joins_match_brute_force_search(spark):
    rng = random.Random(2)
    dates = [None, *[day(f"10-{day_of_month:02}") for day_of_month in range(1, 13)]]
    lookups = [(key, as_of) for key in (None, 1, 2, 3) for as_of in dates]
    events = {(rng.choice([None, 1, 2]), rng.choice(dates)) for _ in range(12)}

    def get_event_dates(key, as_of):
        return [
            since
            for event_key, since in events
            if key and as_of and since and event_key == key
        ]

    join_inputs = create_df(spark, "id int, on date", *lookups), create_df(
        spark, "id int, since date", *events
    )
    expected_backward = [
        (
            key,
            as_of,
            max(
                filter(lambda since: since <= as_of, get_event_dates(key, as_of)),
                default=None,
            ),
        )
        for key, as_of in lookups
    ]
    expected_forward = [
        (
            key,
            as_of,
            min(
                filter(lambda since: since > as_of, get_event_dates(key, as_of)),
                default=None,
            ),
        )
        for key, as_of in lookups
    ]
    assert bag(as_of_join(*join_inputs, ["id"], "on", "since")) == bag(
        expected_backward
    )
    assert bag(forward_as_of_join(*join_inputs, ["id"], "on", "since")) == bag(
        expected_forward
    )


def test_ranking_puts_nulls_lowest_and_compares_strings_bytewise(spark):
    df = create_df(
        spark,
        "id int, name string, n int",
        (1, "Ａ", 2),
        (1, "\U0001f600", 2),
        (1, "z", None),
        (1, None, 2),
    )
    assert bag(greatest(df, ["id"], ["n"])) == bag([(1, "\U0001f600", 2)])
    assert bag(least(df, ["id"], ["n"])) == bag([(1, "z", None)])


def test_union_of_accepted_and_rejected_rows_equals_input(spark):
    rng = random.Random(3)
    input_rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, 1, 2]))
        for _ in range(100)
    ] + [(4, 1)]
    df = create_df(spark, "id int, n int", *input_rows).repartition(5)
    result = reject_nulls(df, ["id"]).then(keep_greatest, ["id"])
    assert bag(result.accepted) == bag([(1, 2), (2, 2), (3, 2), (4, 1)])
    assert bag(result.accepted) + bag(result.rejected, "id", "n") == bag(input_rows)
    assert set(bag(result.rejected, "reject_reason")) == {("null_id",), ("surplus",)}


def test_values_swapped_between_columns_are_a_conflict(spark):
    df = create_df(
        spark,
        "id int, a string, b string",
        (1, "x", None),
        (1, None, "x"),
        (2, None, None),
        (2, None, None),
    )
    result = reject_conflicts(df, ["id"])
    assert bag(result.accepted) == bag([(2, None, None)])
    assert bag(result.rejected) == bag(
        [(1, "x", None, "conflict"), (1, None, "x", "conflict")]
    )


@pytest.mark.parametrize("hot_keys", [[], [1]], ids=["plain", "minute_by_minute"])
def test_adjacent_rows_match_per_key_sort(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(sequences, "can_broadcast", lambda df: False)
    monkeypatch.setattr(sequences, "hot_key_hashes", lambda df, key: hot_keys)
    rng = random.Random(4)
    start = make_timestamp("11-03 23:55")
    events = {
        (rng.choice([1, 1, 1, 2]), start + timedelta(seconds=rng.randrange(900)))
        for _ in range(120)
    }
    events |= {(3, start), (1, start - timedelta(days=30_000))}
    expected = []
    for key in (1, 2, 3):
        times = [
            None,
            *sorted(time for event_key, time in events if event_key == key),
            None,
        ]
        expected += [
            (key, times[n], times[n - 1], times[n + 1], n)
            for n in range(1, len(times) - 1)
        ]
    result_df = add_adjacent_rows(
        create_df(spark, "id int, time timestamp_ntz", *events), ["id"], "time"
    )
    assert bag(
        result_df, "id", "time", f"{PREVIOUS}.time", f"{NEXT}.time", POSITION
    ) == bag(expected)


def test_repeat_rows_gives_exact_counts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "COPIES_PER_TASK", 4)
    df = create_df(spark, "id int, n bigint", (1, 0), (2, 1), (3, 4), (4, 9))
    assert bag(repeat_rows(df, "n")) == {(2,): 1, (3,): 4, (4,): 9}


def test_missing_days_are_filled_per_key(spark):
    input_rows = [
        (day("10-30"), "a", 1),
        (day("11-02"), "a", 2),
        (day("11-09"), "b", 3),
    ]
    filled_df = fill_missing_days(
        create_df(spark, "on date, id string, n int", *input_rows), "on", ["id"]
    )
    assert bag(filled_df) == bag(
        [*input_rows, (day("10-31"), "a", None), (day("11-01"), "a", None)]
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        (entity, f"link {index + offset}")
        for index, entity in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(entity, "shared") for entity in range(1000, 1200)] + [
        (7, None),
        (8, None),
        (None, "shared"),
    ]
    expected = [(entity, 100, 300) for entity in chain] + [
        (entity, 1000, 200) for entity in range(1000, 1200)
    ]
    expected += [(7, 7, 1), (8, 8, 1)]
    assert bag(
        connected_components(
            create_df(spark, "id int, contact string", *edges), "id", "contact"
        )
    ) == bag(expected)


def test_violation_counts_match_row_level_reasons(spark):
    df = create_df(
        spark, "id int, parent int", (1, 1), (1, 9), (2, None), (None, 1), (None, 1)
    )
    rules = {
        "null_id": ConditionRule(col("id").isNull()),
        "repeated": UniqueRule([col("id")]),
        "orphan": ForeignKeyRule(
            "parent", create_df(spark, "parent int", (1,), (1,), (None,))
        ),
        "negative": ConditionRule(col("id") < 0),
    }
    assert bag(add_violated_rules(df, rules), "reasons") == bag(
        [("repeated",), ("repeated,orphan",), (None,), ("null_id",), ("null_id",)]
    )
    expected_counts = [
        ("null_id", 2, 5),
        ("repeated", 2, 5),
        ("orphan", 1, 5),
        ("negative", 0, 5),
    ]
    assert bag(count_violations(df, rules)) == bag(expected_counts)
    assert bag(count_violations(df.limit(0), rules)) == bag(
        [(name, 0, 0) for name in rules]
    )
