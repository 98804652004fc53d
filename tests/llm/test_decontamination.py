"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
from collections import Counter

import pytest

from tests.llm.plain import reference_window_matches, reference_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df, spark_settings
from varve.llm import decontamination
from varve.llm.decontamination import (
    SeedConfig,
    find_matches,
    find_overlaps,
    flag_contaminated,
    remove_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_overlaps_match_brute_force_reference(spark, filter_words):
    rng = random.Random(0)
    items = [generate_prose(seed, 5 + seed) for seed in range(16)]
    texts = []
    for seed in range(100, 400):
        mutation_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            word if rng.random() >= mutation_rate else "changed"
            for word in rng.choice(items).split()
        ]
        texts.append(
            " ".join(
                [
                    generate_prose(seed, rng.randint(0, 9)),
                    *passage,
                    generate_prose(-seed - 999, rng.randint(0, 9)),
                ]
            )
        )
    docs = documents(spark, texts)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, *enumerate(items))
    with spark_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if filter_words == 1 else "10m"},
    ):
        overlaps = bag(find_overlaps(docs, benchmark, filter_words=filter_words))
    assert (
        overlaps == bag(reference_overlaps(texts, items)) and 100 < len(overlaps) < 250
    )


@pytest.mark.parametrize("crowd", [0, 3, 128])
def test_shared_window_matches_every_item_containing_it(spark, crowd):
    rng = random.Random(1)
    template = generate_prose(1, 16).split()

    def generate_variant(mutation_rate):
        words = [
            word if rng.random() >= mutation_rate else rng.choice("abc")
            for word in template[: rng.randint(7, 18)]
        ]
        prefix, suffix = (
            rng.choices("abc", k=rng.randint(0, max_words)) for max_words in (2, 3)
        )
        return " ".join([*prefix, *words, *suffix])

    items = [generate_variant(0.1) for _ in range(40)]
    texts = [generate_variant(0.15) for _ in range(100)]
    docs = documents(spark, texts)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, *enumerate(items))
    overlaps = bag(find_overlaps(docs, benchmark, crowd=crowd))
    assert (
        overlaps == bag(reference_window_matches(texts, items))
        and 20 < len({row[0] for row in overlaps}) < 90
    )
    flagged = flag_contaminated(
        docs, find_matches(docs, benchmark, crowd=crowd)
    ).filter("contaminated")
    assert bag(flagged, "doc_id", "n_items") == bag(
        Counter(row[0] for row in reference_overlaps(texts, items)).items()
    )


@pytest.mark.parametrize("crowd", [0, 128])
def test_exact_and_near_duplicate_items_count_once_per_id(spark, crowd):
    item = " ".join(f"word{i}" for i in range(30))
    docs = documents(spark, [item, generate_prose(1)])
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        (3, item.replace("word15", "other")),
        (9, item),
        (9, item),
        (None, item),
    )
    assert bag(find_overlaps(docs, benchmark, crowd=crowd)) == bag(
        (0, item_id, 0, 29) for item_id in (3, 9, None)
    )
    matches = find_matches(docs, benchmark, crowd=crowd)
    assert bag(flag_contaminated(docs, matches), "doc_id", "n_items") == bag(
        [(0, 3), (1, 0)]
    )
    assert bag(remove_contaminated(docs, matches), "doc_id") == bag([(1,)])


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    template = generate_prose(1, 20)
    candidate_counts = []
    original_verify = decontamination._verified

    def count_and_verify(hits, seed_config):
        candidate_counts.append(hits.count())
        return original_verify(hits, seed_config)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    docs = documents(spark, [f"{template} reply{doc_id}" for doc_id in range(20)])
    for n_items in (200, 600):
        benchmark = create_df(
            spark,
            BENCHMARK_SCHEMA,
            *[(item_id, f"{template} question{item_id}") for item_id in range(n_items)],
        )
        expected = [
            (doc_id, item_id, 0, 19)
            for doc_id in range(20)
            for item_id in range(n_items)
        ]
        assert bag(find_overlaps(docs, benchmark)) == bag(expected)
    assert candidate_counts[0] == candidate_counts[1]


def test_handles_edge_case_rows(spark):
    item = generate_prose(1, 20)
    ideographs = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    words = item.split()
    long_text = f"{generate_prose(2, 150_000)} {item}"
    halves = " ".join(words[:10]), " ".join(words[10:])
    texts = [
        item.upper().replace(" ", " -\n"),
        long_text,
        f"前文{ideographs}",
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    docs = create_df(
        spark,
        "doc_id long, text string",
        *enumerate(texts),
        (0, texts[0]),
        (None, item),
    )
    docs = with_conflicting_columns(
        docs.coalesce(1), "item_id", "seed", "id", "n_items", "contaminated"
    )
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        (7, item),
        (5, item),
        (5, item),
        (None, ideographs),
        (8, None),
        (9, "twice over"),
    )

    overlaps = find_overlaps(
        docs, with_conflicting_columns(benchmark, "doc_id", "context")
    )
    expected_spans = [(0, 0, 19), (1, 150_000, 150_019), (None, 0, 19)]
    assert bag(overlaps) == bag(
        [
            (2, None, 2, 16),
            *[
                (doc_id, item_id, *span)
                for doc_id, *span in expected_spans
                for item_id in (5, 7)
            ],
        ]
    )
    flagged = flag_contaminated(docs, overlaps).filter("contaminated")
    assert bag(flagged, "doc_id", "n_items") == {(0, 2): 2, (1, 2): 1, (2, 1): 1}
    clean_docs = remove_contaminated(docs, overlaps)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(EDGE_CASE_TEXTS) + 3
    )


def test_empty_input_returns_no_overlaps(spark):
    assert find_overlaps(
        documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, (1, generate_prose(1)))
    ).isEmpty()
    assert find_overlaps(
        documents(spark, [generate_prose(1), None]), create_df(spark, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedConfig(masks=("#######",))
    assert SeedConfig(masks=("####",)).lead == 9
