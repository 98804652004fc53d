"""Tests for token length histogram statistics against values computed directly from a list of lengths."""

import math
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from varve.llm.queries import BYTE_TOKENIZER
from varve.llm.token_lengths import (
    build_length_histogram,
    length_quantiles,
    truncated_totals,
)
from varve.llm.tokenization import count_tokens, resolve_tokenizer_path
from varve.session import materialize

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(0, 50_000),
    *[
        generate_prose(seed % 60, seed % 60)
        for seed in range(99 - len(EDGE_CASE_TEXTS))
    ],
]


@pytest.fixture(scope="module")
def lengths():
    return sorted(map(len, reference_token_ids(BYTE_TOKENIZER, TEXTS)))


@pytest.fixture(scope="module")
def histogram(spark):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "n_tokens", "documents", "quantile"
    )
    return materialize(
        build_length_histogram(
            count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
        ),
        "histogram",
    )


def test_histogram_statistics_match_reference_for_each_length(histogram, lengths):
    quantiles = {limit: sum(n <= limit for n in lengths) / 100 for limit in lengths}
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in lengths}
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(lengths),
            quantiles[limit],
            retained_tokens[limit],
        )
        for limit in retained_tokens
    ]
    assert bag(
        histogram,
        "n_tokens",
        "documents",
        "total_tokens",
        "quantile",
        "truncated_tokens",
    ) == bag(expected)


def test_truncated_totals_are_exact_for_each_context_limit(histogram, lengths):
    limits = [*range(150), 2048, lengths[-1] - 1, lengths[-1], lengths[-1] + 1, 2**40]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    expected = [
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    assert bag(truncated_totals(histogram, [*limits, 2048])) == bag(expected)


def test_quantiles_are_exact(histogram, lengths):
    probabilities = [0, 0.01, 0.07, 0.255, 0.5, 0.99, 0.991, 1]
    expected = [
        (p, lengths[max(math.ceil(Fraction(str(p)) * 100), 1) - 1])
        for p in probabilities
    ]
    assert bag(length_quantiles(histogram, probabilities)) == bag(expected)


def test_null_lengths_empty_input_and_invalid_arguments(spark, histogram):
    counts_df = create_df(spark, "n_tokens int", (None,), (0,))
    assert bag(build_length_histogram(counts_df), "n_tokens", "documents") == bag(
        [(0, 2)]
    )
    empty_df = build_length_histogram(counts_df.limit(0))
    assert (
        empty_df.isEmpty()
        and truncated_totals(empty_df, [8]).isEmpty()
        and length_quantiles(empty_df, [0.5]).isEmpty()
    )
    with pytest.raises(ValueError):
        truncated_totals(histogram, [-1])
    with pytest.raises(ValueError):
        length_quantiles(histogram, [1.5])
