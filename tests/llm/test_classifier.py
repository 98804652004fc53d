"""Test the quality classifier's kernel approximation, calibration and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from varve.llm import classifier

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    generate_junk(seed, 60 + seed) if seed % 5 == 0 else generate_prose(seed, 60 + seed)
    for seed in range(400)
]
TRUE_LABELS = [int(seed % 5 != 0) for seed in range(400)]


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 1), (390, None), (391, 7), (9999, 0)]
    return with_conflicting_columns(
        create_df(
            spark, LABELS_SCHEMA, *enumerate(TRUE_LABELS[:300]), (1, 1), *invalid_labels
        ),
        "text",
        "label",
        "id",
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return classifier.fit(
        with_conflicting_columns(
            documents(spark, TEXTS), "quality", "label", "statistics"
        ),
        labels,
    )


def test_classifies_held_out_documents_accurately(spark, model):
    scored = collect_by_id(classifier.score(documents(spark, TEXTS), model))
    assert (
        np.mean(
            [
                scored[doc_id].predicted == TRUE_LABELS[doc_id]
                for doc_id in range(300, 400)
            ]
        )
        >= 0.98
    )
    assert np.mean(
        [scored[doc_id].score for doc_id in range(300, 400)]
    ) == pytest.approx(0.8, abs=0.03)


def test_weights_satisfy_ridge_normal_equations(spark, model):
    features = model.features(classifier.extract_features(pa.array(TEXTS[:300])))
    residuals = np.array(TRUE_LABELS[:300]) - 0.8 - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)


def test_label_sampling_is_independent_of_partitioning(spark, labels, model):
    model_a, model_b = (
        classifier.fit(
            documents(spark, TEXTS).repartition(n_partitions), labels, max_labels=50
        )
        for n_partitions in (1, 7)
    )
    assert model_a.weights == pytest.approx(
        model_b.weights
    ) and model_a.weights != pytest.approx(model.weights)


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = classifier.FourierFeatures.draw(bandwidths, 40_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 25)
    sums = rng.binomial(counts, np.linspace(0.2, 0.8, 25))
    expected = [
        max(
            min(
                sums[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert classifier.isotonic_regression(sums, counts) == pytest.approx(expected)


def test_edge_case_texts_get_valid_probabilities(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_prose(1, 120_000)]),
        "score",
        "predicted",
    )
    scored = collect_by_id(classifier.score(docs, model))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    assert scored[0].score == pytest.approx(scored[1].score) and scored[
        4
    ].score == pytest.approx(scored[5].score)
    assert scored[len(EDGE_CASE_TEXTS)].predicted == 1
    assert classifier.score(docs.union(docs), model).count() == 2 * len(scored)
    assert classifier.score(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(0, 1), (3, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_too_few_labels_give_a_constant_score(spark, rows, expected):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored = classifier.score(
        docs,
        classifier.fit(docs, create_df(spark, LABELS_SCHEMA, *rows), n_features=16),
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS), abs=0.001
    )
