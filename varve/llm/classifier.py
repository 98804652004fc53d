"""A quality classifier: kernel ridge regression over document statistics, calibrated to a probability.

The Gaussian kernel is approximated by the random Fourier features of Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines" (2007), so the model is a few small arrays regardless of the training set size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    isnotnull,
    stddev_pop,
    xxhash64,
)

from varve.llm.batches import (
    add_arrow_columns,
    map_partitions,
    matrix_to_list_array,
    iter_slices,
    sanitize_text,
)
from varve.llm.measures import CHARACTER_CLASSES, TextMetrics
from varve.session import materialize

FEATURE_NAMES = (
    *CHARACTER_CLASSES,
    "words",
    "word_length",
    "line_length",
    "short_words",
    "distinct_words",
    "repeated_words",
    "repeated_lines",
)
# Lower bound on the feature scale, so a near-constant training feature does not make unseen texts look like outliers.
MIN_FEATURE_SCALE = 0.1
# Input feature values per slice. Limits each slice's Fourier feature matrix to a few megabytes.
FEATURE_SLICE_SIZE = 2_000 * len(FEATURE_NAMES)
FIT_TASKS = 8
# Number of calibration bins between 0 and 1, and the range that ridge scores are clipped to.
GRID_STEPS = 200
LOWEST_SCORE = -1.0
HIGHEST_SCORE = 2.0
# Weight of the ridge score in the final probability. Breaks ties where the calibration curve is flat.
TIE_BREAK = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random Fourier features for a kernel with the given bandwidth (standard deviation) per statistic."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model centered on the positive class rate, with a monotonic score-to-probability calibration curve."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        ridge_scores = (
            self.base_rate + self.features(extract_features(texts)) @ self.weights
        )
        scaled_scores = np.interp(ridge_scores, [LOWEST_SCORE, HIGHEST_SCORE], [0, 1])
        # Round away batch-dependent floating-point error in the matrix product so identical texts get the same score.
        return (
            (1 - TIE_BREAK) * np.interp(ridge_scores, self.knots, self.levels)
            + TIE_BREAK * scaled_scores
        ).round(9)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labels: int = 200_000,
    n_features: int = 512,
    kernel_width: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents labeled 0 or 1 in ``labels``. Features are derived from the text only.

    At most ``max_labels`` labels are sampled by id hash. They are broadcast to avoid shuffling the text.
    Null ids and other label values are ignored, multiple labels for an id are averaged, and duplicate documents
    count as separate examples. With only one class, all scores are close to that class; with no examples, to 0.5.
    """
    sampled_labels = _sample_labels(
        labels.select(col(id_col).alias("id"), col(label_col).alias("label")),
        max_labels,
    )
    labeled_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    features_df = add_arrow_columns(
        labeled_df,
        [sanitize_text("text")],
        _compute_features_column,
        "statistics array<double>",
    )
    train_df = materialize(features_df.select("statistics", "label", "id"), "examples")

    stddevs = array(
        *[stddev_pop(col("statistics")[i]) for i in range(len(FEATURE_NAMES))]
    )
    base_rate, stddevs = train_df.agg(avg("label"), stddevs).first()
    bandwidths = kernel_width * np.array(
        [max(round(stddev or 0, 6), MIN_FEATURE_SCALE) for stddev in stddevs]
    )
    features = FourierFeatures.draw(bandwidths, n_features, seed)
    if base_rate is None:
        return QualityModel(
            features, 0.5, np.zeros(n_features), np.array([0.5]), np.array([0.5])
        )

    # Fixed partitioning and sort order make the sums, and thus the model, independent of the input partitioning.
    train_df = (
        train_df.repartition(FIT_TASKS, "id")
        .coalesce(FIT_TASKS)
        .sortWithinPartitions("id")
        .drop("id")
    )
    partial_sums = map_partitions(
        train_df, partial(_normal_equations, features, base_rate), "sums binary"
    ).collect()
    equations = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        n_features, n_features + 1
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU solver can deadlock in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    assign_bins = partial(_leave_one_out_bins, features, base_rate, weights, inverse)
    binned_df = add_arrow_columns(
        train_df,
        [col("statistics"), col("label")],
        assign_bins,
        "step int",
        FEATURE_SLICE_SIZE,
    )
    bins = np.array(
        sorted(binned_df.groupBy("step").agg(F.sum("label"), F.count("*")).collect())
    )
    return QualityModel(
        features,
        base_rate,
        weights,
        bins[:, 0] / GRID_STEPS,
        isotonic_regression(bins[:, 1], bins[:, 2]),
    )


def score(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Identical texts get the same score. Null text is scored as empty (all-zero statistics). No shuffle is required.
    """
    scored_df = add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        lambda texts: [model.probabilities(texts)],
        "score double",
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``FEATURE_NAMES`` entry, scaled to roughly [0, 1]."""
    metrics = TextMetrics(texts)
    class_counts = metrics.class_counts()
    word_counts = np.maximum(metrics.n_words, 1)
    line_counts, repeated_line_counts = metrics.lines()
    return np.column_stack(
        [
            np.sqrt(
                class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.log1p(metrics.n_words) / 20,
            np.log1p(metrics.word_chars() / word_counts) / 3,
            np.log1p(metrics.n_words / np.maximum(line_counts, 1)) / 20,
            metrics.count_words(metrics.word_lengths <= 3) / word_counts,
            metrics.distinct_words() / word_counts,
            metrics.repeated_words() / word_counts,
            repeated_line_counts / np.maximum(line_counts, 1),
        ]
    )


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to the means ``sums / counts`` using the pool adjacent violators algorithm."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(n_bins), total / count) for total, count, n_bins in pools]
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample the labels with the smallest id hashes, pre-filtering by hash to keep the sort small."""
    label = col("label").try_cast("double")
    valid_df = (
        labels.filter(isnotnull("id") & label.isin(0, 1))
        .groupBy("id")
        .agg(avg(label).alias("label"))
    )
    id_hash = xxhash64("id") / 2.0**64 + 0.5
    return (
        valid_df.filter(id_hash <= 2 * max_labels / max(valid_df.count(), 1))
        .orderBy(id_hash, "id")
        .limit(max_labels)
    )


def _compute_features_column(texts: pa.Array) -> list[pa.Array]:
    return [matrix_to_list_array(extract_features(texts))]


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _normal_equations(
    features: FourierFeatures, base_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the Gram matrix, with the right-hand side as the last column."""
    sums = np.zeros((len(features.phases), len(features.phases) + 1))
    for batch in batches:
        for statistics, labels in iter_slices(batch.columns, FEATURE_SLICE_SIZE):
            design_matrix = features(_to_feature_matrix(statistics))
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, labels.to_numpy() - base_rate]
            )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _leave_one_out_bins(
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
    statistics: pa.Array,
    labels: pa.Array,
) -> list[np.ndarray]:
    """Return the bin of each example's leave-one-out score, so that calibration reflects unseen texts."""
    design_matrix = features(_to_feature_matrix(statistics))
    leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
    scores = (base_rate + design_matrix @ weights - leverage * labels.to_numpy()) / (
        1 - leverage
    )
    return [
        np.rint(GRID_STEPS * scores.clip(LOWEST_SCORE, HIGHEST_SCORE)).astype(np.int32)
    ]
