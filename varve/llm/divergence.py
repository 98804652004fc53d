"""Quality filtering: reject documents whose character or common-word distributions match no language profile."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
    to_json,
)

from varve.llm.batches import add_arrow_columns, flat_map, sanitize_text
from varve.llm.measures import TextMetrics
from varve.operators.joins import lookup_join
from varve.operators.rows import unique_column_name
from varve.session import materialize

EDGE_PUNCTUATION = ".,;:!?\"'()¿¡«»“”„"
SHARE_STEPS = 1_000
VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. ``word_shares`` has one bin per common word, then one for all others."""

    lang: str
    documents: int
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules reject documents with fewer than ``min_words`` words, or with over ``max_repeat_percent`` of them in
    repeated windows. A histogram is checked only if it has at least ``guard_chars`` characters or ``guard_words``
    words. Short texts deviate from their profile through sampling noise alone, so each distance threshold is relaxed
    by ``noise`` times the expected divergence of a sample of that length drawn from the profile.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    guard_chars: int = 100
    guard_words: int = 30
    max_char_distance: float = 0.35
    max_word_distance: float = 0.26
    noise: float = 2.0


def fit_language_profiles(
    docs: DataFrame, **settings: str | int
) -> list[LanguageProfile]:
    """Collect ``build_profile_table`` to the driver, sorted by label. Prefer the table for high-cardinality labels."""
    return _collect_profiles(build_profile_table(docs, **settings))


def build_profile_table(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: int = 20,
    longest_word: int = 6,
) -> DataFrame:
    """Build one profile per language label in a single pass over the documents.

    Character class shares are medians across documents, at a resolution of 0.001, so they are robust to a minority of
    junk documents. Common words are the most frequent words of up to ``longest_word`` characters, with ties broken
    lexicographically. Null labels are treated as "", and texts with no words are skipped.
    """
    texts = docs.select(
        sanitize_text(text_col).alias("text"), sanitize_text(lang_col).alias("lang")
    )
    schema = "lang string, word string, class int, share int, n long"
    partial_counts = flat_map(
        texts, partial(_tally, longest_word), schema, slice_size=1 << 21
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word", "class", "share").agg(
            F.sum("n").alias("n")
        ),
        "tally",
    )

    medians = (
        counts.filter(isnotnull("class"))
        .groupBy("lang", "class")
        .agg(
            percentile("share", 0.5, col("n")).alias("share"),
            F.sum("n").alias("documents"),
        )
        .groupBy("lang", "documents")
        .agg(
            sort_array(collect_list(struct("class", "share")))["share"].alias(
                "class_shares"
            )
        )
    )
    word_counts = counts.filter(isnull("class"))
    totals = word_counts.groupBy("lang").agg(F.sum("n").alias("total"))
    top_words = (
        word_counts.filter(isnotnull("word"))
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word")),
        )
        .filter(col("rank") <= common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("common"))
    )
    return materialize(
        medians.join(totals, "lang").join(top_words, "lang", "left"), "references"
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    established: int = 50,
) -> DataFrame:
    """Evaluate each document against the quality rules and add the ``VERDICT_SCHEMA`` columns.

    A document is kept if it passes the base rules and both Jensen-Shannon distances to a single profile are within
    their thresholds. Its own label's profile and any built from at least ``established`` documents are eligible, so
    null or incorrect labels are tolerated. The closest profile is reported, with ties going to the first. If none is
    eligible, the distances are null and only the base rules apply. Null and empty texts fail the base rules.

    Given the output of ``build_profile_table``, only established profiles are collected to the driver. The rest are
    joined to the documents by label, which shuffles the documents only if those profiles are too many to broadcast.
    """
    label_col = unique_column_name("_label", docs)
    profile_col = unique_column_name("_reference", docs)
    docs = docs.withColumn(label_col, sanitize_text(lang_col))
    label_profile = lit(None).cast("string")
    if isinstance(references, DataFrame):
        rare_profiles = references.filter(col("documents") < established)
        references = _collect_profiles(
            references.filter(col("documents") >= established)
        )
        if not rare_profiles.isEmpty():
            profile_lookup = rare_profiles.select(
                col("lang").alias(label_col), to_json(struct("*")).alias(profile_col)
            )
            docs = lookup_join(docs, profile_lookup, [label_col])
            label_profile = col(profile_col)
    inputs = [sanitize_text(text_col), col(label_col), label_profile]
    evaluated = add_arrow_columns(
        docs,
        inputs,
        partial(_compute_verdicts, list(references), rules, established),
        VERDICT_SCHEMA,
    )
    return evaluated.drop(label_col, profile_col)


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) from each row of ``counts`` to ``shares``, or 1 for an empty row."""
    totals = counts.sum(axis=1)
    observed = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        _entropy((observed + shares) / 2) - (_entropy(observed) + _entropy(shares)) / 2
    )
    return np.where(totals > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, EDGE_PUNCTUATION))


def _tally(longest_word: int, texts: pa.Array, langs: pa.Array) -> list[pa.Array]:
    """Count short words (all others are grouped under null) and texts per character class share, by language."""
    metrics = TextMetrics(texts)
    vocab, word_ids = metrics.coded_words
    normalized_vocab = _normalize_words(vocab)
    lengths = pc.utf8_length(normalized_vocab).to_numpy()
    short_words = pc.if_else(
        (lengths > 0) & (lengths <= longest_word), normalized_vocab, None
    ).dictionary_encode()
    langs = langs.dictionary_encode()
    words = pa.table(
        {"lang": langs.take(metrics.owners), "word": short_words.take(word_ids)}
    )

    nonempty_rows = np.flatnonzero(metrics.n_words)
    counts = metrics.class_counts()[nonempty_rows]
    shares = np.rint(SHARE_STEPS * counts / counts.sum(axis=1, keepdims=True)).astype(
        np.int32
    )
    row_indices, classes = np.indices(shares.shape, np.int32).reshape(2, -1)
    chars = pa.table(
        {
            "lang": langs.take(nonempty_rows[row_indices]),
            "class": classes,
            "share": shares.ravel(),
        }
    )

    count_tables = [
        table.group_by(table.column_names, False).aggregate([([], "count_all")])
        for table in (words, chars)
    ]
    combined = pa.concat_tables(count_tables, promote_options="default")
    return [
        combined[name].combine_chunks()
        for name in ("lang", "word", "class", "share", "count_all")
    ]


def _collect_profiles(table: DataFrame) -> list[LanguageProfile]:
    return sorted(
        (_reference(row.asDict()) for row in table.collect()),
        key=lambda profile: profile.lang,
    )


def _reference(record: dict) -> LanguageProfile:
    top_words = record.get("common") or []
    words = [entry["word"] for entry in top_words]
    counts = [entry["n"] for entry in top_words]
    class_shares = np.array(record["class_shares"]) / max(
        sum(record["class_shares"]), 1
    )
    word_shares = np.array([*counts, record["total"] - sum(counts)]) / record["total"]
    return LanguageProfile(
        record["lang"], record["documents"], class_shares, words, word_shares
    )


def _word_counts(
    metrics: TextMetrics, normalized_vocab: pa.Array, profile: LanguageProfile
) -> np.ndarray:
    num_bins = len(profile.word_shares)
    ranks = (
        pc.index_in(normalized_vocab, pa.array(profile.words, normalized_vocab.type))
        .fill_null(num_bins - 1)
        .to_numpy()
    )
    flat_indices = metrics.owners * num_bins + ranks[metrics.coded_words[1]]
    return np.bincount(flat_indices, minlength=len(metrics.texts) * num_bins).reshape(
        -1, num_bins
    )


def _distance_threshold(
    counts: np.ndarray, max_distance: float, noise: float
) -> np.ndarray:
    """Return each row's distance threshold. A sample of size n has expected divergence ~(bins - 1) / (8 n ln 2)."""
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(max_distance**2 + noise * expected_divergence)


def _compute_verdicts(
    references: list[LanguageProfile],
    rules: QualityRules,
    established: int,
    texts: pa.Array,
    langs: pa.Array,
    own: pa.Array,
) -> list:
    if rare_profiles := [
        _reference(json.loads(profile_json))
        for profile_json in own.drop_null().unique().to_pylist()
    ]:
        references = sorted(
            [*references, *rare_profiles], key=lambda profile: profile.lang
        )
    metrics = TextMetrics(texts)
    n_words = metrics.n_words
    n_repeated = metrics.repeated_words()
    class_counts = metrics.class_counts()
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    has_min_samples = np.array(
        [class_counts.sum(axis=1) >= rules.guard_chars, n_words >= rules.guard_words]
    )

    normalized_vocab = _normalize_words(metrics.coded_words[0])
    labels = langs.to_numpy(zero_copy_only=False)
    best_ratio = np.full(len(texts), np.inf)
    best_lang = np.full(len(texts), None)
    best_distances = np.zeros((2, len(texts)))
    matches_profile = np.zeros(len(texts), bool)
    for profile in references:
        word_counts = _word_counts(metrics, normalized_vocab, profile)
        distances = np.array(
            [
                jensen_shannon(class_counts, profile.class_shares),
                jensen_shannon(word_counts, profile.word_shares),
            ]
        )
        ratios = distances / [
            _distance_threshold(class_counts, rules.max_char_distance, rules.noise),
            _distance_threshold(word_counts, rules.max_word_distance, rules.noise),
        ]
        is_eligible = (labels == profile.lang) | (profile.documents >= established)
        matches_profile |= is_eligible & ((ratios <= 1) | ~has_min_samples).all(axis=0)
        is_closer = is_eligible & (ratios.max(axis=0) < best_ratio)
        best_ratio[is_closer], best_lang[is_closer] = (
            ratios.max(axis=0)[is_closer],
            profile.lang,
        )
        best_distances[:, is_closer] = distances[:, is_closer]

    no_profile = np.isinf(best_ratio)
    counts = [
        n_words,
        metrics.word_chars(),
        metrics.symbols(),
        metrics.lines()[1],
        n_repeated,
    ]
    passed = ~base_failed & (matches_profile | no_profile)
    return [
        *counts,
        base_failed,
        passed,
        best_lang,
        *[pa.array(values, mask=no_profile) for values in best_distances],
    ]
