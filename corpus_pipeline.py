"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared directory and read
back by the next stage, so losing an executor requires recomputing at most part of one stage.

All stages process texts without truncation and return an empty result for empty input. They depend only on ``doc_id``
and ``text``. All but the last pass the other columns through, regardless of their names or null values. Duplicate
rows, including the id, are either all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from varve.llm import bpe, classifier, decontamination, secret_scan, simhash
from varve.llm.queries import BYTE_TOKENIZER, ensure_min_partitions, training_labels
from varve.llm.tokenization import resolve_tokenizer_path
from varve.session import materialize
from varve.sources.registry import Sources


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``documents`` and ``labels`` tables.

    The score threshold is inclusive, and null text is scored as an empty string.
    """
    training_docs = ensure_min_partitions(
        Sources(spark, sf_dir).read("documents"), "doc_id"
    )
    model = classifier.fit(training_docs, training_labels(spark, sf_dir))
    scored = classifier.score(
        _pack_as_struct(ensure_min_partitions(docs, "doc_id")),
        model,
        text_col="doc.text",
    )
    return scored.filter("predicted = 1").select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Rows with a null id are kept.
    """
    return simhash.remove_near_duplicates(
        docs, simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Rows with a null id or null or empty text are kept."""
    matches = decontamination.find_matches(
        docs, Sources(spark, sf_dir).read("benchmark")
    )
    return decontamination.remove_contaminated(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars`` if present. Documents without secrets are unchanged."""
    redacted = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    scanned = secret_scan.redact(_pack_as_struct(docs), text_col="doc.text")
    return scanned.select(
        when(col("n_secrets") > 0, redacted).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return encoded.select(
        "doc_id", "token_ids", size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = Sources(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_as_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``doc`` struct to avoid name collisions with columns added by an operator."""
    return docs.select(struct("*").alias("doc"))
