"""Queries that run each operator over a full table. Each takes ``(spark, data_dir)`` and returns a report DataFrame.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``. Tokenizers are loaded
from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from varve.llm import (
    bpe,
    classifier,
    decontamination,
    divergence,
    extraction,
    secret_scan,
    simhash,
    token_lengths,
    token_shards,
    urls,
)
from varve.llm.tokenization import count_tokens, resolve_tokenizer_path
from varve.session import scratch_folder
from varve.sources.registry import Sources

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
FOLDS = 5
SITE_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, divergence from the corpus's language profiles, and quality filter result."""
    docs = _read_documents(spark, data_dir, "lang")
    return divergence.evaluate_quality(docs, divergence.build_profile_table(docs)).drop(
        "text", "lang"
    )


def packed_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b shards, then read back each document's offset, length and checksum."""
    docs = _read_documents(spark, data_dir)
    shard_dir = scratch_folder(spark, "token_shards")
    token_shards.write_shards(
        docs, shard_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=END_OF_DOCUMENT
    )
    stored_docs = token_shards.read_shards(spark, shard_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path and URL filter verdict. Site rules take precedence over vocabulary matches."""
    classified = urls.classify_urls(Sources(spark, data_dir).read("pages"), SITE_RULES)
    match_cols = [
        "strict_hits",
        "soft_terms",
        "soft_weight",
        array_join("terms", ",").alias("terms"),
    ]
    return classified.select("page_id", "host", "path", "rule", "verdict", *match_cols)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and how many benchmark items it matches."""
    sources = Sources(spark, data_dir)
    matches = decontamination.find_matches(
        _read_documents(spark, data_dir), sources.read("benchmark")
    )
    flagged = decontamination.flag_contaminated(
        sources.read("documents").select("doc_id"), matches
    )
    return flagged.select("doc_id", "contaminated", "n_items")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the minimum document id in its connected component.

    Edges connect fingerprints within a Hamming distance of 4.
    """
    components = simhash.near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with the totals, quantile and truncated total at that context limit."""
    return token_lengths.build_length_histogram(
        count_tokens(
            _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark their content with landmarks."""
    pages = ensure_min_partitions(Sources(spark, data_dir).read("pages"), "page_id")
    extracted = extraction.extract_main_text(pages, extraction.learn_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all secrets, encoded or not.

    Spans cover the whole match, so an assignment's span starts at its name. Unread regions appear only in ``spans``.
    """
    plaintext = F.filter(
        "secrets",
        lambda secret: (size(secret.encodings) == 0)
        & (secret.kind != secret_scan.UNREAD),
    )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    return secret_scan.scan(
        _read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *map(count_kind, secret_scan.DETECTORS),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained without the 20% holdout."""
    docs = _read_documents(spark, data_dir)
    scored = classifier.score(
        docs, classifier.fit(docs, training_labels(spark, data_dir)), threshold=0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("labels").filter(~_is_held_out())


def ensure_min_partitions(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by ``id_col`` if there are fewer partitions than cores. Otherwise, skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, id_col)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_min_partitions(
        Sources(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *extra_cols),
        "doc_id",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
