"""Test the queries on full sample tables against the reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.plain import (
    reference_components,
    plain_counts,
    plain_fingerprint,
    reference_spans,
)
from tests.llm.support import collect_by_id, reference_token_ids
from tests.support import bag
from varve.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    """Return the document texts ordered by ``doc_id``. Ids are sequential from 0, so they match the list indices."""
    return [
        text or ""
        for text in pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    ]


def collect_sorted(df, *columns):
    return [tuple(row) for row in df.orderBy("doc_id").select(*columns).collect()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_counts_and_filter_accuracy(spark, folder, texts):
    quality_report = queries.divergence_quality(spark, folder)
    assert collect_sorted(quality_report, *quality_report.columns[1:7]) == list(
        map(plain_counts, texts)
    )
    labelled = quality_report.filter("NOT base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    assert labelled.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.98


def test_classifier_accuracy_on_held_out_labels(spark, folder):
    labelled = queries.quality_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    assert (
        labelled.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.97
    )


def test_token_ids_match_reference(spark, folder, texts):
    encoded = reference_token_ids(queries.BYTE_TOKENIZER, texts)
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(encoded, texts)
    ]
    assert (
        collect_sorted(
            queries.bpe_round_trip(spark, folder),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )

    packed_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)
    ]
    offsets = accumulate(map(len, packed_ids), initial=0)
    expected = [
        (offset, len(ids), zlib.crc32(ids)) for offset, ids in zip(offsets, packed_ids)
    ]
    assert (
        collect_sorted(
            queries.packed_token_shards(spark, folder), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_near_duplicates_match_reference(spark, folder, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            [f"{bits % 2**64:016x}" for bits in fingerprints],
            reference_components(fingerprints, 4),
        )
    )
    assert (
        collect_sorted(
            queries.simhash_components(spark, folder), "fingerprint", "component_id"
        )
        == expected
    )


def test_benchmark_contamination_matches_reference(spark, folder, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(item)
        for item in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
        if item
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in enumerate(map(normalize, texts))
        if any(item in text for item in items)
    }
    assert (
        contaminated_ids
        and set(
            collect_by_id(
                queries.benchmark_contamination(spark, folder).filter("contaminated")
            )
        )
        == contaminated_ids
    )


def test_secret_spans_match_reference(spark, folder, texts):
    expected_spans = [
        ",".join(
            ":".join(map(str, span))
            for span in reference_spans(text, whole_matches=True)
        )
        for text in texts
    ]
    assert collect_sorted(
        queries.secret_spans(spark, folder), "base_sha256", "spans"
    ) == [(sha256(x), x) for x in expected_spans]


def test_extracted_articles_match_reference(spark, folder):
    def extract_article(page):
        article_html = "".join(
            re.findall("<article>.*</article>", page or "", re.DOTALL)
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    expected = [(page["page_id"], extract_article(page["html"])) for page in pages]
    assert bag(queries.page_main_texts(spark, folder), "page_id", "text") == bag(
        expected
    )
