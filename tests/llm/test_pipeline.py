"""End-to-end tests for the pipeline and queries. All documents and credentials are synthetic."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_junk,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from varve.llm import queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
ITEM = generate_prose(900, 30)
SECRET = "token = 0123456789abcdef01234567"
CLEAN = {doc_id: generate_prose(doc_id, 80 + 20 * doc_id) for doc_id in range(60)}
JUNK = {doc_id: generate_junk(doc_id) for doc_id in range(100, 140)}
DUPLICATES = {200: CLEAN[3], 201: CLEAN[59] + " again"}
CONTAMINATED = {
    300: f"{generate_prose(300)} {ITEM}",
    301: f"{ITEM.replace(ITEM.split()[15], 'other')} {generate_prose(301)}",
}
TEXTS = {
    **CLEAN,
    **JUNK,
    **DUPLICATES,
    **CONTAMINATED,
    400: f"{SECRET} {generate_prose(400)}",
}


def corpus(spark, rows):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        *[
            (doc_id, text, "en", None, text and len(text) or None)
            for doc_id, text in rows
        ],
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(spark, TEXTS.items()),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            *[(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK]],
        ),
        "benchmark": create_df(spark, "item_id long, text string", (0, ITEM)),
        "pages": create_df(
            spark, PAGES_SCHEMA, (1, "x://a.net/es/", "<p>\U0001f600"), (2, None, None)
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_filters_redacts_and_encodes_documents(spark, folder):
    expected = {**CLEAN, 400: f"token = [REDACTED] {generate_prose(400)}"}
    encoded = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert encoded == dict(
        zip(
            expected,
            reference_token_ids(queries.BYTE_TOKENIZER, list(expected.values())),
        )
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (0, CLEAN[0]),
        (0, CLEAN[0]),
        (1, CLEAN[1]),
        (None, generate_prose(7, 60_000)),
    ]
    conflicting_cols = (
        "score",
        "predicted",
        "fingerprint",
        "component_id",
        "redacted",
        "n_secrets",
        "token_ids",
        "doc",
        "_salt",
    )
    docs = with_conflicting_columns(corpus(spark, rows), *conflicting_cols)
    result = stage(spark, docs, folder)
    assert bag(result, "doc_id")[(0,)] == 2
    if stage is not corpus_pipeline.encode_tokens:
        assert result.dtypes == docs.dtypes and bag(result) <= bag(docs)
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_token_reports_contain_documented_checksums(spark, folder):
    [ids] = reference_token_ids(queries.BYTE_TOKENIZER, [CLEAN[1]])
    digests = sha256(",".join(map(str, ids))), sha256(CLEAN[1])
    assert collect_by_id(queries.bpe_round_trip(spark, folder))[1] == (
        1,
        len(ids),
        *digests,
    )

    first_ids, second_ids = (
        [*ids, 2]
        for ids in reference_token_ids(queries.WORD_TOKENIZER, [CLEAN[0], CLEAN[1]])
    )
    checksum = zlib.crc32(
        b"".join(token_id.to_bytes(4, "little") for token_id in second_ids)
    )
    assert collect_by_id(queries.packed_token_shards(spark, folder))[1] == (
        1,
        len(first_ids),
        len(second_ids),
        checksum,
    )
    assert queries.token_length_histogram(spark, folder).first().total_documents == len(
        TEXTS
    )


def test_document_reports_detect_junk_contamination_duplicates_and_secrets(
    spark, folder
):
    assert {
        row.doc_id
        for row in queries.divergence_quality(spark, folder).collect()
        if not row.kept
    } == set(JUNK)
    assert set(
        collect_by_id(
            queries.benchmark_contamination(spark, folder).filter("contaminated")
        )
    ) == set(CONTAMINATED)

    components = queries.simhash_components(spark, folder).collect()
    assert {
        row.doc_id: row.component_id
        for row in components
        if row.doc_id != row.component_id
    } == {200: 3, 201: 59}
    assert all(
        row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in components
    )

    secrets = collect_by_id(queries.secret_spans(spark, folder))
    spans = "assign:0:32,hex:8:32"
    assert secrets[400] == (400, 1, 0, 1, sha256(spans), spans) and secrets[0] == (
        0,
        0,
        0,
        0,
        sha256(""),
        "",
    )


def test_held_out_labels_are_excluded_from_training_and_predicted_correctly(
    spark, folder
):
    scores = queries.quality_scores(spark, folder).collect()
    held_out = {row.doc_id for row in scores if row.held_out}
    assert held_out == {
        doc_id for doc_id in TEXTS if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out.isdisjoint(collect_by_id(queries.training_labels(spark, folder)))
    assert {row.doc_id for row in scores if not row.predicted} == set(JUNK)


def test_page_reports_cover_every_page(spark, folder):
    assert bag(queries.page_main_texts(spark, folder)) == bag(
        [(1, "x://a.net/es/", "\U0001f600", 1), (2, None, "", 0)]
    )
    verdicts = bag(
        queries.url_verdicts(spark, folder),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert verdicts == bag(
        [(1, "a.net", "/es/", "net/es/", "block"), (2, "", "", None, "allow")]
    )
