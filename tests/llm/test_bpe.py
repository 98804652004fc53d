"""Test BPE and word-by-word encoding against the tokenizers library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from varve.llm import bpe, tokenization
from varve.llm.batches import flatten_bytes, sizes_to_offsets
from varve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from varve.llm.tokenization import resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t.,!'?-#aAsté1\u00a0\u0301\u2003\u3000\u0085€漢",
    "'ll",
    "the",
    ".\n",
    "<|endoftext|>",
    "<|",
    "\r\n",
]


def random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def test_round_trip_matches_library_ids_and_restores_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(4000),
        generate_prose(1, 60_000),
        "ab" * 100_000,
        " " * 5000,
        "a" * 1001,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    rows = collect_by_id(bpe.round_trip(docs, resolve_tokenizer_path(BYTE_TOKENIZER)))
    assert [
        rows[doc_id].token_ids for doc_id in range(len(texts))
    ] == reference_token_ids(BYTE_TOKENIZER, texts)
    assert [rows[doc_id].decoded for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_by_word_encoding_matches_library_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 100_000)
    latin_texts = [
        f"x{chr(code_point)}x {chr(code_point)}" for code_point in range(0x180)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_texts(6000),
        *latin_texts,
        generate_prose(2, 5000),
    ]
    encode = tokenization.library_encoder(
        Path(resolve_tokenizer_path(name)).read_text()
    )
    batches = [
        encode(pa.array(texts[start : start + 200]))
        for start in range(0, len(texts), 200)
    ]
    assert pa.concat_arrays(batches).to_pylist() == reference_token_ids(name, texts)
    assert encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokenization, "hash_runs", lambda _, lengths: np.zeros(len(lengths), np.uint64)
    )
    encoder = tokenization.CachedWordEncoder(lambda word: list(word.encode()))
    for text in ("one two", "two one three"):
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_word_boundaries_do_not_split_pre_tokens():
    texts = random_texts(6000)
    pre_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER)
    ).pre_tokenizer
    lengths = [
        len(token)
        for text in texts
        for token, _ in pre_tokenizer.pre_tokenize_str(text)
    ]
    boundaries = tokenization.find_word_boundaries(*flatten_bytes(pa.array(texts)))
    assert set(boundaries) <= set(sizes_to_offsets(lengths))


def test_priority_queue_merge_matches_naive_merge():
    merges = [(0, 0), (0, 1), (2, 0), (1, 3), (2, 2), (3, 3), (1, 1), (4, 1)]
    ranks = [{} for _ in range(len(merges) + 3)]
    rng = random.Random(1)
    for rank, (left, right) in enumerate(merges):
        ranks[left][right] = rank
    for _ in range(500):
        symbols = expected = rng.choices([0, 1], k=rng.randint(0, 30))
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(expected))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            expected = [*expected[:pos], rank + 2, *expected[pos + 2 :]]
        assert bpe.merge_symbols(symbols, ranks, list(range(2, 10))) == expected


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = random.Random(2)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    sequences = [rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(300)]
    df = create_df(
        spark,
        "doc_id long, token_ids array<int>",
        *enumerate(sequences),
        (-1, None),
        (-2, [None, -5, 64]),
    )
    decoded = collect_by_id(bpe.decode(df, path))
    tokenizer = Tokenizer.from_file(path)
    assert [decoded[doc_id].decoded for doc_id in range(300)] == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )
    assert (decoded[-1].decoded, decoded[-2].decoded) == ("", "a")


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = spark.range(2).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "CAST(X'61FF' AS STRING) AS text"
    )
    assert [
        row.decoded for row in bpe.decode(bpe.encode(docs, path), path).collect()
    ] == ["a\ufffd"] * 2
    assert bpe.encode(docs.limit(0), path).isEmpty()


def test_unsupported_config_falls_back_to_full_text_encoding_and_is_rejected_by_bpe(
    spark, tmp_path
):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(config_json := json.dumps(config))
    expected = Tokenizer.from_str(config_json).encode("one, two").ids
    assert tokenization.library_encoder(config_json)(
        pa.array(["one, two"])
    ).to_pylist() == [expected]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))
