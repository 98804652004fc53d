"""Tests for Simple-8b encoding and token shard round trips."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from varve.llm import simple8b, token_shards
from varve.llm.queries import WORD_TOKENIZER
from varve.llm.tokenization import resolve_tokenizer_path

BOUNDARY_VALUES = [
    0,
    1,
    -1,
    -100,
    -(2**63),
    2**63 - 1,
    *[2**bits + offset for bits in range(1, 62) for offset in (-2, -1, 0)],
]


def write(docs, output_dir, **options):
    token_shards.write_shards(
        docs,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        **{"end_id": 2, **options},
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(BOUNDARY_VALUES),
            st.sampled_from([1, 1, 1, 2, 7, 61, 240, 1024]),
        ),
        max_size=12,
    )
)
def test_pack_unpack_round_trip(runs):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.int64
    )
    assert simple8b.unpack(simple8b.pack(values)).tolist() == values.tolist()


def test_packed_words_match_documented_layout():
    blocks = simple8b.pack(
        np.array([*[0] * 240, 1, 2, 3, 20_000, 40_000, 5, 6, -100, 7])
    )
    assert blocks.words.tolist() == [
        0,
        12 << 60 | 20_000 << 45 | 3 << 30 | 2 << 15 | 1,
        13 << 60 | 6 << 40 | 5 << 20 | 40_000,
        2**64 - 1,
        15 << 60 | 7,
        2**64 - 100,
    ]
    assert (blocks.offsets.tolist(), blocks.escapes.tolist()) == ([0, 6], [1])


def test_shards_contain_all_documents_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 400_000),
        *[generate_prose(seed, seed * 7) for seed in range(60)],
    ]
    rows = [((index * 37) % 101 - 50, text) for index, text in enumerate(texts)] + [
        (99, "b"),
        (99, "a"),
        (99, "a"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows, (None, "no place")),
        "id",
        "start",
    )
    write(docs.repartition(5), tmp_path / "with space", shards=4)
    stored_rows = (
        token_shards.read_shards(spark, str(tmp_path / "with space"))
        .orderBy("start")
        .collect()
    )

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected = [
        [*ids, 2]
        for ids in reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
    ]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in stored_rows
    ] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )

    files = sorted((tmp_path / "with space").glob("*.s8b"))
    assert len(files) == 4 and sum(file.stat().st_size for file in files) < 2.7 * sum(
        map(len, expected)
    )
    with pa.OSFile(str(files[0])) as file:
        assert (
            token_shards.ShardReader(file).ids(1000, 2100).tolist()
            == sum(expected[:20], [])[1000:2100]
        )


def test_ignores_orphan_file_and_rejects_truncated_shard(spark, tmp_path):
    write(documents(spark, ["one", "two"]), tmp_path, shards=1)
    [shard] = tmp_path.glob("*.s8b")
    (tmp_path / "000000_lost.s8b").write_bytes(shard.read_bytes())
    assert token_shards.read_shards(spark, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="already exists"):
        write(documents(spark, ["three"]), tmp_path)
    shard.write_bytes(shard.read_bytes()[:-8])
    with pytest.raises(Exception, match="not a whole token shard"):
        token_shards.read_shards(spark, str(tmp_path)).collect()


def test_escaped_end_id_requires_compatible_dtype(spark, tmp_path):
    write(documents(spark, [None]), tmp_path, end_id=-100)
    assert np.frombuffer(
        token_shards.read_shards(spark, str(tmp_path), "<i8").first().token_ids, "<i8"
    ) == [-100]
    with pytest.raises(Exception, match="cannot hold"):
        token_shards.read_shards(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_shards(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert token_shards.read_shards(spark, str(tmp_path)).isEmpty()
