"""Tests for SimHash fingerprints, Golay keys and connected components against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, xxhash64

from tests.llm.plain import reference_components, plain_fingerprint, to_int64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df, spark_settings
from varve.llm import golay, simhash

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def flip_random_bits(rng, fingerprint, num_flips, among=64):
    return to_int64(
        fingerprint
        ^ sum(1 << bit * 64 // among for bit in rng.sample(range(among), num_flips))
    )


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b c d e",
        "a a a a a a b",
        "Ä",
        "ä",
        generate_prose(1, 50_000),
    ]
    rows = collect_by_id(
        simhash.add_fingerprints(
            with_conflicting_columns(documents(spark, texts), "fingerprint").coalesce(1)
        )
    )
    expected = [plain_fingerprint(text or "") for text in texts]
    assert [rows[doc_id].fingerprint for doc_id in range(len(texts))] == expected


def test_decoding_finds_exactly_the_codewords_within_four_bits():
    shifted = np.arange(4096) << golay.CHECK_BITS
    codewords = shifted | golay.syndromes(shifted)
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    assert np.bitwise_count(codewords[1:]).min() == 7
    for word, indices in zip(words, golay.nearby_indices(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert indices[0] == distances.argmin() and set(indices) - {-1} == set(
            np.flatnonzero(distances <= 4)
        )


def test_fingerprints_within_hamming_distance_four_share_a_key():
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(5)
        for bits in combinations(range(64), count)
    ]
    rng = np.random.default_rng(1)
    for batch in np.array_split(np.array(error_masks, np.uint64).view(np.int64), 100):
        originals = rng.integers(-(2**63), 2**63, len(batch))
        keys_and_offsets = [
            golay.fuzzy_keys(fingerprints)
            for fingerprints in (originals, originals ^ batch)
        ]
        pair_ids = np.concatenate(
            [
                np.repeat(np.arange(len(batch)), np.diff(offsets))
                for _, offsets in keys_and_offsets
            ]
        )
        tagged_keys = np.sort(
            np.concatenate([keys for keys, _ in keys_and_offsets]) << 13 | pair_ids
        )
        assert len(
            set((tagged_keys[1:][tagged_keys[1:] == tagged_keys[:-1]] & 8191).tolist())
        ) == len(batch)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 16_384), (4, 6), (2, 16_384)]
)
def test_components_match_all_pairs_reference(spark, max_distance, bucket_size):
    rng, fingerprints = random.Random(2), [0, 15, -1, 2**63 - 1]
    for _ in range(30):
        fingerprints.append(to_int64(rng.getrandbits(64)))
        for _ in range(rng.randint(0, 14)):
            fingerprints.append(
                flip_random_bits(rng, fingerprints[-1], rng.randint(0, 5))
            )
    fingerprints += [
        flip_random_bits(rng, 0x123456789ABCDEF, 5, among=32) for _ in range(1200)
    ]
    rng.shuffle(fingerprints)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        df = create_df(spark, FINGERPRINTS_SCHEMA, *enumerate(fingerprints))
        rows = collect_by_id(
            simhash.fingerprint_components(
                df, max_distance=max_distance, bucket_size=bucket_size
            )
        )
    assert [
        rows[doc_id].component_id for doc_id in range(len(fingerprints))
    ] == reference_components(fingerprints, max_distance)


def test_skewed_key_is_split_into_bounded_buckets(spark):
    fingerprints_df = spark.range(6000).select(
        shiftleft(xxhash64("id"), 22).alias("fingerprint")
    )
    bucket_sizes_df = (
        simhash._assign_buckets(fingerprints_df, bucket_size=640)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1000


def test_deduplication_keeps_one_doc_id_per_component(spark):
    original = generate_prose(1, 3000)
    rows = [
        (5, original),
        (3, original.upper()),
        (9, f"{original} more"),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
    ]
    rows += [(7, None), (6, " "), (None, original), (None, generate_prose(3))]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows),
        "fingerprint",
        "component_id",
        "root",
    )
    components_df = simhash.near_duplicates(docs)
    expected = [
        (5, 3),
        (3, 3),
        (9, 3),
        (4, 4),
        (4, 4),
        (7, 6),
        (6, 6),
        (None, 3),
        (None, None),
    ]
    assert bag(components_df, "doc_id", "component_id") == bag(expected)
    deduplicated_df = simhash.remove_near_duplicates(docs, components_df)
    assert deduplicated_df.columns == docs.columns and bag(
        deduplicated_df, "doc_id"
    ) == {(3,): 1, (4,): 2, (6,): 1, (None,): 2}


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="guarantee"):
        simhash.fingerprint_components(
            create_df(spark, FINGERPRINTS_SCHEMA), max_distance=5
        )
