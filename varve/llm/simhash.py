"""Near-duplicate detection: join SimHash fingerprints on Golay keys, verify pairs and find connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from varve.llm import golay
from varve.llm.batches import (
    add_arrow_columns,
    to_list_array,
    flatten_bytes,
    map_partitions,
    sizes_to_offsets,
    sanitize_text,
)
from varve.llm.measures import TextMetrics
from varve.operators.components import link_to_component_min
from varve.operators.joins import lookup_join, anti_join
from varve.session import materialize

HASH_SEED = 42
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
FINGERPRINTS_PER_SLICE = 2_000
FINGERPRINTS_PER_TASK = 500_000
# Approximate number of fingerprints sampled from a full bucket when detecting skewed keys.
SAMPLES_PER_BUCKET = 64


def add_fingerprints(
    docs: DataFrame, *, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted. A
    shorter text forms a single shingle. Tied bits are 0, and null or blank text has a fingerprint of 0.
    """
    return add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        lambda texts: [_simhash(texts, shingle_words)],
        "fingerprint long",
    )


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Fingerprint the documents and cluster them with ``fingerprint_components``. Blank texts count as duplicates."""
    fingerprinted = add_fingerprints(
        docs.select(id_col, text_col), text_col=text_col, shingle_words=shingle_words
    )
    return fingerprint_components(
        fingerprinted, id_col=id_col, max_distance=max_distance
    )


def remove_near_duplicates(
    docs: DataFrame, components: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Deduplicate documents, keeping rows with the minimum id in their component and rows with a null id."""
    return anti_join(
        docs, components.filter(col(id_col) != col("component_id")).select(id_col)
    )


def fingerprint_components(
    df: DataFrame,
    *,
    id_col: str = "doc_id",
    max_distance: int = 4,
    bucket_size: int = 16_384,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives. They
    are deduplicated before the search, and a key shared by more than about ``bucket_size`` of them is split across
    tasks. Duplicate rows are preserved in the output. A null fingerprint is treated as 0. ``component_id`` is null
    only if every id in the component is null.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys only guarantee distances from 0 to {golay.MAX_DISTANCE}"
        )
    df = materialize(
        df.select(id_col, "fingerprint").fillna({"fingerprint": 0}), "fingerprints"
    )
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")),
        "distinct_fingerprints",
    )

    buckets = (
        _assign_buckets(distinct.select("fingerprint"), bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = map_partitions(
        buckets,
        lambda batches: _verify_candidates(batches, max_distance),
        "high long, low long",
    )
    roots = link_to_component_min(edges).select(
        col("high").alias("fingerprint"), col("low").alias("root")
    )

    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labels = lookup_join(with_roots, component_ids, ["root"], keys_like=roots).select(
        "fingerprint", "component_id"
    )
    return lookup_join(df, labels, ["fingerprint"])


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    metrics = TextMetrics(pc.ascii_lower(texts))
    word_bytes, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(metrics.words, "", " ")
    )
    n_words = metrics.n_words
    text_offsets = sizes_to_offsets(metrics.n_words)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = (
        np.arange(len(text_indices))
        + (text_offsets - sizes_to_offsets(n_shingles))[text_indices]
    )
    ends = np.minimum(starts + shingle_words, text_offsets[text_indices + 1])

    data = word_bytes.tobytes()
    bounds = zip(word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in bounds], "<u8"
    )

    # Building per-text byte histograms first takes an eighth of the work of counting bits directly.
    bin_offsets = text_indices * 256
    counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.hstack([count.reshape(-1, 256) @ BYTE_TO_BITS for count in counts])
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    def compute_keys(values: pa.Array) -> list[pa.Array]:
        return [to_list_array(*golay.fuzzy_keys(values.to_numpy()))]

    with_keys = add_arrow_columns(
        fingerprints,
        [col("fingerprint")],
        compute_keys,
        "keys array<long>",
        FINGERPRINTS_PER_SLICE,
    )
    return with_keys.select(explode("keys").alias("key"), "fingerprint")


def _assign_buckets(fingerprints: DataFrame, bucket_size: int) -> DataFrame:
    """Assign fingerprints to buckets of bounded size, so that any two with a common key share a bucket.

    Skewed keys are salted: their fingerprints are split into slices of half a bucket, and each pair of slices gets its
    own bucket. Sampling only affects which bucket a pair is compared in, never whether it is compared.
    """
    stride = max(bucket_size // SAMPLES_PER_BUCKET, 1)
    fingerprint_hash = xxhash64("fingerprint")
    sampled = _explode_fuzzy_keys(
        fingerprints.filter(pmod(fingerprint_hash, lit(stride)) == 0)
    )
    slice_counts = sampled.groupBy("key").agg(
        ceil(2 * stride * F.count("*") / bucket_size).alias("slices")
    )
    skewed_keys = materialize(slice_counts.filter("slices > 2"), "crowded_keys")

    salt = pmod(fingerprint_hash, "slices")
    other_salts = array_remove(sequence(lit(0), col("slices") - 1), salt)
    salted_keys = transform(
        other_salts,
        lambda other: xxhash64("key", least(salt, other), greatest(salt, other)),
    )
    bucket = explode(when(isnull("slices"), array("key")).otherwise(salted_keys))
    # Repartition first: each fingerprint explodes to about 90 rows, too many for this narrow table's few partitions.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    keyed = _explode_fuzzy_keys(
        fingerprints.repartition(
            max(fingerprints.count() // FINGERPRINTS_PER_TASK, parallelism)
        )
    )
    return lookup_join(keyed, skewed_keys, ["key"]).select(
        bucket.alias("bucket"), "fingerprint"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join the sorted rows on bucket, yielding at most one edge per row regardless of how many pairs match."""
    buffered = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            [buffered, [column.to_numpy() for column in batch.columns]]
        )
        complete_buckets, buffered = np.hsplit(
            buffered, [np.searchsorted(buffered[0], buffered[0, -1])]
        )
        yield _spanning_edges(*complete_buckets, max_distance)
    yield _spanning_edges(*buffered, max_distance)


def _spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges from each fingerprint to the minimum of its connected component within these buckets."""
    counts = np.unique(buckets, return_counts=True)[1]
    sizes = np.repeat(counts, counts)
    largest_first = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]
    sizes = sizes[largest_first]
    bits = fingerprints[largest_first].view(np.uint64)
    distinct, nodes = np.unique(bits.view(np.int64), return_inverse=True)

    roots = np.arange(len(distinct))
    for offset in range(1, sizes.max(initial=1)):
        # Compare each row with the one ``offset`` rows ahead. A match across two buckets is still a valid edge.
        end = np.count_nonzero(sizes > offset)
        matches = np.flatnonzero(
            np.bitwise_count(bits[: end - offset] ^ bits[offset:end]) <= max_distance
        )
        roots = _union_sets(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"high": distinct[non_roots], "low": distinct[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair using vectorized union-find. ``roots`` maps each node to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
