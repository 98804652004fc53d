"""Benchmark decontamination: detect benchmark passages in training documents, allowing for token substitutions.

A spaced seed hashes the tokens selected by a fixed mask and ignores those in between. Benchmark and document seeds
are joined, and each candidate is verified against the surrounding tokens. A fixed-size Bloom filter drops nearly
all document seeds before the shuffle, so the benchmark itself can be arbitrarily large.

A token is a lowercased run of letters and digits, or a single Chinese or Japanese character.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    least,
    lit,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from varve.llm.batches import flat_map, matrix_to_list_array, sanitize_text
from varve.llm.hashing import hash_runs, mix64
from varve.llm.measures import CHARACTER_CLASSES, class_table, code_points
from varve.operators.joins import lookup_join, skew_join, split_by_keys, anti_join
from varve.session import materialize

# Kana and the common CJK ideographs, which are written without spaces.
FIRST_UNSPACED, LAST_UNSPACED = 0x3040, 0x9FFF
# Offsets of the six-bit seed fields that select which bits to set within one Bloom filter word.
BLOOM_HASH_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. Texts overlap if ``window`` consecutive tokens have at most ``substitutions`` mismatches.

    In a mask, "#" marks a hashed token. To rule out false negatives, at least one mask must fit in the window without
    hashing a substituted token, wherever the substitutions are; otherwise the masks are rejected. A benchmark item
    shorter than the required number of matching tokens must match in full and be long enough to fit a mask.
    """

    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window > 31 or not all(
            mask[0] == mask[-1] == "#" for mask in self.masks
        ):
            raise ValueError(
                "the window holds at most 31 tokens, and a mask starts and ends with #"
            )
        placements = [
            {start + pos for pos in _hashed_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {changed}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def needed(self) -> int:
        """Minimum number of matching tokens per window."""
        return self.window - self.substitutions

    def agreements(self, mask: str) -> list[int]:
        """Return the minimal position sets that contain a ``mask`` seed and form an overlap, as context bitmasks."""
        hashed = {self.lead + pos for pos in _hashed_positions(mask)}
        bitmasks = set()
        for start in range(self.lead + 1):
            window = range(start, start + self.window)
            short_items = [window[:length] for length in range(len(mask), self.needed)]
            position_sets = filter(
                hashed.issubset, [*combinations(window, self.needed), *short_items]
            )
            bitmasks |= {
                sum(1 << pos for pos in positions) for positions in position_sets
            }
        return sorted(bitmasks)


class Matches(NamedTuple):
    """Overlaps grouped by item class. A class contains all items that share a passage; an item can be in many.

    ``spans`` has one row per document and class: the document id, ``class_id``, ``first_token`` and ``last_token``.
    ``members`` has one row per ``class_id`` and ``item_id``.
    """

    spans: DataFrame
    members: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig | None = None,
    *,
    id_col: str = "doc_id",
    **settings: int,
) -> DataFrame:
    """Return one row per overlapping document and item. ``benchmark`` has the columns ``item_id`` and ``text``.

    Each row contains the document id, ``item_id``, ``first_token`` and ``last_token``. The last two are the document's
    outermost matching tokens in any overlapping window. A window that overlaps several items, such as a shared
    instruction, is reported for each of them. ``settings`` are passed to ``find_matches``.
    """
    spans, members = find_matches(docs, benchmark, seeding, id_col=id_col, **settings)
    pairs = skew_join(spans, members, ["class_id"], "inner")
    return _merge_spans(pairs, id_col, "item_id")


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_words: int = 1 << 20,
    crowd: int = 128,
) -> Matches:
    """Find the same overlaps as ``find_overlaps``, grouped by item class to avoid join fan-out on shared templates.

    Null and empty texts never match, duplicate rows have no effect, and a null id is reported like any other.

    The Bloom filter uses 8 * ``filter_words`` bytes; one word per benchmark token is plenty. Hot seeds, those with
    more than ``crowd`` benchmark contexts, are joined on extended keys. Neither setting affects the result.
    """
    seeding = seeding or SeedConfig()
    item_seeds = _extract_seeds(benchmark, "item_id", "text", seeding, padding=-1)
    min_matches = least("tokens", lit(seeding.needed)).alias("needed")
    item_cols = (
        col("id").alias("item_id"),
        col("context").alias("item_context"),
        min_matches,
    )
    item_seeds = materialize(
        item_seeds.select("seed", "mask", *item_cols).distinct(), "benchmark_seeds"
    )
    class_index, members = _build_item_classes(
        _build_seed_index(item_seeds, seeding, crowd)
    )

    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, filter_words)
    )
    doc_seeds = _extract_seeds(
        docs,
        id_col,
        text_col,
        seeding,
        padding=-2,
        keep=lambda seeds: _probe_bloom_filter(bloom.value, seeds),
    )
    hits = _join_candidates(
        materialize(doc_seeds.drop("mask", "tokens"), "document_seeds"), class_index
    )
    return Matches(
        _merge_spans(_verified(hits, seeding), "id", "class_id").withColumnRenamed(
            "id", id_col
        ),
        members,
    )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame | Matches, *, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, the number of overlapping benchmark items. Null ids are never flagged."""
    if isinstance(overlaps, Matches):
        item_counts = _item_counts(overlaps, id_col)
    else:
        item_counts = overlaps.groupBy(id_col).agg(count("*").alias("n_items"))
    joined = lookup_join(docs.drop("n_items"), item_counts, [id_col])
    return joined.withColumns(
        {"contaminated": isnotnull("n_items"), "n_items": coalesce("n_items", lit(0))}
    )


def remove_contaminated(
    docs: DataFrame, overlaps: DataFrame | Matches, *, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents that overlap the benchmark. Documents with a null id are always kept."""
    spans = overlaps.spans if isinstance(overlaps, Matches) else overlaps
    return anti_join(docs, spans.select(id_col))


def _hashed_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _build_seed_index(
    item_seeds: DataFrame, seeding: SeedConfig, crowd: int
) -> DataFrame:
    """Index item contexts by join key, with at most ``crowd`` distinct contexts per key.

    The join key is normally the seed. A hot seed instead gets one key per set of positions (``places``) that would
    form an overlap, hashed from the tokens there. Other positions are masked so all items with that key share a context.
    """
    context_counts = item_seeds.groupBy("seed").agg(
        count_distinct("item_context", "needed").alias("count")
    )
    hot_seeds, cold_seeds = split_by_keys(
        item_seeds, context_counts.filter(col("count") > crowd).select("seed")
    )
    positions_by_mask = from_json(
        lit(json.dumps(list(map(seeding.agreements, seeding.masks)))),
        "array<array<long>>",
    )
    exploded = hot_seeds.withColumn("places", explode(positions_by_mask[col("mask")]))
    valid = exploded.filter(
        (bit_count("places") == col("needed"))
        & (array_min(_select_positions("item_context")) >= 0)
    )
    masked_context = transform(
        "item_context",
        lambda token, pos: when(bit_get("places", pos) == 1, token).otherwise(-1),
    )
    hot_entries = valid.select(
        "seed",
        "places",
        _join_key("item_context"),
        masked_context.alias("item_context"),
        "needed",
        "item_id",
    )
    cold_entries = cold_seeds.select(
        col("seed").alias("key"), "item_context", "needed", "item_id"
    )
    return materialize(
        hot_entries.distinct().unionByName(cold_entries, allowMissingColumns=True),
        "benchmark_entries",
    )


def _build_item_classes(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group items by join key and context. Return each group's ``class_id`` and the class membership table."""
    group_cols = ["key", "item_context", "needed"]
    grouped = entries.groupBy("seed", "places", *group_cols).agg(
        _set_hash("item_id").alias("class_id")
    )
    class_index = materialize(grouped, "benchmark_keys")
    representatives = class_index.groupBy("class_id").agg(
        F.min(struct(*group_cols)).alias("example")
    )
    members = skew_join(
        entries, representatives.select("class_id", "example.*"), group_cols, "inner"
    )
    return class_index, members.select("class_id", "item_id")


def _set_hash(column: str) -> Column:
    """Aggregate a group's values into an order-independent 128-bit hash. The values must be distinct."""
    return concat_ws(
        "-", *[F.hex(bit_xor(xxhash64(lit(salt), column))) for salt in range(2)]
    )


def _item_counts(matches: Matches, id_col: str) -> DataFrame:
    """Compute ``n_items`` per document, counting members only once per distinct combination of matched classes."""
    class_aggs = _set_hash("class_id").alias("combination"), collect_list(
        "class_id"
    ).alias("classes")
    doc_classes = materialize(
        matches.spans.groupBy(id_col).agg(*class_aggs), "matched_classes"
    )
    class_sets = doc_classes.dropDuplicates(["combination"]).select(
        "combination", explode("classes").alias("class_id")
    )
    items = skew_join(class_sets, matches.members, ["class_id"], "inner")
    counts = items.groupBy("combination").agg(
        count_distinct(struct("item_id")).alias("n_items")
    )
    return lookup_join(doc_classes.drop("classes"), counts, ["combination"]).drop(
        "combination"
    )


def _join_candidates(doc_seeds: DataFrame, class_index: DataFrame) -> DataFrame:
    """Join document seeds to the benchmark index. Hot seeds are probed once per indexed position set."""
    position_sets = (
        class_index.filter(isnotnull("places"))
        .groupBy("seed")
        .agg(collect_set("places").alias("choices"))
    )
    exploded = lookup_join(doc_seeds, position_sets, ["seed"]).withColumn(
        "places", explode_outer("choices")
    )
    probes = exploded.select("id", "position", "context", _join_key("context"))
    return skew_join(probes, class_index.drop("seed", "places"), ["key"], "inner")


def _join_key(context_col: str) -> Column:
    extended_key = xxhash64("seed", "places", _select_positions(context_col))
    return when(isnull("places"), col("seed")).otherwise(extended_key).alias("key")


def _select_positions(context_col: str) -> Column:
    return F.filter(context_col, lambda _, pos: bit_get("places", pos) == 1)


def _verified(hits: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Verify candidate hits, returning one row per overlapping window with its first and last matching token."""
    match_bits = [
        shiftleft((col("context")[pos] == col("item_context")[pos]).cast("long"), pos)
        for pos in range(seeding.lead + seeding.window)
    ]
    windows = [
        col("agreeing").bitwiseAND((1 << seeding.window) - 1 << start)
        for start in range(seeding.lead + 1)
    ]
    compared = hits.withColumn("agreeing", explode(array(reduce(add, match_bits))))
    windowed = compared.withColumn("covered", explode(array(*windows)))
    window_bits = col("covered")
    context_start = col("position") - seeding.lead
    return windowed.filter(bit_count(window_bits) >= col("needed")).select(
        "id",
        "class_id",
        (context_start + bit_count(window_bits.bitwiseAND(-window_bits) - 1)).alias(
            "first_token"
        ),
        (context_start + F.length(F.bin(window_bits)) - 1).alias("last_token"),
    )


def _merge_spans(spans: DataFrame, *key: str) -> DataFrame:
    """Merge the spans of each key into a single enclosing span."""
    return spans.groupBy(*key).agg(
        F.min("first_token").alias("first_token"),
        F.max("last_token").alias("last_token"),
    )


def _extract_seeds(
    rows: DataFrame,
    id_col: str,
    text_col: str,
    seeding: SeedConfig,
    padding: int,
    keep: Callable | None = None,
) -> DataFrame:
    """Return one row per seed with the surrounding token hashes, using ``padding`` for positions outside the text."""
    texts = rows.select(sanitize_text(text_col).alias("text"), col(id_col).alias("id"))
    schema = f"id {dict(texts.dtypes)['id']}, seed long, mask int, position long, tokens long, context array<int>"
    return flat_map(
        texts, partial(_extract_slice_seeds, seeding, padding, keep), schema
    )


def _extract_slice_seeds(
    seeding: SeedConfig,
    padding: int,
    keep: Callable | None,
    texts: pa.Array,
    ids: pa.Array,
) -> list:
    tokens, offsets = _token_hashes(texts)
    seeds, starts = [], []
    for mask_index, mask in enumerate(seeding.masks):
        multipliers = (
            mix64(np.arange(len(mask), dtype=np.uint64) + (mask_index + 1 << 8)) | 1
        )
        hashes = np.zeros(max(len(tokens) - len(mask) + 1, 0), np.uint64)
        for pos in _hashed_positions(mask):
            hashes += tokens[pos:][: len(hashes)] * multipliers[pos]
        indices = keep(hashes) if keep else np.arange(len(hashes))
        indices = indices[
            indices + len(mask) <= offsets[np.searchsorted(offsets, indices, "right")]
        ]
        seeds.append(hashes[indices].view(np.int64))
        starts.append(indices)

    mask_indices = np.repeat(
        np.arange(len(starts), dtype=np.int32), list(map(len, starts))
    )
    starts = np.concatenate(starts)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    text_starts = offsets[row_indices]
    text_ends = offsets[row_indices + 1]
    context_indices = starts[:, None] + np.arange(-seeding.lead, seeding.window)
    in_bounds = (context_indices >= text_starts[:, None]) & (
        context_indices < text_ends[:, None]
    )
    context = np.where(
        in_bounds,
        (tokens.take(context_indices, mode="clip") >> 33).astype(np.int32),
        padding,
    )
    return [
        ids.take(row_indices),
        np.concatenate(seeds),
        mask_indices,
        starts - text_starts,
        text_ends - text_starts,
        matrix_to_list_array(context),
    ]


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text."""
    codepoints, offsets = code_points(pc.utf8_lower(texts))
    in_token = class_table().take(codepoints) <= CHARACTER_CLASSES.index("digit")
    mergeable = in_token & (
        (codepoints < FIRST_UNSPACED) | (codepoints > LAST_UNSPACED)
    )
    is_continuation = np.zeros(len(codepoints) + 1, bool)
    is_continuation[1:-1] = mergeable[:-1] & mergeable[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_token & ~is_continuation[1:]) + 1 - starts
    return hash_runs(codepoints[in_token], lengths), np.searchsorted(starts, offsets)


def _build_bloom_filter(seeds: DataFrame, num_words: int) -> np.ndarray:
    def build_bitmask(shift: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")

    word_index = (col("seed").bitwiseAND(0xFFFFFFFF) % num_words).alias("word")
    bits = reduce(lambda a, b: a.bitwiseOR(b), map(build_bitmask, BLOOM_HASH_SHIFTS))
    nonzero_words = seeds.groupBy(word_index).agg(bit_or(bits).alias("bits")).toArrow()
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    words = bloom.take(seeds.astype(np.uint32) % len(bloom))
    candidates = np.flatnonzero(words != 0)
    for shift in BLOOM_HASH_SHIFTS:
        candidates = candidates[
            words[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
