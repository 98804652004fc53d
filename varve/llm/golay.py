"""Fuzzy hashing with the perfect (23, 12, 7) Golay code: similar 64-bit fingerprints are guaranteed to share a key.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest, and within distance 4 of up to
five more. Those are the codewords that its one-bit neighbours decode to. A segment's keys pair the index of its nearest
codeword with that of each nearby one, so two segments one bit apart both emit the pair of their nearest codewords.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then by the
pigeonhole principle either one segment is identical, or two differ in exactly one bit. Each full segment is therefore
a key, as is every combination of the keys of two segments. This gives about 90 keys per fingerprint, and two
unrelated fingerprints collide with a probability of about 1 in 400,000.
"""

from functools import cache
from itertools import combinations

import numpy as np

from varve.llm.batches import sizes_to_offsets

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
MAX_NEARBY_CODEWORDS = 6
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Bit offset of the tag that distinguishes keys built from different segments.
KIND_SHIFT = 4 * INDEX_BITS


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the indices of codewords within distance 4, nearest first and padded with -1."""
    errors = _error_patterns()[syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of keys and the offsets that delimit each fingerprint's keys."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    keys_by_kind = [segment[:, None] for segment in segments]
    for left, right in combinations(map(_index_pairs, segments), 2):
        combined = left[:, :, None] << 2 * INDEX_BITS | right[:, None, :]
        keys_by_kind.append(combined.reshape(-1, MAX_NEARBY_CODEWORDS**2))
    keys = np.hstack(
        [kind << KIND_SHIFT | values for kind, values in enumerate(keys_by_kind)]
    )
    return keys[keys >= 0], sizes_to_offsets((keys >= 0).sum(axis=1))


def _index_pairs(segments: np.ndarray) -> np.ndarray:
    """Pack each segment's nearest codeword index with each nearby one, smaller first. Unused slots are negative."""
    nearby = nearby_indices(segments)
    return np.minimum(nearby[:, :1], nearby) << INDEX_BITS | np.maximum(
        nearby[:, :1], nearby
    )


@cache
def _error_patterns() -> np.ndarray:
    """Build the syndrome lookup table: error patterns of up to four bits, sorted by weight and padded with -1."""
    error_positions = [
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    ]
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns = patterns[np.argsort(syndromes(patterns), kind="stable")]
    rows = syndromes(patterns)
    table = np.full((1 << CHECK_BITS, MAX_NEARBY_CODEWORDS), -1)
    table[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = patterns
    return table
