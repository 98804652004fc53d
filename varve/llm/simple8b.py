"""Block-based Simple-8b integer encoding, from Anh and Moffat, "Index compression using 64-bit words" (2010).

The top four bits of a word select how many values are packed into its other 60 bits, starting at the lowest bits.
A value that does not fit, such as a negative label, is escaped: it is replaced by an all-ones word and stored raw at
the end of its block. No word spans two blocks, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from varve.llm.batches import sizes_to_offsets

BLOCK_VALUES = 1024
PAYLOAD_BITS = 60
# Number of values packed by each of the 16 selectors. The first two encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8)
WIDTHS = PAYLOAD_BITS // COUNTS
ESCAPE = (1 << PAYLOAD_BITS) - 1
# Maximum number of values per word, indexed by the bit length of the widest value.
CAPACITY = np.array([COUNTS[WIDTHS >= bits].max() for bits in range(PAYLOAD_BITS + 1)])


class Blocks(NamedTuple):
    """Encoded values. Block i is ``words[offsets[i] : offsets[i + 1]]`` and ends with ``escapes[i]`` raw values."""

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> Blocks:
    """Encode integers of up to 64 bits, greedily packing as many as fit into each word."""
    raw = values.astype(np.int64).view(np.uint64)
    slots = np.minimum(raw, ESCAPE)
    escape_indices = np.flatnonzero(raw >= ESCAPE)
    selectors = _densest_selectors(slots)
    block_starts = np.arange(0, len(raw), BLOCK_VALUES)
    starts = _word_starts(COUNTS.take(selectors), block_starts)

    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, width in _by_selector(selectors):
        value_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= slots[slot:].take(value_starts) << slot * width
        words[word_indices] |= payload

    offsets = np.searchsorted(starts, [*block_starts, len(raw)])
    escape_counts = np.bincount(
        escape_indices // BLOCK_VALUES, minlength=len(block_starts)
    )
    words = np.insert(
        words, offsets[escape_indices // BLOCK_VALUES + 1], raw[escape_indices]
    )
    return Blocks(words, offsets + sizes_to_offsets(escape_counts), escape_counts)


def unpack(blocks: Blocks) -> np.ndarray:
    """Decode blocks into 64-bit integers. Words with the same selector are decoded together."""
    words, offsets, escape_counts = blocks
    raw_indices = np.repeat(
        offsets[1:] - np.cumsum(escape_counts), escape_counts
    ) + np.arange(escape_counts.sum())
    packed_words = np.delete(words, raw_indices)
    selectors = (packed_words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS.take(selectors))

    values = np.zeros(starts[-1], np.uint64)
    for word_indices, count, width in _by_selector(selectors):
        value_starts = starts[word_indices]
        payload = packed_words[word_indices]
        for slot in range(count):
            values[slot:][value_starts] = payload >> slot * width & (1 << width) - 1
    values[values == ESCAPE] = words[raw_indices]
    return values.view(np.int64)


def _by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and bit width for each selector in use that has a payload."""
    used = [
        selector
        for selector in np.flatnonzero(np.bincount(selectors))
        if WIDTHS[selector]
    ]
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in used
    ]


def _densest_selectors(slots: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values without crossing a block boundary."""
    # Casting to float may round up a value just below a large power of two, but such values need a full word anyway.
    capacity = CAPACITY.take(
        np.frexp(slots.view(np.int64).astype(np.float64))[1], mode="clip"
    )
    padded_capacity = np.concatenate([capacity, np.zeros(COUNTS[0], np.uint8)])
    block_remaining = np.resize(
        np.arange(BLOCK_VALUES, 0, -1).clip(max=COUNTS[0]).astype(np.uint8), len(slots)
    )

    max_count = np.minimum(capacity, block_remaining)
    selectors = np.full(len(slots), len(COUNTS) - 1, np.uint8)
    for count in range(2, int(COUNTS[0]) + 1):
        np.minimum(max_count, padded_capacity[count - 1 :][: len(slots)], out=max_count)
        if count in COUNTS:
            fits = max_count >= count
            if not fits.any():
                break
            selectors -= fits
    return selectors


def _word_starts(value_counts: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Find the index of each word's first value, advancing by ``value_counts`` in all blocks at once."""
    is_start = np.zeros(len(value_counts), bool)
    positions = block_starts
    while len(positions):
        is_start[positions] = True
        positions = positions + value_counts[positions]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(value_counts))
        ]
    return np.flatnonzero(is_start)
