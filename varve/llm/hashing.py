"""Vectorised 64-bit hash functions that are deterministic across processes."""

import numpy as np

from varve.llm.batches import sizes_to_offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each consecutive run of bytes or code points, as delimited by ``lengths``. Runs must be non-empty."""
    starts = sizes_to_offsets(lengths)[:-1]
    positions = np.arange(len(values)) - np.repeat(starts - 1, lengths)
    return mix64(
        np.add.reduceat(mix64((positions << 21 | values).view(np.uint64)), starts)
    )
