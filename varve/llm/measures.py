"""Vectorized word, line and character class metrics for batches of texts."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.batches import unflatten_bytes, flatten_bytes, sizes_to_offsets

CHARACTER_CLASSES = (
    "lower",
    "accented",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Maps a Unicode general category, or its first letter as a fallback, to a character class.
CATEGORY_TO_CLASS = {
    "Ll": "accented",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}


@cache
def class_table() -> np.ndarray:
    """Build a lookup table from each code point to its class index in ``CHARACTER_CLASSES``."""

    @cache
    def get_class_id(category: str) -> int:
        return CHARACTER_CLASSES.index(
            CATEGORY_TO_CLASS.get(category) or CATEGORY_TO_CLASS[category[0]]
        )

    table = np.fromiter(
        map(
            get_class_id, map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        ),
        np.uint8,
    )
    table[ord("a") : ord("z") + 1] = CHARACTER_CLASSES.index("lower")
    table[ord("\t") : ord("\r") + 1] = CHARACTER_CLASSES.index("space")
    table[list(SYMBOLS.encode())] = CHARACTER_CLASSES.index("symbol")
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit each text."""
    points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


class TextMetrics:
    """Exact per-text counts for a batch of texts. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
        self.words = parts.flatten().filter(is_word)
        self.owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        self.n_words = self._per_text(self.owners)

    @cached_property
    def coded_words(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary-encoded words: the vocabulary, and each word's index into it."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def word_lengths(self) -> np.ndarray:
        return pc.utf8_length(self.words).to_numpy()

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return self._per_text(self.owners[mask])

    def word_chars(self) -> np.ndarray:
        return np.diff(
            sizes_to_offsets(self.word_lengths)[sizes_to_offsets(self.n_words)]
        )

    def distinct_words(self) -> np.ndarray:
        return self._distinct_per_text(self.owners, self.coded_words[1])

    def symbols(self) -> np.ndarray:
        data, offsets = flatten_bytes(self.texts)
        return count_per_segment(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS.encode()]),
            offsets,
        )

    def class_counts(self) -> np.ndarray:
        """Return a matrix of character counts with one row per text and one column per character class."""
        points, offsets = code_points(self.texts)
        class_ids = class_table().take(points)
        return np.column_stack(
            [
                count_per_segment(class_ids == i, offsets)
                for i in range(len(CHARACTER_CLASSES))
            ]
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
        parts = pc.split_pattern(self.texts, "\n")
        has_word = pc.greater(
            pc.binary_length(pc.ascii_trim_whitespace(parts.flatten())), 0
        )
        text_indices = pc.list_parent_indices(parts).filter(has_word).to_numpy()
        codes = parts.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
        n_lines = self._per_text(text_indices)
        return n_lines, n_lines - self._distinct_per_text(text_indices, codes)

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by any n-gram of ``REPEAT_WINDOW`` words that repeats within the same text."""
        codes = self.coded_words[1]
        n_windows = max(len(self.words) - REPEAT_WINDOW + 1, 0)
        keys = np.empty((n_windows, REPEAT_WINDOW + 1), np.int32)
        keys[:, -1] = self.owners[:n_windows]
        for offset in range(REPEAT_WINDOW):
            keys[:, offset] = codes[offset : offset + n_windows]
        starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[REPEAT_WINDOW - 1 :]
        )
        key_bytes = unflatten_bytes(
            keys.ravel().view(np.uint8),
            np.arange(n_windows + 1) * keys.itemsize * keys.shape[1],
        )
        ngram_ids = key_bytes.dictionary_encode().indices.to_numpy()[starts]
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(codes), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeated_starts + offset] = True
        return self.count_words(is_covered)

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.texts))

    def _distinct_per_text(
        self, text_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        pairs = np.sort(text_indices << 32 | codes)
        return self._per_text(pairs[np.diff(pairs, prepend=-1) != 0] >> 32)
