"""Tokenize text with a Hugging Face ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from varve.llm.batches import (
    add_arrow_columns,
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    sanitize_text,
)
from varve.llm.hashing import hash_runs

MAX_TOKENIZER_BYTES = 64 << 20
# Each distinct word in a slice costs one cache lookup, so slices are larger here than elsewhere.
TEXT_SLICE_SIZE = 1 << 21
MEMO_BYTES = 48 << 20

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to characters starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
BYTE_CHARACTERS = "".join(
    chr(
        0x100 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Mask covering the leading byte of every UTF-8 whitespace character.
MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# The two tokenizer layouts known to encode a word identically in any context.
BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
BYTE_LEVEL_LAYOUT = {"normalizer": None, "pre_tokenizer": BYTE_LEVEL}
LOWER_CASE_WORDS_LAYOUT = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**BYTE_LEVEL, "use_regex": False},
        ],
    },
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON, so that only the driver needs the file."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_TOKENIZER_BYTES} bytes, too many to broadcast"
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count without added special tokens; 0 for null or empty text."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        return [pc.list_value_length(library_encoder(definition.value)(texts))]

    return add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        count_batch_tokens,
        "n_tokens long",
        TEXT_SLICE_SIZE,
    )


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_word`` only on cache misses.

    Words and token ids are stored in flat arrays with a sorted hash index, which takes a third of the memory and
    time of a dict. The cache is cleared once they exceed ``MEMO_BYTES``.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        token_ids = self._look_up(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        data, offsets = flatten_bytes(words)
        hashes = hash_runs(data, np.diff(offsets))
        hash_order = np.argsort(hashes)
        cache_indices = np.empty(len(words), np.int32)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices[hash_order] = self._places[slots]
        # Compare the words themselves, so that a hash collision is only a cache miss.
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )[hash_order]

        miss_indices = hash_order[is_miss]
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        encoded = pa.array(
            list(map(self._encode_word, new_words.to_numpy(zero_copy_only=False))),
            self._ids.type,
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, encoded])
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_indices])
        self._places = np.insert(
            self._places, slots[is_miss], cache_indices[miss_indices]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Reset the cache to one sentinel, the empty word with the maximum hash, so searches stay in bounds."""
        self._words, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which both known layouts start a new token, regardless of the wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before = data[:-2]
    current = data[1:-1]
    after = data[2:]
    is_inner_boundary = is_boundary[1:]

    spaces = np.flatnonzero(current == ord(" "))
    is_inner_boundary[
        spaces[~MAY_START_SPACE[after[spaces]] & ~is_inner_boundary[spaces + 1]]
    ] = True
    punct = np.flatnonzero(_in_char_range(current, "!", "."))
    is_inner_boundary[
        punct[
            _in_char_range(before[punct], "a", "z")
            | _in_char_range(before[punct], "A", "Z")
        ]
    ] = True
    newlines = np.flatnonzero(current == ord("\n"))
    is_inner_boundary[
        newlines[(before[newlines] == ord(".")) & ~MAY_START_SPACE[after[newlines]]] + 1
    ] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a batch encoder that matches ``tokenizers`` output without truncation, padding or special tokens.

    Each worker process caches one encoder. Known layouts use the word cache; other tokenizers encode each text directly.
    """
    tokenizer = Tokenizer.from_str(definition)
    layout = detect_layout(json.loads(definition))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        if not LATIN_WORD.fullmatch(word):
            return encode(word)
        # The pre-tokenizer never splits a Latin word, and calling the model directly takes a third of the time.
        normalized = (
            word.lstrip().lower() if layout is LOWER_CASE_WORDS_LAYOUT else word
        )
        return [
            token.id
            for token in model.tokenize(
                normalized.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            )
        ]

    if layout:
        return CachedWordEncoder(encode_word).encode
    return lambda texts: pa.array(
        [encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def detect_layout(settings: dict) -> dict | None:
    """Return the tokenizer's layout if it is known, dropout is off and word splitting cannot affect added tokens."""
    added_tokens_are_safe = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
        for token in settings["added_tokens"]
    )
    if added_tokens_are_safe and not settings["model"].get("dropout"):
        for layout in (BYTE_LEVEL_LAYOUT, LOWER_CASE_WORDS_LAYOUT):
            if layout.items() <= settings.items():
                return layout
    return None


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
