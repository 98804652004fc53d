"""Byte-level BPE encoding and decoding from a tokenizer's vocabulary and merge list.

Only pre-tokenization (splitting into letters, digits, punctuation and whitespace) is delegated to the ``tokenizers``
library, because which characters count as letters depends on its Unicode version.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from varve.llm.batches import (
    add_arrow_columns,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    sanitize_text,
)
from varve.llm.tokenization import (
    BYTE_CHARACTERS,
    BYTE_LEVEL_LAYOUT,
    LATIN_WORD,
    TEXT_SLICE_SIZE,
    CachedWordEncoder,
    detect_layout,
    broadcast_tokenizer,
)

CHAR_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def encode(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for the full text, without a shuffle. Null or empty text produces an empty array.

    Special tokens are not added, but those already in the text are mapped to their ids. Merges of equal rank are
    applied left to right. Raises ``ValueError`` if the file is not a plain byte-level BPE tokenizer.
    """
    definition = _broadcast_definition(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(definition.value).encode(texts)]

    return add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        encode_batch,
        "token_ids array<int>",
        TEXT_SLICE_SIZE,
    )


def decode(
    df: DataFrame, tokenizer_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = _broadcast_definition(df.sparkSession, tokenizer_path)
    ids = coalesce(col(ids_col).cast("array<long>"), array().cast("array<long>"))
    return add_arrow_columns(
        df,
        [ids],
        lambda id_lists: [_get_codec(definition.value).decode(id_lists)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, for verifying that a tokenizer is lossless on a corpus."""
    definition = _broadcast_definition(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(definition.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return add_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        encode_and_decode,
        "token_ids array<int>, decoded string",
        TEXT_SLICE_SIZE,
    )


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first, until no merge applies. Runs in O(n log n) for n symbols.

    ``ranks[left][right]`` is a pair's merge rank and ``merged_ids[rank]`` is the resulting token id. The symbols form
    a doubly linked list, and a priority queue holds the rank and position of each pair. The queue uses lazy deletion:
    a stale entry is skipped when the pair at its position no longer has that rank.

    The sentinel id -1 marks removed symbols and both ends of the list, so the last entry of ``ranks`` must be empty.
    """
    queue = [
        (rank, position)
        for position, (left, right) in enumerate(pairwise(symbols))
        if (rank := ranks[left].get(right)) is not None
    ]
    heapify(queue)
    symbols = [*symbols, -1]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))
    while queue:
        rank, position = heappop(queue)
        right_position = next_links[position]
        if ranks[symbols[position]].get(symbols[right_position]) != rank:
            continue
        symbols[position] = merged_id = merged_ids[rank]
        symbols[right_position] = -1
        next_links[position] = next_position = next_links[right_position]
        prev_links[next_position] = position
        prev_position = prev_links[position]
        if (rank := ranks[symbols[prev_position]].get(merged_id)) is not None:
            heappush(queue, (rank, prev_position))
        if (rank := ranks[merged_id].get(symbols[next_position])) is not None:
            heappush(queue, (rank, position))
    return [symbol for symbol in symbols if symbol >= 0]


class Codec:
    """BPE encoder and decoder backed by one tokenizer's lookup tables."""

    def __init__(self, settings: dict):
        vocabulary = settings["model"]["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_ids = [vocabulary[character] for character in BYTE_CHARACTERS]
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            token_id: bytes(map(CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        self._ranks = [{} for _ in range(len(self._spellings))]
        self._products = []
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._products.append(vocabulary[left + right])
        self._memo = CachedWordEncoder(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1)
        unknown_id = len(self._spellings) - 1
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, unknown_id))
        data, offsets = flatten_bytes(
            self._spellings.take(pc.if_else(is_known, ids, unknown_id))
        )
        text_bytes = unflatten_bytes(
            data, offsets[sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_word(self, word: str) -> list[int]:
        if LATIN_WORD.fullmatch(word):
            return self._merge(word.encode())
        ids = []
        for part in self._special.split(word):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for token, _ in self._splitter.pre_tokenize_str(part):
                ids += self._merge(bytes(map(CHAR_TO_BYTE.get, token)))
        return ids

    def _merge(self, token: bytes) -> list[int]:
        return merge_symbols(
            [self._byte_ids[byte] for byte in token], self._ranks, self._products
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return a codec, cached per worker process so that its word cache is reused."""
    return Codec(json.loads(definition))


def _broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    definition = broadcast_tokenizer(spark, path)
    settings = json.loads(definition.value)
    model = settings["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, UNSUPPORTED_OPTIONS)
    )
    if not is_plain_bpe or detect_layout(settings) is not BYTE_LEVEL_LAYOUT:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition
