"""Store a corpus as binary shards of Simple-8b encoded token ids, sorted by document id.

A shard is a sequence of little-endian 64-bit words:

    MAGIC
    the encoded blocks, each with BLOCK_VALUES token ids except the last
    for b blocks: b + 1 word offsets, then b escape counts
    for d documents: d document ids, then d + 1 token offsets
    b, d, MAGIC

Every task attempt writes to a unique file name. Only the files listed in ``manifest``, a Parquet table that Spark
commits at the end of the job, belong to the corpus, so failed or retried tasks cannot corrupt it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from varve.llm.batches import (
    unflatten_bytes,
    map_partitions,
    sizes_to_offsets,
    chunk_ranges,
    iter_slices,
    sanitize_text,
)
from varve.llm.simple8b import BLOCK_VALUES, Blocks, pack, unpack
from varve.llm.tokenization import TEXT_SLICE_SIZE, library_encoder, broadcast_tokenizer
from varve.session import get_shuffle_partitions, unique_name
from varve.sources.files import Folder

MAGIC = int.from_bytes(b"VARVE8B1", "little")
WORD = np.dtype("<i8")
MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
TOKENS_PER_READ = 1 << 18


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write one shard per range of integer document ids.

    If ``shards`` is omitted, Spark sizes the range partitions. Executors access ``folder`` through PyArrow's file
    systems, and the write fails if it already has a manifest. A null or empty text yields only ``end_id``. Rows with
    duplicate ids are all kept, sorted by text. Rows with a null id cannot be ordered and are dropped. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    target.create()
    texts = docs.select(
        sanitize_text(text_col).alias("text"), col(id_col).cast("long").alias("id")
    ).dropna(subset="id")
    partitioned = (
        texts.repartitionByRange(shards, "id")
        if shards
        else texts.repartitionByRange("id")
    )
    write_partition = partial(
        _write_shard, target.uri(), broadcast_tokenizer(spark, tokenizer_path), end_id
    )
    manifest = map_partitions(
        partitioned.sortWithinPartitions("id", "text"), write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{target.uri()}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``start``, the total token count of all preceding shards."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )


def read_shards(spark: SparkSession, folder: str, dtype: str = "<u4") -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the raw bytes of a NumPy array of ``dtype``. The read fails if a token id does not fit in
    ``dtype`` or a shard is corrupt.
    """
    manifest = (
        read_manifest(spark, folder)
        .repartition(get_shuffle_partitions(spark))
        .select("file", "start")
    )
    read_partition = partial(_read_shards, Folder(spark, folder).uri(), np.dtype(dtype))
    return map_partitions(
        manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


class ShardIndex(NamedTuple):
    block_offsets: np.ndarray
    escapes: np.ndarray
    doc_ids: np.ndarray
    doc_offsets: np.ndarray


class ShardWriter:
    """Streams documents into a shard. Only the index stays in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._pending = np.zeros(0, np.int64)
        self._block_sizes = []
        self._escapes = []
        self._doc_ids = []
        self._lengths = []
        self._write([MAGIC])

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        buffered = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            buffered, [len(buffered) - len(buffered) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> ShardIndex:
        self._write_blocks(self._pending)
        index = ShardIndex(
            sizes_to_offsets(np.concatenate(self._block_sizes)),
            np.concatenate(self._escapes),
            np.concatenate(self._doc_ids),
            sizes_to_offsets(np.concatenate(self._lengths)),
        )
        self._write(
            np.concatenate([*index, [len(index.escapes), len(index.doc_ids), MAGIC]])
        )
        return index

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        blocks = pack(token_ids)
        self._write(blocks.words.view(np.int64))
        self._block_sizes.append(np.diff(blocks.offsets))
        self._escapes.append(blocks.escapes)

    def _write(self, words: np.ndarray | list[int]) -> None:
        self._stream.write(np.asarray(words, WORD).tobytes())


class ShardReader:
    """Reads any range of token ids from a shard, fetching only the blocks that contain it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() // WORD.itemsize - 3
        if (
            index_end < 1
            or self._read(0, 1)[0] != MAGIC
            or self._read(index_end + 2, index_end + 3)[0] != MAGIC
        ):
            raise ValueError("not a whole token shard")
        n_blocks, n_docs = self._read(index_end, index_end + 2).tolist()
        sizes = [n_blocks + 1, n_blocks, n_docs, n_docs + 1]
        self.index = ShardIndex(
            *np.split(
                self._read(index_end - sum(sizes), index_end), np.cumsum(sizes[:-1])
            )
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        start_block = start // BLOCK_VALUES
        end_block = -(-end // BLOCK_VALUES)
        offsets = self.index.block_offsets[start_block : end_block + 1]
        words = self._read(1 + offsets[0], 1 + offsets[-1]).view("<u8")
        values = unpack(
            Blocks(
                words, offsets - offsets[0], self.index.escapes[start_block:end_block]
            )
        )
        return values[start - start_block * BLOCK_VALUES :][: end - start]

    def _read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((end - start) * WORD.itemsize, start * WORD.itemsize),
            WORD,
        )


def _locate(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a file under a Hadoop folder URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(f"{folder}/{file_name}".replace("s3a://", "s3://", 1), safe="/:@")
    )


def _write_shard(
    folder: str, definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        columns
        for batch in batches
        for columns in iter_slices(batch.columns, TEXT_SLICE_SIZE)
    )
    if (first_slice := next(slices, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encode = library_encoder(definition.value)
    file_name = f"{unique_name(f'{shard_id:06}')}.s8b"
    fs, path = _locate(folder, file_name)
    with fs.open_output_stream(path) as stream:
        writer = ShardWriter(stream)
        for texts, doc_ids in chain([first_slice], slices):
            encoded = encode(texts)
            lengths = pc.list_value_length(encoded).to_numpy()
            token_ids = np.insert(
                encoded.flatten().to_numpy().astype(np.int64),
                np.cumsum(lengths),
                end_id,
            )
            writer.add(doc_ids.to_numpy(), lengths + 1, token_ids)
        index = writer.finish()
    entry = {
        "file": [file_name],
        "n_documents": [len(index.doc_ids)],
        "n_tokens": index.doc_offsets[-1:],
    }
    yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **entry})


def _read_shards(
    folder: str, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _locate(folder, entry["file"])
        with fs.open_input_file(path) as file:
            reader = ShardReader(file)
            for start_doc, end_doc in chunk_ranges(
                np.diff(reader.index.doc_offsets), TOKENS_PER_READ
            ):
                offsets = reader.index.doc_offsets[start_doc : end_doc + 1]
                token_ids = reader.ids(offsets[0], offsets[-1])
                cast_ids = token_ids.astype(dtype)
                if not np.array_equal(cast_ids, token_ids):
                    raise ValueError(
                        f"{entry['file']} has ids that {dtype} cannot hold"
                    )
                token_bytes = unflatten_bytes(
                    cast_ids.view(np.uint8), (offsets - offsets[0]) * dtype.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.index.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_bytes.cast(pa.binary()),
                    }
                )
