"""Helpers for running vectorized functions in Spark tasks on Arrow slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.operators.rows import unique_column_name
from varve.session import scratch_folder
from varve.sources.files import Folder

SLICE_SIZE = 1 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
LIBRARY_ARCHIVE = "varve-library.zip"

_ship_lock = threading.Lock()


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def add_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` takes one array per input and returns one per new column."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten(), slice_size):
                yield pa.record_batch(
                    list(func(*columns)), schema=arrow_schema
                ).to_struct_array()

    # Wrapping the UDF in explode ensures it is evaluated only once, even if its result is filtered downstream.
    result_col = unique_column_name("_result", df)
    result_df = df.withColumn(
        result_col, explode(array(process_batches(struct(*inputs))))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def flat_map(
    df: DataFrame, func: Callable, schema: str, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Map each slice to zero or more rows. ``func`` takes the columns of ``df`` and returns those in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns, slice_size):
                yield pa.record_batch(list(func(*columns)), schema=arrow_schema)

    return map_partitions(df, process_batches, schema)


def map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size unless it is already configured.

    By default a batch holds 10,000 documents, and both the JVM and the worker buffer several copies of it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the job was launched from an archive, Spark has already distributed it.
        if package_dir.is_dir() and not any(
            name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            _ship_package(spark, package_dir)


def _ship_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_folder(spark, "library"))
    folder.write(LIBRARY_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{LIBRARY_ARCHIVE}")


def iter_slices(
    columns: Sequence[pa.Array], slice_size: int
) -> Iterator[list[pa.Array]]:
    """Yield slices of whole rows, each with about ``slice_size`` bytes or elements in the first column."""
    first_column = columns[0]
    if pa.types.is_primitive(first_column.type):
        sizes = np.ones(len(first_column), np.int64)
    else:
        sizes = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )(first_column).to_numpy()
    for start, end in chunk_ranges(sizes, slice_size):
        yield [column[start:end] for column in columns]


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges whose ``sizes`` sum to at most ``chunk_size``, excluding the last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
