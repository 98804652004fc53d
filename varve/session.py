"""Spark session setup and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varve.sources.files import Folder

SESSION_DEFAULTS = {
    # A JVM in a non-UTC time zone shifts the timestamps it sends to some databases.
    "spark.driver.defaultJavaOptions": "-Duser.timezone=UTC",
    "spark.executor.defaultJavaOptions": "-Duser.timezone=UTC",
    # Writes rely on adaptive query execution to split skewed partitions and size output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # File count dominates the cost of a small write to many partitions, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # With isolation enabled, every stream start gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Matches the suffix appended by ``unique_name``.
UNIQUE_SUFFIX_PATTERN = "_[0-9a-f]{16}"

_temp_folders: ContextVar[list[Folder] | None] = ContextVar("short_lived", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("varve").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jconf.numShufflePartitions()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix that makes it unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="varve-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared folder, where it survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer an accurate size.
    Dictionary encoding and heavy compression are avoided because they could make a large table look broadcastable.
    """
    path = scratch_folder(df.sparkSession, prefix)
    if (temp_folders := _temp_folders.get()) is not None:
        temp_folders.append(Folder(df.sparkSession, path))
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """On exit, delete the copies ``materialize`` wrote inside the block, so streaming jobs do not leak them."""
    temp_folders = []
    token = _temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, threads: int
) -> list:
    """Apply ``func`` to independent items on up to ``threads`` threads, so their Spark jobs run concurrently."""
    if threads <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
