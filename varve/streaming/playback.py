"""Replay a table as a stream to see how a sink handles historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, to_date

from varve.functions.dates import literal
from varve.operators.calendar import collect_distinct_days
from varve.session import scratch_folder
from varve.streaming.runner import TableSink


def replay_as_stream(
    df: DataFrame, loaded_at: str, sink: TableSink, num_batches: int = 3
) -> None:
    """Write ``df`` in batches of whole load dates, oldest first, and stream each batch into ``sink``.

    The stream stops after each batch and resumes from its checkpoint, so it never reads a partially written batch.
    """
    landing_path = scratch_folder(df.sparkSession, "landing")
    for batch_df in _split_by_load_day(df, loaded_at, num_batches):
        batch_df.write.mode("append").parquet(landing_path)
        sink.drain(df.sparkSession.readStream.schema(df.schema).parquet(landing_path))


def _split_by_load_day(
    df: DataFrame, loaded_at: str, num_batches: int
) -> Iterator[DataFrame]:
    """Yield batches with roughly equal numbers of load dates. Rows with a null load time go in the last batch."""
    load_date = to_date(loaded_at)
    dates = collect_distinct_days(df, loaded_at)
    for cutoff_date in sorted(
        {
            dates[(len(dates) - 1) * i // num_batches]
            for i in range(1, num_batches)
            if dates
        }
    ):
        yield df.filter(load_date <= literal(cutoff_date))
        df = df.filter((load_date > literal(cutoff_date)) | isnull(loaded_at))
    yield df
