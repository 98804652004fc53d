"""Run streaming queries that keep their state in a persistent table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.session import short_lived_copies
from varve.sources.lake import LakeTable


@dataclass(frozen=True)
class TableSink:
    """Applies each micro-batch to ``target`` exactly once.

    ``apply`` takes the micro-batch and a load id, and must commit that id with its final write, which goes to
    ``target``. Because the table holds all state, no watermark is needed and no row is dropped for being late.
    """

    target: LakeTable
    apply: Callable[[DataFrame, str], None]

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        self.target.recover()
        if not self.target.has_loaded(load_id):
            with short_lived_copies():
                self.apply(rows, load_id)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '5 minutes'; if omitted, process all input and stop.

        The checkpoint is stored with the table's journal, because batch ids are only meaningful for that pair.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self)
            .option("checkpointLocation", f"{self.target.journal_location}/stream")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available input, and stop."""
        self.start(stream_df).awaitTermination()
