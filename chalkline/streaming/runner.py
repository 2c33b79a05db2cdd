"""Run streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chalkline.sources.folders import Folder
from chalkline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the callback that writes each of its micro-batches.

    ``store`` receives the micro-batch and a load ID that is stable across replays, so passing the ID
    to ``Warehouse.load`` gives exactly-once writes. Any intermediate results that the callback
    writes to the shared directory are cleaned up after each micro-batch.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, kept in the warehouse alongside the stream's output tables."""
        return f"{self.warehouse.root}/_checkpoints/{self.name}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query. Process available data and stop, or trigger at an interval such as ``"1 minute"``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_once
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def ensure_tables(self) -> None:
        """Create the output tables by writing an empty micro-batch if no batch has been committed yet."""
        if not Folder(self.warehouse.spark, self.checkpoint).glob("commits/*"):
            self.store(
                self.warehouse.spark.createDataFrame([], self.rows.schema),
                f"{self.name}-empty",
            )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{self.name}-{batch_id}"
        if self.warehouse.finished(load_id):
            # Spark only commits state for a replayed micro-batch if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with Folder.scope():
                self.store(batch_df, load_id)


def run_streams(*streams: Stream, every: str | None = None) -> None:
    """Run the streams concurrently until all terminate. A failed query does not stop the others."""
    queries, failures = [], []
    try:
        for stream in streams:
            queries.append(stream.start(every))
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                failures.append(exc)
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]
    for stream in streams:
        stream.ensure_tables()
