"""Replay stored tables into a streaming job batch by batch, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.files import Folder
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.tables import Table
from tidemark.streaming.runner import read_stream


class Recording:
    """A table split into numbered batches that can be delivered to a stream one at a time."""

    def __init__(self, table: Table, df: DataFrame, batch_id: Column):
        spark = df.sparkSession
        root = new_scratch_path(spark, "replay")
        self._waiting = Folder(spark, f"{root}/waiting")
        self._inbox = Folder(spark, f"{root}/inbox")
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            self._waiting.path
        )
        self._inbox.create()
        self.batches = {
            int(name.removeprefix("batch=")) for name in self._waiting.names()
        }
        self.stream = read_stream(spark, table, self._inbox.path)

    def deliver(self, batch_id: int) -> None:
        """Move a batch's files into the stream's input directory, if the batch exists."""
        if batch_id in self.batches:
            self._inbox.move_in(
                f"{self._waiting.path}/batch={batch_id}", f"delivery-{batch_id}"
            )


def batch_by_day(column: str) -> Column:
    """Assign one batch ID per date of a timestamp column, in date order."""
    return F.unix_date(F.to_date(column))


def batch_randomly(num_batches: int, seed: int = 0) -> Column:
    """Assign random batch IDs, which also spreads duplicate rows across batches."""
    return F.floor(F.rand(seed) * num_batches)


def replay(start_query: Callable[..., StreamingQuery], *sources: Recording) -> None:
    """Deliver the batches in order, running ``start_query(*streams)`` to completion after each.

    The query stops between batches and resumes from its checkpoint.
    """
    for batch_id in sorted(set().union(*(source.batches for source in sources))):
        for source in sources:
            source.deliver(batch_id)
        start_query(*(source.stream for source in sources)).awaitTermination()
