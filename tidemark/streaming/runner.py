"""Read a directory as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.errors import TidemarkError
from tidemark.plans.bookkeeping import all_or_nothing
from tidemark.sources.store import Store
from tidemark.sources.tables import Table

BatchJob = Callable[[Store, DataFrame], object]


def read_stream(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    return reader.parquet(str(folder))


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_job: BatchJob,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_job(store, batch)``, or resume it from its checkpoint.

    Each write in a micro-batch creates a numbered partition of its target table. All writes are
    committed atomically with the batch ID, so a committed batch is not reapplied if Spark replays
    it after a failure. ``trigger`` holds keyword arguments for ``DataStreamWriter.trigger``; by
    default the query processes all available data and stops.
    """
    stream_store = Store(store.spark, store.root)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with all_or_nothing(stream_store, name):
            _apply_batch_once(
                stream_store, f"stream/{name}", batch_job, batch, batch_id
            )

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across multiple writes and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _apply_batch_once(
    store: Store, position: str, batch_job: BatchJob, batch: DataFrame, batch_id: int
) -> None:
    last_batch_id = store.position(position, -1)
    if batch_id > last_batch_id:
        batch_job(store, batch)
        store.set_position(position, batch_id)
    elif batch_id == last_batch_id:
        # Consume the replayed batch: a stateful query only saves state when its batch is read.
        batch.write.format("noop").mode("append").save()
    else:
        raise TidemarkError(f"The checkpoint of {position} is older than its store.")
