"""Helpers for starting streaming jobs and replaying a stored change feed.

A feed job takes a warehouse and any streaming DataFrame with the message schema, so a message
broker can replace the file source used by `read_feed_stream`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.feed import MESSAGE_SCHEMA, split_by_arrival
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse

# By default, Spark's file source silently skips files last modified more than a week before
# the newest one, even if they have only just arrived.
UNLIMITED_FILE_AGE = "36500d"

FeedJob = Callable[[Warehouse, DataFrame], StreamingQuery]


class BatchMarker(NamedTuple):
    """The query ID and batch ID of a micro-batch, used for exactly-once writes."""

    stream: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """The table metadata to commit together with the batch's rows."""
        return {f"stream:{self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether the batch was already committed to `table` before a crash or shutdown."""
        return table.note(f"stream:{self.stream}", -1) >= self.number


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in `input_dir`, oldest file first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
        maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet(input_dir)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, BatchMarker], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch, resuming from the checkpoint for `name`.

    With a trigger `interval` such as "5 minutes", the query runs until it is stopped. Without one,
    it processes all available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and batch IDs both persist for the lifetime of the checkpoint.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, BatchMarker(query_id, batch_id))
        warehouse.repoint_shared_marts()

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", get_stream_checkpoint_dir(warehouse, name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def get_stream_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.base}/streams/{name}"


def replay_feed(
    warehouse: Warehouse, feed_df: DataFrame, job: FeedJob, batches: int = 3
) -> None:
    """Replay a stored change feed through `job` in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_dir = ScratchDir(warehouse.spark).path("inbox")
    for batch_df in split_by_arrival(feed_df, batches):
        batch_df.write.parquet(input_dir, mode="append")
        job(warehouse, read_feed_stream(warehouse.spark, input_dir)).awaitTermination()
