"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiledger.storage import create_scratch_folder, write_table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Every ``absorb``
    implementation is idempotent, so a restarted job neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.root = output or create_scratch_folder(spark, "stream")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``absorb``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output the job has published so far."""

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a shuffled micro-batch for reuse, overwriting the previous one.

        Caching would prevent shuffle partitions from being coalesced, even for a small batch.
        """
        return write_table(rows, "current_batch", self.root)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def read_inbox(
    spark: SparkSession, input_dir: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple tables; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
