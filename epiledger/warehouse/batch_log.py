"""Append-only tables with idempotent batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from epiledger.storage import Folder

_COMPLETE = "_COMPLETE"
_NOTE = "_NOTE"
_PARTITION_PREFIX = "batch_id="


class BatchLog:
    """A Parquet table partitioned by batch ID, readable once it has at least one batch."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int, note: str = "") -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return it re-read from storage.

        ``note`` is stored as batch metadata, for example to record the source's high-water mark.
        """
        batch_dir = self._batch_folder(batch_id)
        df.write.mode("overwrite").partitionBy(*self._partition_by).parquet(
            batch_dir.path
        )
        if note:
            batch_dir.write_text(_NOTE, note)
        batch_dir.write_text(_COMPLETE)
        return self.spark.read.schema(df.schema).parquet(batch_dir.path)

    def completed(self, batch_id: int) -> DataFrame | None:
        """Read a batch, or return None if it has no completion marker."""
        batch_dir = self._batch_folder(batch_id)
        return (
            self.spark.read.parquet(batch_dir.path)
            if batch_dir.holds(_COMPLETE)
            else None
        )

    def note(self, batch_id: int) -> str:
        batch_dir = self._batch_folder(batch_id)
        return batch_dir.read_text(_NOTE) if batch_dir.holds(_NOTE) else ""

    def next_id(self) -> int:
        """Return the last completed batch ID plus one, or 0 if no batch has completed."""
        partitions = (
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        )
        batch_ids = sorted(
            (int(name.removeprefix(_PARTITION_PREFIX)) for name in partitions),
            reverse=True,
        )
        return next(
            (n + 1 for n in batch_ids if self._batch_folder(n).holds(_COMPLETE)), 0
        )

    def read(
        self, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``.

        ``schema`` is required if the log has no data files.
        """
        df = self.spark.read.load(self.folder.path, "parquet", schema)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.drop("batch_id")

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        df = self.spark.read.parquet(self.folder.path)
        value_columns = [name for name in df.columns if name not in (*keys, "batch_id")]
        return df.groupBy(*keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_columns)
        )

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_PARTITION_PREFIX}{batch_id}"
