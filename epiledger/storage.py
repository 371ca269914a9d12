"""Helpers for directories on any Hadoop file system and scratch tables in shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessible to all executors, such as one on HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, such as ``hdfs://name/data``."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, target: Folder) -> None:
        """Move a file to the same relative path under ``target``; a no-op if already moved."""
        source = self._entry(name)
        destination = target._entry(name)
        if self._files.exists(source):
            self._files.mkdirs(destination.getParent())
            if not self._files.rename(source, destination):
                raise OSError(f"Could not move {self.path}/{name} to {target.path}.")

    def _entry(self, name: str):
        return self._hadoop_path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named directory. The library only ever deletes directories of this type."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self, first: str) -> None:
        """Delete the completion marker named by ``first``, then the rest of the directory."""
        self._files.delete(self._entry(first), False)
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only local mode may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epiledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared root that is deleted when the application exits."""
    folder = ManagedFolder(Folder(spark, get_shared_root(spark)), f"epiledger-{label}")
    folder.remove_at_exit()
    return folder.path


def write_table(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to the Parquet table ``folder/name`` and return a DataFrame that reads it.

    Uses a scratch directory if no folder is given. Materializing truncates the lineage: the rows
    are computed once, however often they are read, and survive executor loss.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, name)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
