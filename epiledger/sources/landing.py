"""Read the landing zone, which stores each input dataset as a Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.feeds import CODE, Feed

LOCATIONS_SCHEMA = f"{CODE} string, population bigint"
SOURCES_SCHEMA = "source_id bigint, feed string, page_limit int, fallback_csv string"
PAGES_SCHEMA = (
    "page_id bigint, source_id bigint, page_offset bigint, http_status int, body string"
)


class Landing:
    """Reads ``root/<name>.parquet``, which may be a single file or a directory.

    Raw submissions are read with their stored schema so that cleaning can detect missing columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw submissions: its fields as strings, ``seq`` and ``received_at``."""
        return self.spark.read.parquet(self._path(f"raw_{feed.name}"))

    def case_backfill(self) -> DataFrame:
        """Read the separate backfill of restated case totals."""
        return self.spark.read.parquet(self._path("raw_case_backfill"))

    def locations(self) -> DataFrame:
        """Read the allowed location codes and their populations, one row per code."""
        return self.spark.read.schema(LOCATIONS_SCHEMA).parquet(self._path("locations"))

    def sources(self) -> DataFrame:
        """Read the paginated sources, each with its feed, page size and fallback file."""
        return self.spark.read.schema(SOURCES_SCHEMA).parquet(
            self._path("feed_sources")
        )

    def endpoints(self) -> DataFrame:
        """Read the paginated sources with their ``url``, which is null if the column is missing."""
        schema = f"{SOURCES_SCHEMA}, url string"
        return self.spark.read.schema(schema).parquet(self._path("feed_sources"))

    def pages(self) -> DataFrame:
        """Read the saved API responses, at most one per source and offset."""
        return self.spark.read.schema(PAGES_SCHEMA).parquet(self._path("api_pages"))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
