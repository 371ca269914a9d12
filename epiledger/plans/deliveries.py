"""Export raw data as stable pages, a single combined batch or fallback CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiledger.feeds import CASES, FEEDS, Feed
from epiledger.functions.text import readable_date
from epiledger.operators.blocks import with_position_by_recency
from epiledger.operators.shaping import union_labelled
from epiledger.session import run_concurrently
from epiledger.sources.csv_files import read_feed_csv, write_feed_csv
from epiledger.sources.http import PAGE_LIMIT
from epiledger.sources.landing import Landing
from epiledger.storage import create_scratch_folder
from epiledger.warehouse.store import open_store


def feed_select_newest_first(
    spark: SparkSession, landing: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Paginate the raw case feed in a stable order: newest date first, unparseable dates last."""
    raw_df = Landing(spark, landing).raw(CASES).select("seq", *CASES.fields)
    numbered_df = with_position_by_recency(
        raw_df, readable_date(col(CASES.date_field)), "seq"
    )
    page_offset = col("position") - col("position") % page_limit
    return numbered_df.select(
        "seq", "position", page_offset.alias("page_offset"), *CASES.fields
    )


def union_case_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Union the case feed and its backfill by name, as strings under the stored column names."""
    tables = Landing(spark, landing)
    batches = {
        "raw_cases": tables.raw(CASES),
        "raw_case_backfill": tables.case_backfill(),
    }
    return union_labelled("batch_name", batches).withColumnsRenamed(CASES.stored_names)


def export_fallback_csv(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Export the stored facts as CSV in each feed's raw schema, for use as a fallback source.

    Each feed is written to its own folder in ``output``. Returns the records read back from CSV.
    """
    star_schema = open_store(spark, store)
    output = output or create_scratch_folder(spark, "fallback")

    def export_feed(feed: Feed) -> DataFrame:
        path = write_feed_csv(star_schema.reported(feed), feed, output)
        return read_feed_csv(spark, path, feed).select(feed.fields)

    jobs = {feed.name: partial(export_feed, feed) for feed in FEEDS}
    return union_labelled("feed", run_concurrently(spark, jobs))
