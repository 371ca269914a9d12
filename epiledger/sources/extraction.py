"""Extract raw records from paginated sources, using a fallback file when pagination fails."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from epiledger.feeds import FEEDS, RAW_FIELDS, Feed
from epiledger.operators.shaping import union_by_name, union_labelled
from epiledger.sources.csv_files import read_feed_csv
from epiledger.sources.csv_text import parse_csv_records
from epiledger.sources.http import PAGE_LIMIT, Transport, http_get, fetch_pages
from epiledger.sources.landing import SOURCES_SCHEMA
from epiledger.sources.pages import (
    page_records,
    page_sizes,
    explode_pages,
    get_pagination_outcomes,
    get_reachable_pages,
)
from epiledger.storage import create_scratch_folder, write_table

log = logging.getLogger(__name__)

# Sort columns used as a proxy for the arrival order of extracted records. Only files on disk
# have more than one split.
READING_ORDER = ("source_id", "split", "position")


class FeedUnavailableError(RuntimeError):
    """Raised when a feed cannot be read from either its endpoint or a fallback."""


@dataclass(frozen=True)
class Extraction:
    """Extraction result: a manifest of each source's origin and failure, and all feeds' records."""

    manifest: DataFrame
    landed: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.landed.drop("split")

    def raw(self, feed: Feed) -> DataFrame:
        """Read one feed's partition, preserving the schema even if it has no records."""
        return self.landed.filter(col("feed") == feed.name).select(
            *READING_ORDER, *feed.fields
        )


def nullify_other_feed_fields(records_df: DataFrame) -> DataFrame:
    """Set raw fields that do not belong to the record's feed to null."""
    feeds_by_field = {
        name: [feed.name for feed in FEEDS if name in feed.fields]
        for name in RAW_FIELDS
    }
    return records_df.withColumns(
        {
            name: when(col("feed").isin(feeds), col(name))
            for name, feeds in feeds_by_field.items()
        }
    )


def fallback_records(sources: DataFrame) -> DataFrame:
    """Parse the records in each source's ``fallback_csv`` column."""
    files_df = sources.select("source_id", "feed", "fallback_csv")
    return parse_csv_records(files_df, "fallback_csv", RAW_FIELDS)


def extract(
    sources: DataFrame, pages_df: DataFrame, output: str | None = None
) -> Extraction:
    """Write all records to ``output/records/feed=<name>`` and the manifest to ``output/manifest``.

    If pagination fails on any page, only the source's fallback file is used. Pages and fallback
    are snapshots taken at different times, so they are never mixed.
    """
    return _land_sources(
        sources, write_table(explode_pages(pages_df), "pages"), output, fallback_records
    )


def extract_live(
    sources: DataFrame,
    output: str | None = None,
    transport: Transport = http_get,
    read_fallback: Callable[[DataFrame], DataFrame] = fallback_records,
) -> Extraction:
    """Fetch each source from its ``url`` and write its raw records.

    Each request asks for 50,000 records. If the first page has exactly the source's ``page_limit``
    instead, the endpoint caps its page size and is fetched again with that limit. A source without
    a URL uses its fallback directly.
    """
    sized_sources_df = sources.withColumn("page_limit", lit(PAGE_LIMIT))
    exploded_df = fetch_pages(sized_sources_df.filter(isnotnull("url")), transport)
    first_pages_df = page_sizes(exploded_df).filter(
        f"page_offset = 0 AND record_count < {PAGE_LIMIT}"
    )
    observed_limits_df = first_pages_df.select(
        "source_id", col("record_count").alias("page_limit")
    )
    capped_df = sources.join(
        observed_limits_df, observed_limits_df.columns, "left_semi"
    )
    if not capped_df.isEmpty():
        sized_sources_df = sized_sources_df.join(
            capped_df, "source_id", "left_anti"
        ).unionByName(capped_df)
        refetched_df = fetch_pages(capped_df, transport)
        exploded_df = exploded_df.join(capped_df, "source_id", "left_anti").unionByName(
            refetched_df
        )
    return _land_sources(sized_sources_df, exploded_df, output, read_fallback)


def extract_endpoints(
    spark: SparkSession,
    urls: Mapping[Feed, str],
    fallback_paths: Mapping[Feed, str],
    output: str | None = None,
    transport: Transport = http_get,
) -> Extraction:
    """Extract one endpoint per feed, falling back to the feed's CSV files on failure.

    Raises:
        FeedUnavailableError: If an endpoint fails and its feed has no fallback.
        MissingColumnsError: If a required fallback file lacks a key or cumulative column.
    """

    def read_fallback_files(failed_sources_df: DataFrame) -> DataFrame:
        fallback_dfs = [fallback_records(failed_sources_df)]
        for source in failed_sources_df.take(len(FEEDS)):
            feed = FEEDS[source.source_id]
            if feed not in fallback_paths:
                raise FeedUnavailableError(
                    f"Feed '{feed.name}' failed and has no fallback."
                )
            source_columns = {
                "source_id": lit(source.source_id),
                "feed": lit(feed.name),
            }
            fallback_dfs.append(
                read_feed_csv(spark, fallback_paths[feed], feed).withColumns(
                    source_columns
                )
            )
        return union_by_name(fallback_dfs)

    rows = [
        (i, feed.name, PAGE_LIMIT, None, urls.get(feed)) for i, feed in enumerate(FEEDS)
    ]
    sources = spark.createDataFrame(rows, f"{SOURCES_SCHEMA}, url string")
    return extract_live(sources, output, transport, read_fallback_files)


def _land_sources(
    sources: DataFrame,
    exploded_df: DataFrame,
    output: str | None,
    read_fallback: Callable[[DataFrame], DataFrame],
) -> Extraction:
    spark = sources.sparkSession
    output = output or create_scratch_folder(spark, "extraction")
    reachable_pages_df = write_table(
        get_reachable_pages(sources, page_sizes(exploded_df)), "walked_pages"
    )
    manifest_df = write_table(
        get_pagination_outcomes(sources, reachable_pages_df), "manifest", output
    )
    api_sources_df = manifest_df.filter(col("origin") == "api").select(
        "source_id", "feed"
    )
    api_records_df = page_records(
        exploded_df, reachable_pages_df.join(api_sources_df, "source_id")
    )
    records_by_origin = {
        "api": api_records_df.withColumn("split", lit(0).cast("bigint")),
        "fallback": read_fallback(
            sources.join(api_sources_df, "source_id", "left_anti")
        ),
    }
    columns = ["source_id", "feed", "origin", "split", "position", *RAW_FIELDS]
    records_df = (
        nullify_other_feed_fields(union_labelled("origin", records_by_origin))
        .fillna(0, "split")
        .select(columns)
    )
    records_df.write.mode("overwrite").partitionBy("feed").parquet(f"{output}/records")
    _log_origins(manifest_df, f"{output}/manifest")
    landed_df = spark.read.schema(records_df.schema).parquet(f"{output}/records")
    return Extraction(manifest_df, landed_df.select(columns))


def _log_origins(manifest_df: DataFrame, path: str) -> None:
    """Log source counts by feed and outcome; individual sources are listed in the manifest."""
    for feed, failure, count in (
        manifest_df.groupBy("feed", "failure").count().collect()
    ):
        if failure:
            log.warning(
                "%s: %d sources fell back after %s, see %s", feed, count, failure, path
            )
        else:
            log.info("%s: %d sources were read from their pages", feed, count)
