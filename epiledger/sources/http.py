"""Fetch pages from live endpoints on the executors.

Page counts are not known in advance, so pages are requested in batches of increasing size until
every source returns a partial, failed or duplicate page. Each batch is parsed and written to
Parquet as it arrives, so downstream task retries read the saved responses instead of refetching.
"""

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    sequence,
    when,
    xxhash64,
)

from epiledger.feeds import FEEDS, Feed
from epiledger.session import register_module_by_value
from epiledger.sources.pages import is_full_page, page_sizes, explode_pages
from epiledger.storage import create_scratch_folder

register_module_by_value(__name__)

PAGE_LIMIT = 50_000
TIMEOUT_SECONDS = 30.0

# Takes a URL and a timeout and returns (status, body); both are None if there is no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

_SOURCE_COLUMNS = ("source_id", "feed", "url", "page_limit")
_BATCH_GROWTH_FACTOR = 4


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Request one page. Failures are returned, not raised, so they can trigger the fallback."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_pages(
    sources_df: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    max_connections: int | None = None,
    max_batch_size: int = 1024,
) -> DataFrame:
    """Fetch all pages of each source and return the saved responses, exploded into records.

    An endpoint that ignores the offset would paginate forever, so fetching stops once a source
    returns the same full page twice. Its pagination then fails at the first unrequested page.

    Args:
        sources_df: One row per source, with ``source_id``, ``feed``, ``url`` and ``page_limit``.
        transport: Makes one request; replace it to add credentials or retries.
        timeout: Seconds to wait for a response.
        max_connections: Maximum number of concurrent requests; defaults to one per core.
        max_batch_size: Maximum pages to request per source before checking for the last page.
    """
    spark = sources_df.sparkSession
    responses_dir = create_scratch_folder(spark, "responses")
    max_connections = max_connections or spark.sparkContext.defaultParallelism
    active_df = endpoints_df = sources_df.select(*_SOURCE_COLUMNS)
    first_page = 0
    batch_size = min(_BATCH_GROWTH_FACTOR, max_batch_size)
    while True:
        requests_df = _build_requests(active_df, first_page, batch_size).repartition(
            max_connections, "request"
        )
        responses_df = _fetch(requests_df, transport, timeout)
        pages_df = responses_df.select(
            "source_id", "page_offset", "http_status", "body"
        )
        exploded_df = explode_pages(pages_df.withColumn("digest", xxhash64("body")))
        exploded_df.write.parquet(f"{responses_dir}/first_page={first_page}")
        saved_df = spark.read.schema(exploded_df.schema).parquet(responses_dir)
        active_df = _filter_active_endpoints(endpoints_df, page_sizes(saved_df))
        if active_df.isEmpty():
            return saved_df
        first_page = first_page + batch_size
        batch_size = min(batch_size * _BATCH_GROWTH_FACTOR, max_batch_size)


def _build_requests(sources_df: DataFrame, first_page: int, pages: int) -> DataFrame:
    page_no = explode(sequence(lit(first_page), lit(first_page + pages - 1)))
    return (
        sources_df.withColumn("page_no", page_no)
        .withColumn("page_offset", col("page_no").cast("bigint") * col("page_limit"))
        .select(*_SOURCE_COLUMNS, "page_offset", _request_url().alias("request"))
    )


def _request_url() -> Column:
    query_params = coalesce(
        *(when(col("feed") == feed.name, _build_query_params(feed)) for feed in FEEDS)
    )
    separator = when(col("url").contains("?"), "&").otherwise("?")
    return format_string(
        "%s%s%s&$limit=%d&$offset=%d",
        "url",
        separator,
        query_params,
        "page_limit",
        "page_offset",
    )


def _build_query_params(feed: Feed) -> str:
    """Select the feed's fields by date descending; other fields break ties for stable paging."""
    order_by = [f"{feed.date_field} DESC", *feed.fields[1:]]
    parameters = {"$select": ",".join(feed.fields), "$order": ",".join(order_by)}
    return urlencode(parameters, safe="$,", quote_via=quote)


def _fetch(requests_df: DataFrame, transport: Transport, timeout: float) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["request"].to_pylist()):
                status, body = transport(url, timeout)
                yield (
                    batch.slice(row_index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    return requests_df.mapInArrow(
        fetch_partition, f"{requests_df.schema.toDDL()}, http_status int, body string"
    )


def _filter_active_endpoints(
    endpoints_df: DataFrame, page_sizes_df: DataFrame
) -> DataFrame:
    all_pages_distinct = count_distinct("digest") == count("*")
    return (
        page_sizes_df.join(endpoints_df, "source_id")
        .groupBy(*_SOURCE_COLUMNS)
        .agg((bool_and(is_full_page()) & all_pages_distinct).alias("goes_on"))
        .filter("goes_on")
        .drop("goes_on")
    )
