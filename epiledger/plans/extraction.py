"""Extract raw records from paginated sources and fallback files, and monitor those sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    replace,
    substr,
    try_element_at,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, FEEDS, VAX_STATE
from epiledger.functions.text import readable_date, readable_number
from epiledger.sources.csv_text import csv_record_count
from epiledger.sources.extraction import (
    extract,
    extract_live,
    fallback_records,
    nullify_other_feed_fields,
)
from epiledger.sources.landing import Landing
from epiledger.sources.pages import (
    JSON_STRING_PATTERN,
    summarize_pages,
    parse_pages,
    get_pagination_outcomes,
    get_reachable_pages,
)
from epiledger.storage import write_table


def extract_feeds(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Extract each source's raw records from its pages, using its fallback file on any failure."""
    tables = Landing(spark, landing)
    return extract(tables.sources(), tables.pages(), output).records


def extract_live_api(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    url_pattern: str | None = None,
) -> DataFrame:
    """Extract each source's raw records from its live API, using its fallback file on any failure.

    The endpoint is the ``url`` in the sources table, defaulting to ``url_pattern`` with
    ``{source_id}`` and ``{feed}`` substituted. If neither is set, the fallback is used directly.
    Requests use a page size of 50,000 records and a 30-second timeout.
    """
    default_url = lit(url_pattern).cast("string")
    for name in ("source_id", "feed"):
        default_url = replace(default_url, lit(f"{{{name}}}"), col(name).cast("string"))
    sources = (
        Landing(spark, landing)
        .endpoints()
        .withColumn("url", coalesce("url", default_url))
    )
    return extract_live(sources, output).records


def extract_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Report each source's origin (API or fallback file), the reason for it and the record count.

    ``good_pages`` and ``page_records`` show pagination progress, even if the pages were discarded.
    """
    tables = Landing(spark, landing)
    sources = tables.sources()
    page_summaries = write_table(summarize_pages(tables.pages()), "page_sizes")
    outcomes = get_pagination_outcomes(
        sources, get_reachable_pages(sources, page_summaries)
    )
    csv_counts = sources.select(
        "source_id", csv_record_count(col("fallback_csv")).alias("lines")
    )
    record_count = when(col("origin") == "api", col("page_records")).otherwise(
        col("lines")
    )
    return (
        outcomes.join(csv_counts, "source_id")
        .withColumn("record_count", record_count)
        .drop("lines")
    )


def extract_offline_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each fallback CSV using its own header and cast the fields, as an offline run does.

    No validation is applied yet: duplicates, invalid keys and negative measures are retained.
    """
    records = nullify_other_feed_fields(
        fallback_records(Landing(spark, landing).sources())
    )
    measure_fields = {**CASES.measure_fields, **VAX_STATE.measure_fields}
    return records.select(
        "source_id",
        "feed",
        "position",
        coalesce(CASES.code_field, VAX_STATE.code_field).alias(CODE),
        readable_date(coalesce(CASES.date_field, VAX_STATE.date_field)).alias(DATE),
        *(
            readable_number(col(field)).alias(name)
            for field, name in measure_fields.items()
        ),
    )


def page_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Detect schema drift in paginated sources: added, missing or non-string fields.

    Covers every parseable, non-empty page, including pages that pagination never reaches.
    """
    tables = Landing(spark, landing)
    field_usage = write_table(
        _count_field_usage(tables.pages(), tables.sources()), "field_usage"
    )
    feed_fields = coalesce(*(when(col("feed") == f.name, lit(f.fields)) for f in FEEDS))
    feed_totals = field_usage.filter(isnull("field_name")).select(
        "feed", col("records_with").alias("records"), col("pages_with").alias("pages")
    )
    expected_fields = feed_totals.select(
        "feed", explode(feed_fields).alias("field_name")
    )
    return (
        field_usage.filter(isnotnull("field_name"))
        .join(expected_fields, ["feed", "field_name"], "full")
        .fillna(0)
        .join(feed_totals, "feed")
        .select(
            "feed",
            "field_name",
            array_contains(feed_fields, col("field_name")).alias("is_expected"),
            "records_with",
            (col("records") - col("records_with")).alias("records_without"),
            "null_values",
            "non_text_values",
            (col("pages") - col("pages_with")).alias("pages_without"),
        )
    )


def _count_field_usage(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key per feed. A null ``field_name`` marks feed totals."""
    # All values are parsed as strings, so prefix keys and JSON strings with "#" to identify them.
    prefixed_pages = pages.withColumn(
        "body", regexp_replace("body", JSON_STRING_PATTERN, '"#$1"')
    )
    keys = array_append(array_distinct(map_keys("record")), lit(None).cast("string"))
    count_columns = ("records_with", "null_values", "non_text_values")
    return (
        parse_pages(prefixed_pages, "map<string, string>")
        .select("source_id", "page_id", explode_outer("records").alias("record"))
        .select("*", explode(keys).alias("key"))
        .withColumn("value", try_element_at("record", "key"))
        .groupBy("source_id", "page_id", substr("key", lit(2)).alias("field_name"))
        .agg(
            count("*").alias("records_with"),
            count_if(isnull("value")).alias("null_values"),
            count_if(~col("value").startswith("#")).alias("non_text_values"),
        )
        .groupBy("source_id", "field_name")
        .agg(
            count("*").alias("pages_with"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .join(sources, "source_id")
        .groupBy("feed", "field_name")
        .agg(*(F.sum(name).alias(name) for name in ("pages_with", *count_columns)))
    )
