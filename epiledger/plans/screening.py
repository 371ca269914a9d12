"""Header validation and cleaning for CSV files from portals with inconsistent schemas."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    map_entries,
    nullif,
    transform,
    when,
)

from epiledger.feeds import CODE, DATE, FEEDS, Feed
from epiledger.operators.cleaning import clean_feed
from epiledger.operators.shaping import union_by_name, union_labelled
from epiledger.sources.csv_text import csv_header, parse_csv_records
from epiledger.sources.landing import Landing
from epiledger.storage import write_table

log = logging.getLogger(__name__)

_FILE_ORDER = ("source_id", "position")


def screen_and_clean_files(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Clean each feed's fallback files as one batch, rejecting files missing a required column.

    Loading such a file would erase stored totals. It produces one 'refused' row listing its
    ``missing_columns``, also written to ``output/refused_files``. Each 'cleaned' row identifies the
    source record retained after deduplication and lists its unrecognised fields in
    ``extra_fields`` as semicolon-separated name=value pairs.
    """
    tables = Landing(spark, landing)
    files = tables.sources().withColumn("missing_columns", _missing_columns())
    has_required_columns = col("missing_columns") == ""
    rejected = files.filter(~has_required_columns).select(
        "source_id", "feed", "missing_columns"
    )
    rejected = write_table(rejected, "refused_files", output)
    for feed, missing, count in (
        rejected.groupBy("feed", "missing_columns").count().collect()
    ):
        log.warning("%s: %d files were refused for lack of %s", feed, count, missing)

    accepted = files.filter(has_required_columns)
    cleaned = union_by_name(
        _clean_feed_files(accepted, feed, tables.locations()) for feed in FEEDS
    )
    rows = union_labelled("status", {"cleaned": cleaned, "refused": rejected})
    leading_cols = [
        *_FILE_ORDER,
        "feed",
        "status",
        "missing_columns",
        CODE,
        DATE,
        "population",
    ]
    metric_cols = rows.drop(*leading_cols, "other_fields").columns
    return rows.select(
        *leading_cols,
        *metric_cols,
        _format_field_pairs("other_fields").alias("extra_fields")
    )


def _missing_columns() -> Column:
    required = (
        when(col("feed") == f.name, lit(sorted(f.required_fields))) for f in FEEDS
    )
    missing = array_except(coalesce(*required), csv_header(col("fallback_csv")))
    return array_join(missing, ",")


def _clean_feed_files(files: DataFrame, feed: Feed, locations: DataFrame) -> DataFrame:
    feed_files = files.filter(col("feed") == feed.name).select(
        "source_id", "fallback_csv"
    )
    records = parse_csv_records(
        feed_files, "fallback_csv", feed.fields, keep_others=True
    )
    cleaned = clean_feed(
        records, feed, locations, _FILE_ORDER, [*_FILE_ORDER, "other_fields"]
    )
    return cleaned.withColumn("feed", lit(feed.name))


def _format_field_pairs(map_col: str) -> Column:
    pairs = transform(
        map_entries(map_col), lambda kv: concat_ws("=", kv["key"], kv["value"])
    )
    return nullif(array_join(pairs, ";"), lit(""))
