"""Read and write feeds as CSV files with a header row, using the raw feed schema."""

import re
from collections import defaultdict
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    when,
    xxhash64,
)

from epiledger.feeds import CODE, DATE, Feed
from epiledger.functions.text import feed_date_text, whole_number_text
from epiledger.operators.shaping import align_to_schema, union_by_name
from epiledger.operators.submissions import MissingColumnsError

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feed_csv(facts: DataFrame, feed: Feed, root: str) -> str:
    """Write stored facts to ``root/<feed>``, overwriting any previous export; return the path."""
    text_cols = {name: whole_number_text(col(name)) for name in feed.measures}
    text_cols |= {DATE: feed_date_text(col(DATE)), CODE: col(CODE)}
    raw = facts.select(
        *(text_cols[name].alias(field) for field, name in feed.stored_names.items())
    )
    path = f"{root}/{feed.name}"
    raw.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_feed_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's fields as strings from a file or folder, using each file's own header.

    Sorting by ``split`` and ``position`` orders records by file name and line; neither column is
    consecutive. A large file is split across tasks unless it has line breaks inside quoted fields.

    Raises:
        MissingColumnsError: If no header is found, or a header lacks a key or cumulative column.
    """
    files = _describe_files(spark, path)
    if not files:
        raise MissingColumnsError(f"Feed '{feed.name}' has no header in {path}.")
    file_groups = defaultdict(list)
    for file in files:
        file_groups[file.header, file.is_multiline].append(unquote(file.path))
    records = union_by_name(
        _read_file_group(spark, paths, feed, is_multiline)
        for (_, is_multiline), paths in file_groups.items()
    )
    # The offset lookup has one row per file, so it is no larger than Spark's own file listing.
    sizes = [file.size for file in files[:-1]]
    offsets = {
        "path": [file.path for file in files],
        "start": list(accumulate(sizes, initial=0)),
    }
    return records.join(
        broadcast(spark.createDataFrame(pa.table(offsets))), "path"
    ).select((col("start") + col("split")).alias("split"), "position", *feed.fields)


def _describe_files(spark: SparkSession, path: str) -> list[Row]:
    """Return each file's path, size, header hash and multiline flag, sorted by path."""
    line = col("value")
    is_header_candidate = (col("_metadata.file_block_start") == 0) & (line != "")
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size"),
        when(is_header_candidate, monotonically_increasing_id()).alias("place"),
        line,
    )
    files = lines.groupBy("path", "size").agg(
        min_by(xxhash64(line), "place").alias("header"),
        bool_or(regexp_count(line, lit('"')) % 2 == 1).alias("is_multiline"),
    )
    return sorted(files.collect())


def _read_file_group(
    spark: SparkSession, paths: list[str], feed: Feed, is_multiline: bool
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=is_multiline)
    records = reader.csv([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths])
    if missing := [
        name for name in feed.required_fields if name not in records.columns
    ]:
        raise MissingColumnsError(f"Feed '{feed.name}' lacks {missing} in {paths[0]}.")
    with_metadata = records.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        *(name for name in feed.fields if name in records.columns),
    )
    metadata_schema = {"path": "string", "split": "bigint", "position": "bigint"}
    return align_to_schema(
        with_metadata, metadata_schema | dict.fromkeys(feed.fields, "string")
    )
