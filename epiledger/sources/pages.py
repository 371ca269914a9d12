"""Parse saved responses from paginated JSON sources.

A sequential client would start at offset 0 and advance until a page is partial or fails. This
module evaluates the same pagination for all sources at once: a page is reachable if and only if
every preceding page is full, which is checked with a running count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_replace,
    when,
    xxhash64,
)

from epiledger.feeds import RAW_FIELDS
from epiledger.operators.blocks import with_exclusive_prefix_sums

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches the start of numbers that Spark would reformat, such as 1.50 to 1.5.
_LOSSY_NUMBER_LOOKAHEAD = r"(?=-0|-?\d++[.eE])"


def string_record_type(fields: Sequence[str]) -> str:
    """Return a DDL struct type that reads the given JSON fields, even numeric ones, as strings."""
    return f"struct<{', '.join(f'`{name}`: string' for name in fields)}>"


def parse_pages(pages_df: DataFrame, record_type: str) -> DataFrame:
    """Add each response's parsed ``records``, or its ``failure`` reason.

    The reason is 'no_response', 'http_error' or 'bad_body' (not a JSON array of objects).
    """
    # from_json accepts a single object as an array and ignores text after the closing bracket.
    # To catch both, wrap the body between two sentinel keys derived from its own hash, which it
    # cannot contain. If exactly those keys are parsed back, the body was one complete JSON value.
    start_key = xxhash64("body").cast("string")
    end_key = concat(start_key, lit("."))
    json_parts = [
        lit('{"page":{"'),
        start_key,
        lit('":'),
        _quote_lossy_numbers(col("body")),
    ]
    envelope = from_json(
        concat(*json_parts, lit(',"'), end_key, lit('":[]}}')),
        f"page map<string, array<{record_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    records = get(map_values("envelope.page"), 0)
    is_valid = (
        (map_keys("envelope.page") == array(start_key, end_key))
        & isnull("envelope.corrupt")
        & forall(records, isnotnull)
    )
    failure = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") >= 400, "http_error")
        .when(~is_valid.eqNullSafe(True), "bad_body")
    )
    return (
        pages_df.withColumn("envelope", envelope)
        .withColumn("failure", failure)
        .withColumn("records", when(isnull("failure"), records))
        .drop("envelope")
    )


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Replace each response's body with its ``failure`` or its ``record_count``."""
    parsed_df = parse_pages(pages_df, "struct<>")
    return parsed_df.withColumn("record_count", array_size("records")).drop(
        "body", "records"
    )


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with ``record_count``, ``place`` and raw fields.

    ``place`` is the index within the page. A response with no records keeps one row with it null.
    """
    return (
        parse_pages(pages_df, string_record_type(RAW_FIELDS))
        .withColumn("record_count", array_size("records"))
        .select("*", posexplode_outer("records").alias("place", "record"))
        .select(
            *pages_df.drop("body").columns,
            "failure",
            "record_count",
            "place",
            "record.*",
        )
    )


def page_sizes(exploded_df: DataFrame) -> DataFrame:
    """Reduce exploded responses to one row per page, with its record count."""
    return exploded_df.filter("place IS NULL OR place = 0").drop("place", *RAW_FIELDS)


def is_full_page() -> Column:
    return (col("record_count") >= col("page_limit")).eqNullSafe(True)


def get_reachable_pages(sources_df: DataFrame, page_sizes_df: DataFrame) -> DataFrame:
    """Filter a materialized table of page sizes to reachable pages and add ``records_before``."""
    numbered_df = (
        page_sizes_df.join(sources_df.select("source_id", "page_limit"), "source_id")
        .withColumn("page_no", expr("page_offset div page_limit"))
        .filter("page_no >= 0 AND page_no * page_limit = page_offset")
    )
    sum_inputs = {
        "full_before": is_full_page().cast("int"),
        "records_before": col("record_count"),
    }
    prefix_sums_df = with_exclusive_prefix_sums(
        numbered_df, "source_id", "page_no", sum_inputs
    )
    return prefix_sums_df.filter(col("full_before") == col("page_no"))


def get_pagination_outcomes(
    sources_df: DataFrame, reachable_pages_df: DataFrame
) -> DataFrame:
    """Return each source's pagination outcome and the resulting ``origin`` of its records."""
    is_successful = isnull("failure")
    source_stats_df = reachable_pages_df.groupBy("source_id").agg(
        F.max("failure").alias("page_failure"),
        bool_or(is_successful & ~is_full_page()).alias("is_finished"),
        count_if(is_successful).alias("good_pages"),
        F.sum("record_count").alias("page_records"),
    )
    has_failed = ~col("is_finished").eqNullSafe(True)
    return (
        sources_df.join(source_stats_df, "source_id", "left")
        .fillna(0, ["good_pages", "page_records"])
        .select(
            "source_id",
            "feed",
            when(has_failed, "fallback").otherwise("api").alias("origin"),
            when(has_failed, coalesce("page_failure", lit("missing_page"))).alias(
                "failure"
            ),
            when(has_failed, col("good_pages") * col("page_limit")).alias(
                "failed_offset"
            ),
            "good_pages",
            "page_records",
        )
    )


def page_records(exploded_df: DataFrame, reachable_pages_df: DataFrame) -> DataFrame:
    """Return records from reachable pages, numbered per source. The pages must include ``feed``."""
    join_keys = ["source_id", "page_offset"]
    return (
        exploded_df.filter(isnotnull("place"))
        .select(*join_keys, "place", *RAW_FIELDS)
        .join(
            reachable_pages_df.select(*join_keys, "feed", "records_before"), join_keys
        )
        .withColumn("position", col("records_before") + col("place"))
        .select("source_id", "feed", "position", *RAW_FIELDS)
    )


def _quote_lossy_numbers(body: Column) -> Column:
    """Quote JSON numbers that parsing would reformat, leaving existing strings unchanged."""
    token_pattern = rf"{JSON_STRING_PATTERN}|(?<=:){_WHITESPACE_PATTERN}{_LOSSY_NUMBER_LOOKAHEAD}({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}])"
    may_need_quoting = body.rlike(
        rf'"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_LOSSY_NUMBER_LOOKAHEAD}'
    )
    return when(
        may_need_quoting, regexp_replace(body, token_pattern, '"$1$2"')
    ).otherwise(body)
