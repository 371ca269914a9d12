"""Data profiling counts and statistics, each computed in a single pass over a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    percentile,
    size,
    stddev_samp,
    struct,
    when,
)

from epiledger.feeds import CODE, Feed
from epiledger.functions.measures import percent, round_half_even
from epiledger.functions.text import is_negative_number
from epiledger.operators.locations import with_is_allowed
from epiledger.operators.shaping import structs_to_rows
from epiledger.operators.submissions import has_key, with_typed_fields

# A location is a hot key if it has more submissions than this.
HOT_SUBMISSIONS = 20_000
MAX_LISTED_CODES = 1000


def null_percentages(df: DataFrame) -> DataFrame:
    """List the columns whose null percentage, rounded to 1 decimal, is above 0."""
    row_count = count("*").alias("row_count")
    counts = {
        name: struct(row_count, count_if(isnull(name)).alias("null_count"))
        for name in df.columns
    }
    return (
        structs_to_rows(df, [], "column_name", counts)
        .withColumn("null_pct", round_half_even(percent("null_count", "row_count"), 1))
        .filter(col("null_pct") > 0)
    )


def summary_statistics(measure: str) -> dict[str, Column]:
    """Return the aggregates that summarise a measure's non-null values.

    The quartiles are exact, so groups must be bounded in size, such as one location's daily rows.
    """
    quartiles = percentile(measure, [0.25, 0.5, 0.75])
    return {
        "count": count(measure),
        "mean": avg(measure),
        "std": stddev_samp(measure),
        "min": F.min(measure),
        "25%": quartiles[0],
        "50%": quartiles[1],
        "75%": quartiles[2],
        "max": F.max(measure),
    }


def sum_or_zero(count_col: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(count_col), lit(0))


def audit_feed(
    raw_df: DataFrame,
    feed: Feed,
    locations: DataFrame | None = None,
    count_reports: bool = True,
) -> DataFrame:
    """Return a single row of validation metrics for a raw feed.

    ``rows_in`` is the sum of ``null_keys``, ``unknown_codes`` and ``accepted``. Among accepted
    rows, the ``negatives`` struct counts negative values per measure, and ``rows_out`` counts
    distinct reports. Only ``rows_out`` shuffles more than one row per code, so it is optional.
    If ``count_reports`` is false, ``hot_codes`` replaces it and lists the hot locations, allowed
    or not. It is null if there are too many to list or the feed has no codes.
    """
    fields = {
        field: name
        for field, name in feed.measure_fields.items()
        if field in raw_df.columns
    }
    counts_df = (
        with_typed_fields(raw_df, feed)
        .groupBy(
            *(feed.keys if count_reports else feed.series_keys),
            has_key(feed).alias("keyed"),
        )
        .agg(
            count("*").alias("submissions"),
            *(
                count_if(is_negative_number(col(field))).alias(field)
                for field in fields
            ),
        )
    )
    is_keyed = is_accepted = col("keyed")
    if feed.code_field:
        counts_df = with_is_allowed(counts_df, locations)
        is_accepted = is_keyed & col("is_allowed")

    def sum_if(count_col: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(count_col)))

    negative_counts = (
        sum_if(field, is_accepted).alias(name) for field, name in fields.items()
    )
    return counts_df.agg(
        sum_or_zero("submissions").alias("rows_in"),
        sum_if("submissions", ~is_keyed).alias("null_keys"),
        sum_if("submissions", is_keyed & ~is_accepted).alias("unknown_codes"),
        sum_if("submissions", is_accepted).alias("accepted"),
        struct(*negative_counts).alias("negatives"),
        count_if(is_accepted).alias("rows_out") if count_reports else _hot_codes(feed),
    )


def _hot_codes(feed: Feed) -> Column:
    codes = collect_set(when(col("submissions") > HOT_SUBMISSIONS, col(CODE)))
    codes_or_null = (
        when(size(codes) <= MAX_LISTED_CODES, codes) if feed.code_field else lit(None)
    )
    return codes_or_null.alias("hot_codes")
