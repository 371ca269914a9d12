"""Parse, validate and deduplicate raw submissions.

A feed can be heavily skewed towards one location, and a report can be resubmitted any number of
times. Jobs therefore reduce submissions per report first, which Spark does both before and after
the shuffle, and join to the locations table afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, max_by, when

from epiledger.feeds import CODE, DATE, Feed
from epiledger.functions.measures import null_if_negative
from epiledger.functions.text import readable_date, readable_number
from epiledger.operators.ranking import top_per_group

# The columns that order submissions by arrival.
ARRIVAL_ORDER = ("seq",)


class MissingColumnsError(ValueError):
    """Raised when a delivery is missing columns required for cleaning."""


def require_columns(
    raw_df: DataFrame, feed: Feed, required_cols: Sequence[str]
) -> None:
    existing_cols = raw_df.columns
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"Feed '{feed.name}' lacks {missing_cols}; it has {existing_cols}."
        )


def get_present_measures(df: DataFrame, feed: Feed) -> list[str]:
    existing_cols = df.columns
    return [name for name in feed.measures if name in existing_cols]


def with_typed_fields(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's parsed fields under their stored names, alongside the raw string columns."""
    require_columns(raw_df, feed, feed.required_fields)
    existing_cols = raw_df.columns
    typed_cols = {DATE: readable_date(col(feed.date_field), feed.date_format)}
    if feed.code_field:
        typed_cols[CODE] = col(feed.code_field)
    for field, name in feed.measure_fields.items():
        if field in existing_cols:
            typed_cols[name] = readable_number(col(field))
    return raw_df.withColumns(typed_cols)


def nullify_negative_measures(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Set negative measures to null, as they are sentinel values or corrections, not counts."""
    return typed_df.withColumns(
        {
            name: null_if_negative(col(name))
            for name in get_present_measures(typed_df, feed)
        }
    )


def get_valid_submissions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed, drop rows with a null key and set negative measures to null."""
    # The explode blocks filter pushdown, which would otherwise parse every date twice.
    typed_df = with_typed_fields(raw_df, feed).withColumn(DATE, explode(array(DATE)))
    return nullify_negative_measures(typed_df.filter(has_key(feed)), feed)


def has_key(feed: Feed) -> Column:
    has_date = col(DATE).isNotNull()
    return has_date & col(CODE).isNotNull() if feed.code_field else has_date


def negative_count(feed: Feed) -> Column:
    """Count the negative measures in a typed row."""
    return sum(when(col(name) < 0, 1).otherwise(0) for name in feed.measures)


def rejection_reason(feed: Feed) -> Column:
    """Return the rejection reason for a typed row with ``is_allowed``, or null if it is valid."""
    reason = when(col(DATE).isNull(), "bad_date")
    if not feed.code_field:
        return reason
    return reason.when(col(CODE).isNull(), "null_code").when(
        ~col("is_allowed"), "unknown_code"
    )


def get_recent_submissions(
    submissions: DataFrame,
    feed: Feed,
    order: Sequence[str] = ARRIVAL_ORDER,
    extra_columns: Sequence[str] = (),
    hot_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Prune each report to the submissions that can affect the cleaned series.

    Imputation looks back at most ``fill_limit`` rows from a day's latest submission, so dropping
    older ones does not change the result. It bounds a series' size by its number of days,
    however often the location submits. If ``hot_codes`` is given, all other series are already
    small and pass through without a sort or a shuffle.
    """
    measures = get_present_measures(submissions, feed)
    projected_df = submissions.select(
        *dict.fromkeys([*feed.keys, *order, *measures, *extra_columns])
    )
    newest_first = [desc(name) for name in order]
    is_hot = lit(True) if hot_codes is None else col(CODE).isin(list(hot_codes))
    latest_df = top_per_group(
        projected_df.filter(is_hot), feed.keys, newest_first, feed.fill_limit + 1
    )
    return latest_df.drop("place").union(projected_df.filter(~is_hot))


def deduplicate_submissions(submissions: DataFrame, feed: Feed) -> DataFrame:
    """Keep the submission with the highest ``seq`` for each report, including its null values."""
    return submissions.groupBy(*feed.keys).agg(
        *(
            max_by(name, "seq").alias(name)
            for name in get_present_measures(submissions, feed)
        ),
        F.max("seq").alias("seq"),
    )
