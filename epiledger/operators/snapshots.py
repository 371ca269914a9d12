"""Point-in-time lookups on fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct

from epiledger.feeds import CODE, DATE
from epiledger.functions.series import date_ordered_window, cumulative_window


def earliest_date(facts: DataFrame) -> Column:
    """Return the table's earliest report date as a scalar subquery."""
    return facts.agg(F.min(DATE)).scalar()


def latest_date(facts: DataFrame) -> Column:
    """Return the table's latest report date as a scalar subquery."""
    return facts.agg(F.max(DATE)).scalar()


def filter_to_latest_date(facts: DataFrame) -> DataFrame:
    """Keep rows for the table's latest date; locations with no report that day are omitted."""
    return facts.filter(col(DATE) == latest_date(facts))


def join_as_of(
    df: DataFrame, history: DataFrame, value_cols: Sequence[str], output_col: str
) -> DataFrame:
    """As-of join each row to its location's latest history row dated on or before it.

    The match is a struct of its report date and values, or null if there is none. Both sides are
    unioned and sorted once, which avoids the row explosion of a range join.
    """
    lookup_df = history.select(CODE, DATE, struct(DATE, *value_cols).alias(output_col))
    combined_df = df.unionByName(lookup_df, allowMissingColumns=True).withColumn(
        "is_asking", col(output_col).isNull()
    )
    match = last(output_col, ignorenulls=True).over(
        cumulative_window(date_ordered_window(ties=["is_asking"]))
    )
    return (
        combined_df.withColumn(output_col, match).filter("is_asking").drop("is_asking")
    )
