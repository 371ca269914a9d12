"""Calendar arithmetic on dates and timezone-naive arrival timestamps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    expr,
    lit,
    substring,
    trunc,
)

from epiledger.feeds import DATE

# A report is late if it arrives more than this many days after its report date.
LATE_AFTER_DAYS = 7


def month_start(date_col: Column | str = DATE) -> Column:
    return trunc(date_col, "month")


def week_start(date_col: Column | str = DATE) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_label(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date_col.cast("string"), 1, 7)


def arrival_day() -> Column:
    return col("received_at").cast("date")


def arrived_before(cutoff_date: date) -> Column:
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")


def days_to_arrive() -> Column:
    """Count the calendar days from a submission's report date to its arrival."""
    return datediff(arrival_day(), DATE)


def in_date_range(start: date | Column | None, end: date | Column | None) -> Column:
    """Check whether the report date is in an inclusive range; None leaves that end unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(DATE) >= start
    if end is not None:
        condition &= col(DATE) <= end
    return condition


def collect_days(date_col: Column) -> Column:
    """Collect the distinct dates as strings for ``is_in_days``.

    As a Python date, a mistyped year such as 0202 could not be passed back to Spark.
    """
    return collect_set(date_col).cast("array<string>")


def is_in_days(date_col: str, days: Sequence[str]) -> Column:
    """Match a date column against YYYY-MM-DD strings, with support for predicate pushdown.

    A pushed-down date shifts if it is one of the ten skipped by the 1582 Gregorian cutover. Dates
    are therefore compared as epoch days, and only a range with a ten-day margin is pushed down.
    """
    if not days:
        return lit(False)
    epoch_days_sql = ", ".join(f"unix_date(DATE '{day}')" for day in days)
    range_sql = f"`{date_col}` BETWEEN DATE '{min(days)}' - 10 AND DATE '{max(days)}'"
    return expr(f"{range_sql} AND unix_date(`{date_col}`) IN ({epoch_days_sql})")
