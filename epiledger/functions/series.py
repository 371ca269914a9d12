"""Window expressions over daily time series.

Partitioning a window by location is safe only when partition size is bounded by the number of
dates. Stored facts have one row per location and day; raw submissions are unbounded and must go
through ``operators.submissions.get_recent_submissions`` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, last, struct, unix_date, when

from epiledger.feeds import CODE, DATE
from epiledger.functions.measures import clip_lower

# Window size for published rolling averages: one week when no dates are missing.
ROLLING_WINDOW_ROWS = 7


def date_ordered_window(
    keys: Sequence[str] = (CODE,), ties: Sequence[str] = ()
) -> WindowSpec:
    """Return a window partitioned by ``keys``, ordered by report date and then tie-breakers."""
    return Window.partitionBy(*keys).orderBy(DATE, *ties)


def trailing_days_window(days: int) -> WindowSpec:
    """Return a per-location window of ``days`` calendar days ending on the current row's date."""
    window = Window.partitionBy(CODE).orderBy(unix_date(DATE))
    return window.rangeBetween(1 - days, Window.currentRow)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def non_negative_diff(total_col: str, window: WindowSpec) -> Column:
    """Return a running total's increase since the previous row; a decrease counts as 0."""
    return clip_lower(col(total_col) - lag(total_col).over(window), 0)


def impute_daily(daily_col: str, total_col: str, window: WindowSpec) -> Column:
    """Fill a null daily value with the increase in its running total."""
    return coalesce(daily_col, non_negative_diff(total_col, window))


def forward_fill(value: Column | str, window: WindowSpec, limit: int) -> Column:
    """Fill a null with the last non-null value in the previous ``limit`` rows."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(-limit, Window.currentRow)
    )


def rolling_mean(
    value: Column | str, window: WindowSpec, num_rows: int = ROLLING_WINDOW_ROWS
) -> Column:
    """Average the non-null values in the last ``num_rows`` rows, regardless of date gaps."""
    return avg(value).over(window.rowsBetween(1 - num_rows, Window.currentRow))


def running_total(daily_col: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return F.sum(daily_col).over(cumulative_window(window))


def earliest_peak_date(value_col: str) -> Column:
    """Aggregate to the earliest report date on which the column reaches its maximum."""
    return F.min(when(col(value_col).isNotNull(), struct(-col(value_col), DATE)))[DATE]
