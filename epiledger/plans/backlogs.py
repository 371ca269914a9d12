"""Detect and redistribute backlog dumps: weeks of a location's cases reported on a single day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from epiledger.feeds import CODE, DATE
from epiledger.functions.measures import array_median
from epiledger.functions.series import date_ordered_window
from epiledger.warehouse.store import open_store

BASELINE_WINDOW_ROWS = 14
SPIKE_MAD_THRESHOLD = 10.0


def backlog_spikes(
    spark: SparkSession,
    store: str,
    recent_rows: int = BASELINE_WINDOW_ROWS,
    deviations: float = SPIKE_MAD_THRESHOLD,
) -> DataFrame:
    """Return daily case counts far above a location's recent median, which distort its averages."""
    flagged_df = flag_spikes(open_store(spark, store).cases(), recent_rows, deviations)
    return flagged_df.filter(isnotnull("recent_median"))


def redistribute_backlogs(
    spark: SparkSession,
    store: str,
    recent_rows: int = BASELINE_WINDOW_ROWS,
    deviations: float = SPIKE_MAD_THRESHOLD,
) -> DataFrame:
    """Redistribute each spike's excess over the preceding reports, for trend analysis.

    A spike is reduced to the recent median, and the excess is split evenly across the reports
    used to compute that median. Each location's total is preserved.
    """
    following_window = date_ordered_window().rowsBetween(1, recent_rows)
    return (
        flag_spikes(open_store(spark, store).cases(), recent_rows, deviations)
        .withColumn("moved_out", zeroifnull(col("new_cases") - col("recent_median")))
        .withColumn(
            "moved_in",
            zeroifnull(F.sum("moved_out").over(following_window)) / recent_rows,
        )
        .withColumn(
            "adjusted_cases", col("new_cases") - col("moved_out") + col("moved_in")
        )
        .drop("recent_median", "recent_mad")
    )


def flag_spikes(cases: DataFrame, recent_rows: int, deviations: float) -> DataFrame:
    """Return non-null case counts, with ``recent_median`` and ``recent_mad`` set only on spikes.

    These are the median and median absolute deviation (MAD) of the preceding reports, both robust
    to earlier spikes. A count is a spike if it exceeds ``median + deviations * max(MAD, 1)``.
    """

    def exceeds_threshold(median: Column, mad: Column | float = 1.0) -> Column:
        return col("new_cases") > median + deviations * greatest(lit(mad), lit(1.0))

    def build_baseline(median: Column) -> Column:
        abs_deviations = transform("recent", lambda value: F.abs(value - median))
        mad = array_median(abs_deviations, recent_rows)
        return struct(median.alias("recent_median"), mad.alias("recent_mad"))

    # Wrap the median in an array and filter it, to skip computing the MAD for the many rows that
    # do not exceed the threshold even at the minimum MAD.
    median = when(size("recent") == recent_rows, array_median("recent", recent_rows))
    candidates = transform(
        F.filter(array(median), lambda m: exceeds_threshold(m)), build_baseline
    )
    spikes = F.filter(
        candidates,
        lambda stats: exceeds_threshold(stats.recent_median, stats.recent_mad),
    )
    baseline_window = date_ordered_window().rowsBetween(-recent_rows, -1)
    return (
        cases.filter(isnotnull("new_cases"))
        .withColumn("recent", collect_list("new_cases").over(baseline_window))
        .select(CODE, DATE, "new_cases", inline_outer(spikes))
    )
