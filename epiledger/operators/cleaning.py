"""Clean raw submissions into one imputed row per report, with rolling averages and rates.

Each feed needs two shuffles: one by report key to prune resubmissions, and one by location, whose
single sort is shared by all imputations and averages. If the hot locations are known, only their
rows go through the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lead

from epiledger.feeds import CASES, DATE, VAX_NATIONAL, VAX_STATE, Feed
from epiledger.functions.measures import coverage_pct, rate_per_100k, round_half_even
from epiledger.functions.series import (
    forward_fill,
    impute_daily,
    date_ordered_window,
    non_negative_diff,
    rolling_mean,
)
from epiledger.operators.locations import filter_allowed_locations
from epiledger.operators.submissions import (
    ARRIVAL_ORDER,
    get_recent_submissions,
    get_present_measures,
    require_columns,
    get_valid_submissions,
)


def clean_feed(
    raw_df: DataFrame,
    feed: Feed,
    locations: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    extra_columns: Sequence[str] = (),
    hot_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Validate and impute a feed, keep each day's latest submission and add the derived columns.

    Args:
        raw_df: The feed's raw fields as strings, plus the ``order`` columns.
        feed: The feed definition.
        locations: The allowed codes and their populations; not needed for the national feed.
        order: Columns that together define the arrival order, without ties.
        extra_columns: Additional columns to keep, taken from each day's latest submission.
        hot_codes: The codes with too many submissions for one task, if known. They only affect
            how the work is distributed, never the result.

    Raises:
        MissingColumnsError: If a key, cumulative total or order column is missing.
    """
    require_columns(raw_df, feed, order)
    valid_df = get_valid_submissions(raw_df, feed)
    submissions = get_recent_submissions(
        valid_df, feed, order, extra_columns, hot_codes
    )
    if feed.code_field:
        submissions = filter_allowed_locations(submissions, locations)
    return clean_series(submissions, feed, order, extra_columns)


def clean_series(
    submissions: DataFrame,
    feed: Feed,
    order: Sequence[str] = ARRIVAL_ORDER,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Impute, deduplicate and enrich submissions that are already typed, validated and pruned.

    Imputation runs before deduplication, so a superseded submission still acts as the previous row.
    """
    window = date_ordered_window(feed.series_keys, order)
    measures = get_present_measures(submissions, feed)
    population_cols = ["population"] if feed.code_field else []
    imputed_df = submissions.select(
        *feed.keys,
        *(impute_measure(name, feed, window).alias(name) for name in measures),
        *population_cols,
        *extra_columns,
        is_last_of_day(window).alias("is_final"),
    )
    return _DERIVED_COLUMNS[feed.name](imputed_df.filter("is_final").drop("is_final"))


def impute_measure(measure: str, feed: Feed, window: WindowSpec) -> Column:
    """Impute a daily value or forward-fill a total, using reported totals, never filled ones."""
    if measure in feed.daily_measures:
        return impute_daily(measure, feed.daily_measures[measure], window)
    return forward_fill(measure, window, feed.fill_limit)


def is_last_of_day(window: WindowSpec) -> Column:
    return ~lead(DATE).over(window).eqNullSafe(col(DATE))


def with_case_averages(cases: DataFrame) -> DataFrame:
    """Add a 7-row rolling average, rounded to 1 decimal, for each daily measure present."""
    daily_measures = [name for name in CASES.daily_measures if name in cases.columns]
    window = date_ordered_window()
    return cases.withColumns(
        {
            f"{name}_7d_avg": round_half_even(rolling_mean(name, window), 1)
            for name in daily_measures
        }
    )


def with_daily_doses(national: DataFrame) -> DataFrame:
    """Add daily doses and their 7-row rolling average to the national series (one row per day)."""
    window = date_ordered_window(keys=())
    return national.withColumn(
        "daily_doses", non_negative_diff("doses_administered", window)
    ).withColumn(
        "daily_doses_7d_avg", round_half_even(rolling_mean("daily_doses", window))
    )


def with_coverage(vaccinations: DataFrame) -> DataFrame:
    return vaccinations.withColumn("pct_fully_vaccinated", coverage_pct())


def _with_averages_and_rates(cases: DataFrame) -> DataFrame:
    averaged_df = with_case_averages(cases)
    return averaged_df.select(
        *(name for name in averaged_df.columns if name != "population"),
        *(rate_per_100k(total).alias(f"{total}_per_100k") for total in CASES.totals),
        "population",
    )


_DERIVED_COLUMNS = {
    CASES.name: _with_averages_and_rates,
    VAX_STATE.name: with_coverage,
    VAX_NATIONAL.name: with_daily_doses,
}
