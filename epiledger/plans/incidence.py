"""Daily, weekly and monthly case and death metrics, with surge and hotspot detection."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, MONTH
from epiledger.functions.calendar import month_start, week_start
from epiledger.functions.measures import (
    per_capita,
    percent,
    rate_per_100k,
    round_half_even,
)
from epiledger.functions.series import (
    earliest_peak_date,
    date_ordered_window,
    rolling_mean,
    running_total,
    trailing_days_window,
)
from epiledger.operators.locations import (
    filter_populated_locations,
    with_population,
    exclude_rollup,
)
from epiledger.operators.profiles import sum_or_zero, summary_statistics
from epiledger.operators.ranking import top_per_group
from epiledger.operators.shaping import structs_to_rows, union_labelled
from epiledger.warehouse.store import open_store

_STATISTIC_COLUMNS = {
    "count": "value_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
}


def calendar_case_series(spark: SparkSession, store: str) -> DataFrame:
    """Resample each location to daily rows, forward-filling and averaging over calendar days.

    Days without a report are added with null ``new_cases`` and are never treated as 0.
    """
    last_covered_date = coalesce(
        date_sub(lead(DATE).over(date_ordered_window()), 1), DATE
    )
    is_reported = col("day") == col(DATE)
    daily_df = (
        open_store(spark, store)
        .cases()
        .withColumn("last_covered", last_covered_date)
        .withColumn("day", explode(sequence(DATE, "last_covered")))
        .select(
            CODE,
            col("day").alias(DATE),
            is_reported.alias("is_reported"),
            when(is_reported, col("new_cases")).alias("new_cases"),
            when(is_reported, col("total_cases")).alias("total_cases"),
        )
    )
    week_window = trailing_days_window(7)
    fill_window = trailing_days_window(CASES.fill_limit + 1)
    return daily_df.withColumns(
        {
            "total_cases": last("total_cases", ignorenulls=True).over(fill_window),
            "days_with_value": count("new_cases").over(week_window),
            "new_cases_7d_avg": round_half_even(avg("new_cases").over(week_window), 1),
        }
    )


def all_state_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Compute summary statistics and the peak date of daily cases and deaths for each location."""
    summaries = {
        measure: struct(
            *(
                statistic.alias(_STATISTIC_COLUMNS[name])
                for name, statistic in summary_statistics(measure).items()
            ),
            earliest_peak_date(measure).alias("peak_date"),
        )
        for measure in CASES.daily_measures
    }
    # Exact quartiles need every value, so map-side aggregation would only increase shuffle size.
    cases = open_store(spark, store).cases().repartition(CODE)
    return structs_to_rows(cases, [CODE], "measure", summaries)


def surge_episodes(
    spark: SparkSession, store: str, people_per_case: int = 1000
) -> DataFrame:
    """Group each location's consecutive reports with high weekly incidence into episodes.

    High incidence is at least one case per ``people_per_case`` people in 7 calendar days. Only a
    report below that threshold ends an episode; missing days do not.
    """
    star_schema = open_store(spark, store)
    window = date_ordered_window()
    is_surge = col("weekly_cases") * people_per_case >= col("population")
    return (
        filter_populated_locations(
            exclude_rollup(star_schema.cases()), star_schema.states()
        )
        .fillna(0, ["new_cases"])
        .withColumn("weekly_cases", F.sum("new_cases").over(trailing_days_window(7)))
        .withColumns(
            {
                "calm_reports": running_total((~is_surge).cast("int"), window),
                "is_last": lead(DATE).over(window).isNull(),
            }
        )
        .filter(is_surge)
        .groupBy(CODE, "calm_reports")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            count("*").alias("report_count"),
            F.sum("new_cases").alias("episode_cases"),
            F.max(per_capita("weekly_cases", 100_000)).alias("peak_per_100k"),
            earliest_peak_date("weekly_cases").alias("peak_date"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .drop("calm_reports")
    )


def national_incidence(spark: SparkSession, store: str) -> DataFrame:
    """Compute the national daily trend by summing per-location cases and rolling averages.

    The rollup is excluded to avoid double counting. The rate includes only locations that have
    both an average and a positive population.
    """
    star_schema = open_store(spark, store)
    is_covered = isnotnull("mean_cases") & (col("population") > 0)
    return (
        with_population(exclude_rollup(star_schema.cases()), star_schema.states())
        .withColumn("mean_cases", rolling_mean("new_cases", date_ordered_window()))
        .groupBy(DATE)
        .agg(
            count("*").alias("location_count"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("mean_cases").alias("new_cases_7d_avg"),
            sum_or_zero(when(is_covered, col("population"))).alias(
                "covered_population"
            ),
            F.sum(when(is_covered, col("mean_cases"))).alias("covered_cases"),
        )
        .withColumn(
            "avg_per_100k", per_capita("covered_cases", 100_000, "covered_population")
        )
        .drop("covered_cases")
    )


def weekly_incidence(spark: SparkSession, store: str) -> DataFrame:
    """Compute cases, deaths, case rate and percent change per location and Monday-based week."""
    star_schema = open_store(spark, store)
    weekly_totals = (
        star_schema.cases()
        .groupBy(CODE, week_start().alias("week_start"))
        .agg(count("*").alias("report_count"), *_daily_sums())
    )
    window = Window.partitionBy(CODE).orderBy("week_start")
    is_consecutive_week = datediff("week_start", lag("week_start").over(window)) == 7
    return (
        with_population(weekly_totals, star_schema.states())
        .withColumn(
            "previous", when(is_consecutive_week, lag("new_cases").over(window))
        )
        .select(
            *weekly_totals.columns,
            rate_per_100k("new_cases").alias("cases_per_100k"),
            percent(col("new_cases") - col("previous"), "previous").alias("change_pct"),
        )
    )


def case_growth_rates(spark: SparkSession, store: str) -> DataFrame:
    """Compute the case growth rate for each report from the location's trailing two weeks.

    Each report covers the days since the previous one, and ``pace`` is a week's mean cases per
    covered day, so missing values and weekly reporting do not distort growth. ``daily_growth`` is
    the daily exponential rate between the two weekly means, and is null unless both are positive
    and the history spans both weeks. ``doubling_days`` is the doubling time, or the halving time
    if negative.
    """
    week_window = trailing_days_window(7)
    prior_week_window = week_window.rangeBetween(-13, -7)
    days_covered = when(
        isnotnull("new_cases"), datediff(DATE, lag(DATE).over(date_ordered_window()))
    )

    def mean_per_day(amount: Column, window: WindowSpec) -> Column:
        total = F.sum(when(isnotnull("days"), amount)).over(window)
        return total / F.sum("days").over(window)

    weighted_midpoint = col("days") * (unix_date(DATE) - col("days") / 2)
    days_apart = mean_per_day(weighted_midpoint, week_window) - mean_per_day(
        weighted_midpoint, prior_week_window
    )
    has_enough_history = datediff(DATE, F.min(DATE).over(date_ordered_window())) >= 14
    growth_rate = log(try_divide("pace", "pace_week_before")) / col("days_apart")
    return (
        open_store(spark, store)
        .cases()
        .withColumn("days", days_covered)
        .select(
            CODE,
            DATE,
            mean_per_day(col("new_cases"), week_window).alias("pace"),
            mean_per_day(col("new_cases"), prior_week_window).alias("pace_week_before"),
            when(has_enough_history, days_apart).alias("days_apart"),
        )
        .withColumn("daily_growth", growth_rate)
        .withColumn("doubling_days", try_divide(lit(math.log(2)), "daily_growth"))
        .drop("days_apart")
    )


def monthly_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Roll up cases, deaths and fatality rate by location and month, with subtotals and a total.

    Each grain is aggregated from a finer one with one row per location in each group, so the row
    count equals the location count and no distinct count is needed.
    """
    sum_aggs = [sum_or_zero("report_count").alias("report_count"), *_daily_sums()]
    location_count = count("*").alias("location_count")
    state_month_totals = (
        exclude_rollup(open_store(spark, store).cases())
        .groupBy(CODE, month_start().alias(MONTH))
        .agg(count("*").alias("report_count"), *_daily_sums())
    )
    state_totals = state_month_totals.groupBy(CODE).agg(*sum_aggs)
    totals_by_grain = {
        "state_month": state_month_totals,
        "state": state_totals,
        "month": state_month_totals.groupBy(MONTH).agg(location_count, *sum_aggs),
        "total": state_totals.agg(location_count, *sum_aggs),
    }
    return union_labelled("grain", totals_by_grain).select(
        "grain",
        CODE,
        MONTH,
        "report_count",
        coalesce("location_count", lit(1)).alias("location_count"),
        "new_cases",
        "new_deaths",
        percent("new_deaths", "new_cases").alias("fatality_pct"),
    )


def daily_hotspots(spark: SparkSession, store: str, top_n: int = 15) -> DataFrame:
    """Return each day's top locations by weekly incidence, with their previous day's rank."""
    star_schema = open_store(spark, store)
    rates = (
        filter_populated_locations(
            exclude_rollup(star_schema.cases()), star_schema.states()
        )
        .withColumn("cases_7d", F.sum("new_cases").over(trailing_days_window(7)))
        .filter(isnotnull("cases_7d"))
        .withColumn("cases_7d_per_100k", rate_per_100k("cases_7d"))
    )
    window = date_ordered_window()
    rank = col("place").cast("bigint")
    ranked_previous_day = datediff(DATE, lag(DATE).over(window)) == 1
    return top_per_group(
        rates, [DATE], [desc("cases_7d_per_100k"), asc(CODE)], top_n
    ).select(
        DATE,
        rank.alias("position"),
        CODE,
        "cases_7d",
        "cases_7d_per_100k",
        when(ranked_previous_day, lag(rank).over(window)).alias("previous_position"),
    )


def _daily_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in CASES.daily_measures]
