"""Vaccination rates and coverage, and their relationship to case counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from epiledger.feeds import CODE, DATE, MONTH
from epiledger.functions.calendar import month_start
from epiledger.functions.measures import (
    COVERAGE_TARGET_PCT,
    clip_upper,
    per_capita,
    percent,
)
from epiledger.functions.series import (
    date_ordered_window,
    non_negative_diff,
    trailing_days_window,
)
from epiledger.operators.cleaning import with_coverage
from epiledger.operators.locations import (
    filter_populated_locations,
    with_population,
    exclude_rollup,
)
from epiledger.operators.shaping import structs_to_rows
from epiledger.operators.snapshots import join_as_of
from epiledger.warehouse.store import open_store

MANUFACTURER_COLUMNS = ("doses_janssen", "doses_moderna", "doses_pfizer")

# The coverage band of a location that has not reported any vaccinations yet.
UNKNOWN_BAND = -1


def daily_doses_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Derive daily doses per location from cumulative totals reported weekly or irregularly.

    A report's new doses are spread evenly over the days since the previous report.
    """
    window = date_ordered_window()
    daily_rates = (
        open_store(spark, store)
        .vax_state()
        .filter(isnotnull("doses_administered"))
        .select(
            CODE,
            DATE,
            datediff(DATE, lag(DATE).over(window)).alias("days_covered"),
            non_negative_diff("doses_administered", window).alias("new_doses"),
        )
        .withColumn("daily_doses", try_divide("new_doses", "days_covered"))
    )

    def add_prorated_doses(acc: Column, report: Column) -> Column:
        overlap_days = least(report["days_covered"], 7 - datediff(DATE, report[DATE]))
        return acc + zeroifnull(report["daily_doses"]) * overlap_days

    reports = collect_list(struct(DATE, "days_covered", "daily_doses")).over(
        trailing_days_window(7)
    )
    doses_7d = when(
        isnotnull("daily_doses"), aggregate("week", lit(0.0), add_prorated_doses)
    )
    return (
        daily_rates.withColumn("week", reports)
        .withColumn("doses_last_7_days", doses_7d)
        .drop("week")
    )


def cases_with_coverage_asof(
    spark: SparkSession, store: str, max_age_days: int = 7
) -> DataFrame:
    """As-of join daily cases to each location's coverage, with a tolerance of ``max_age_days``."""
    warehouse = open_store(spark, store)
    cases = warehouse.cases().select(CODE, DATE, "new_cases", "new_deaths")
    vaccinated = warehouse.vax_state().filter(isnotnull("fully_vaccinated"))
    match = col("match")
    recent_match = when(datediff(DATE, match[DATE]) <= max_age_days, match)
    joined = join_as_of(cases, vaccinated, ["fully_vaccinated"], "match").select(
        *cases.columns,
        recent_match[DATE].alias("vax_date"),
        recent_match["fully_vaccinated"].alias("fully_vaccinated"),
    )
    return with_coverage(with_population(joined, warehouse.states())).drop("population")


def coverage_threshold_dates(
    spark: SparkSession, store: str, threshold_pct: float = COVERAGE_TARGET_PCT
) -> DataFrame:
    """Find when each location first met a coverage threshold and when its current streak began."""
    warehouse = open_store(spark, store)
    reports = filter_populated_locations(
        warehouse.vax_state().filter(isnotnull("fully_vaccinated")), warehouse.states()
    )
    meets_threshold = col("pct_fully_vaccinated") >= threshold_pct
    latest_first_window = Window.partitionBy(CODE).orderBy(desc(DATE))
    return (
        with_coverage(reports)
        .withColumn("is_held", bool_and(meets_threshold).over(latest_first_window))
        .groupBy(CODE)
        .agg(
            F.max(DATE).alias("latest_date"),
            max_by("pct_fully_vaccinated", DATE).alias("latest_pct"),
            F.min(when(meets_threshold, col(DATE))).alias("first_reached"),
            F.min(when(col("is_held"), col(DATE))).alias("held_since"),
        )
    )


def outcomes_by_coverage_band(spark: SparkSession, store: str) -> DataFrame:
    """Compare monthly case and death rates, grouping locations by start-of-month coverage.

    Bands are ten percentage points wide, and the highest starts at 90.
    """
    warehouse = open_store(spark, store)
    sums = [F.sum(name).alias(name) for name in ("new_cases", "new_deaths")]
    monthly_cases = (
        warehouse.cases().groupBy(CODE, month_start().alias(DATE)).agg(*sums)
    )
    # The last value reported in a month is effective from the first day of the next month.
    opening_vax = (
        warehouse.vax_state()
        .filter(isnotnull("fully_vaccinated"))
        .groupBy(CODE, add_months(month_start(), 1).alias("holds_from"))
        .agg(max_by("fully_vaccinated", DATE).alias("fully_vaccinated"))
        .withColumnRenamed("holds_from", DATE)
    )
    joined = exclude_rollup(
        join_as_of(monthly_cases, opening_vax, ["fully_vaccinated"], "opening")
    )
    coverage_tenths = col("opening.fully_vaccinated") * 10 / col("population")
    band = coalesce(10 * floor(clip_upper(coverage_tenths, 9)), lit(UNKNOWN_BAND)).cast(
        "int"
    )
    return (
        filter_populated_locations(joined, warehouse.states())
        .groupBy(col(DATE).alias(MONTH), band.alias("coverage_band"))
        .agg(
            count("*").alias("location_count"),
            F.sum("population").alias("population"),
            *sums,
        )
        .withColumn("cases_per_100k", per_capita("new_cases", 100_000))
        .withColumn("deaths_per_100k", per_capita("new_deaths", 100_000))
    )


def manufacturer_share(spark: SparkSession, store: str) -> DataFrame:
    """Compute each manufacturer's month-end share of total doses, plus the unattributed remainder.

    Uses each location's last report of the month in which all four dose columns are non-null.
    """
    totals = ["doses_administered", *MANUFACTURER_COLUMNS]
    month_end_totals = (
        exclude_rollup(open_store(spark, store).vax_state())
        .dropna(subset=totals)
        .groupBy(CODE, month_start().alias(MONTH))
        .agg(*(max_by(total, DATE).alias(total) for total in totals))
    )
    total_doses = F.sum("doses_administered")
    doses = {manufacturer: F.sum(manufacturer) for manufacturer in MANUFACTURER_COLUMNS}
    doses["unattributed"] = total_doses - sum(doses.values())
    shares = {
        manufacturer: struct(
            count("*").alias("location_count"),
            dose_count.alias("doses"),
            percent(dose_count, total_doses).alias("share_pct"),
        )
        for manufacturer, dose_count in doses.items()
    }
    return structs_to_rows(month_end_totals, [MONTH], "maker", shares)
