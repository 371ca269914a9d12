"""Data quality and reconciliation checks within and across the stored fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline_outer,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, FEEDS, ROLLUP_CODE, VAX_STATE, Feed
from epiledger.functions.measures import percent
from epiledger.functions.series import date_ordered_window, running_total
from epiledger.operators.constraints import count_keys
from epiledger.operators.locations import with_is_allowed, exclude_rollup
from epiledger.operators.profiles import sum_or_zero
from epiledger.operators.shaping import structs_to_rows, union_by_name, union_labelled
from epiledger.operators.snapshots import latest_date
from epiledger.operators.submissions import negative_count
from epiledger.sources.landing import Landing
from epiledger.warehouse.schema import FACTS
from epiledger.warehouse.store import Store, open_store

# Row-level constraints for any fact table that has both columns: measure <= upper bound.
_UPPER_BOUND_RULES = {
    "deaths_above_cases": ("total_deaths", "total_cases"),
    "vaccinated_above_doses": ("fully_vaccinated", "doses_administered"),
    "boosters_above_doses": ("boosters", "doses_administered"),
}


def store_integrity(spark: SparkSession, store: str) -> DataFrame:
    """Count the rows that violate integrity constraints, per fact table and rule.

    Parquet does not enforce constraints, so this checks the stored data for null or duplicate keys,
    codes missing from the dimension, negative measures, and measures above their upper bound.
    """
    warehouse = open_store(spark, store)
    checks = {
        FACTS[feed].name: _count_integrity_violations(warehouse, feed) for feed in FEEDS
    }
    return union_labelled("table_name", checks)


def _count_integrity_violations(warehouse: Store, feed: Feed) -> DataFrame:
    row_rules = {"negative_measure": negative_count(feed) > 0} | {
        rule: col(measure) > col(upper_bound)
        for rule, (measure, upper_bound) in _UPPER_BOUND_RULES.items()
        if measure in feed.measures
    }
    violation_counts = (
        count_if(violated).alias(rule) for rule, violated in row_rules.items()
    )
    key_counts = count_keys(warehouse.reported(feed), feed.keys, *violation_counts)
    key_rules = {
        rule: col("violation") == rule for rule in ("null_key", "repeated_key")
    }
    if feed.code_field:
        key_counts = with_is_allowed(key_counts, warehouse.states())
        key_rules["orphan_code"] = ~col("is_allowed")
    counts = {
        rule: when(violated, col("row_count")) for rule, violated in key_rules.items()
    }
    counts |= {rule: col(rule) for rule in row_rules}
    checked_rows = sum_or_zero("row_count").alias("checked_rows")
    totals = {
        rule: struct(checked_rows, sum_or_zero(count).alias("violating_rows"))
        for rule, count in counts.items()
    }
    return structs_to_rows(key_counts, [], "rule", totals)


def running_totals(spark: SparkSession, store: str) -> DataFrame:
    """Recompute running totals from daily values and compare them with the reported totals."""
    window = date_ordered_window()
    recomputed_totals = {
        "running_cases": running_total("new_cases", window),
        "running_deaths": running_total("new_deaths", window),
    }
    return (
        open_store(spark, store)
        .cases()
        .withColumns(recomputed_totals)
        .select(
            CODE,
            DATE,
            *recomputed_totals,
            (col("total_cases") - col("running_cases")).alias("cases_gap"),
            (col("total_deaths") - col("running_deaths")).alias("deaths_gap"),
        )
    )


def falling_totals(spark: SparkSession, store: str) -> DataFrame:
    """Find running totals below an earlier peak; daily values clipped at 0 hide these drops."""
    warehouse = open_store(spark, store)
    return _find_totals_below_peak(warehouse.cases(), CASES.totals).unionByName(
        _find_totals_below_peak(warehouse.vax_state(), VAX_STATE.totals)
    )


def _find_totals_below_peak(facts: DataFrame, totals: list[str]) -> DataFrame:
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    peaks = {f"{total}_peak": F.max(total).over(preceding_window) for total in totals}
    checks = []
    for total in totals:
        peak = col(f"{total}_peak")
        is_new_peak = col(total) > coalesce(peak, lit(float("-inf")))
        checks.append(
            struct(
                lit(total).alias("measure"),
                col(total).alias("reported_value"),
                peak.alias("earlier_peak"),
                F.max(when(is_new_peak, col(DATE)))
                .over(preceding_window)
                .alias("peak_date"),
            )
        )
    return (
        facts.withColumns(peaks)
        .select(CODE, DATE, array(*checks).alias("checks"))
        .select(CODE, DATE, inline_outer("checks"))
        .filter(col("reported_value") < col("earlier_peak"))
        .withColumn("shortfall", col("earlier_peak") - col("reported_value"))
    )


def rollup_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Reconcile the national rollup's daily cases and deaths with the sum across locations."""
    is_rollup = col(CODE) == ROLLUP_CODE
    comparisons = {
        measure: struct(
            F.max(when(is_rollup, col(measure))).alias("rollup_value"),
            F.sum(when(~is_rollup, col(measure))).alias("location_sum"),
            F.count(when(~is_rollup, col(measure))).alias("location_count"),
        )
        for measure in CASES.daily_measures
    }
    return (
        structs_to_rows(
            open_store(spark, store).cases(), [DATE], "measure", comparisons
        )
        .withColumn("difference", col("rollup_value") - col("location_sum"))
        .withColumn("difference_pct", percent("difference", "rollup_value"))
    )


def vax_national_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Reconcile the national dose total with the sum of each location's latest known total.

    Locations report on different days. To avoid forward-filling every location across all dates,
    the deltas between consecutive reports are summed by date and then accumulated over time.
    """
    warehouse = open_store(spark, store)
    doses = col("doses_administered")
    daily_deltas = (
        exclude_rollup(warehouse.vax_state())
        .filter(doses.isNotNull())
        .withColumn("previous", lag(doses).over(date_ordered_window()))
        .groupBy(DATE)
        .agg(
            F.sum(doses - coalesce("previous", lit(0.0))).alias("added_doses"),
            count_if(isnull("previous")).alias("added_locations"),
            F.count("*").alias("reporting"),
        )
    )
    national = warehouse.vax_national().select(
        DATE, doses.alias("national_doses"), lit(True).alias("is_national_date")
    )
    global_window = date_ordered_window(keys=())
    return (
        national.join(daily_deltas, DATE, "full")
        .fillna(0, ["added_locations", "reporting"])
        .withColumns(
            {
                "location_doses": running_total("added_doses", global_window),
                "location_count": running_total("added_locations", global_window),
            }
        )
        .filter("is_national_date")
        .select(
            DATE,
            "national_doses",
            "location_doses",
            "location_count",
            (col("location_count") - col("reporting")).alias("carried_count"),
            (col("national_doses") - col("location_doses")).alias("difference"),
        )
    )


def reporting_gaps(spark: SparkSession, store: str) -> DataFrame:
    """List date ranges with no case report, which make a 7-row window span more than a week."""
    window = date_ordered_window()
    next_report_cols = {
        "next_date": lead(DATE).over(window),
        "next_total": lead("total_cases").over(window),
    }
    return (
        open_store(spark, store)
        .cases()
        .withColumns(next_report_cols)
        .select(
            CODE,
            date_add(DATE, 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            (datediff("next_date", DATE) - 1).alias("missing_days"),
            (col("next_total") - col("total_cases")).alias("total_rise"),
        )
        .filter(col("missing_days") > 0)
    )


def weekday_reporting_profile(spark: SparkSession, store: str) -> DataFrame:
    """Profile each location's reporting frequency and case counts by day of the week.

    ``weekday`` is 0 for Monday. ``report_pct`` is the weekday's share of the location's reports.
    ``case_factor`` is the ratio of the weekday's mean new cases to the location's overall mean, so
    a weekend dip gives a value below 1.
    """
    window = Window.partitionBy(CODE)
    overall_mean = try_divide(F.sum("cases").over(window), F.sum("values").over(window))
    mean_cases = try_divide("cases", "values")
    return (
        open_store(spark, store)
        .cases()
        .groupBy(CODE, weekday(DATE).alias("weekday"))
        .agg(
            F.count("*").alias("report_count"),
            F.sum("new_cases").alias("cases"),
            F.count("new_cases").alias("values"),
        )
        .select(
            CODE,
            "weekday",
            "report_count",
            percent("report_count", F.sum("report_count").over(window)).alias(
                "report_pct"
            ),
            mean_cases.alias("mean_cases"),
            try_divide(mean_cases, overall_mean).alias("case_factor"),
        )
    )


def stale_locations(
    spark: SparkSession,
    store: str,
    landing: str | None = None,
    stale_after_days: int = 7,
) -> DataFrame:
    """Report each location's lag behind the latest date in the case and vaccination fact tables.

    A location with any lag is missing from reports for the latest date. Allowed codes are read
    from the landing folder, which defaults to the store path.
    """
    warehouse = open_store(spark, store)
    cases = warehouse.cases()
    vaccinations = warehouse.vax_state()
    location_sources = [
        Landing(spark, landing or store)
        .locations()
        .select(CODE, lit(True).alias("is_listed")),
        cases.select(CODE, col(DATE).alias("case_date")),
        vaccinations.select(CODE, col(DATE).alias("vax_date")),
    ]
    lag_days = {
        "case_days_behind": datediff(latest_date(cases), "last_case_date"),
        "vax_days_behind": datediff(latest_date(vaccinations), "last_vax_date"),
    }
    no_cases = isnull("last_case_date")
    no_vax = isnull("last_vax_date")
    status = (
        when(no_cases & no_vax, "never")
        .when(no_cases | no_vax, "partial")
        .when(greatest(*lag_days) > stale_after_days, "stale")
        .otherwise("current")
    )
    return (
        union_by_name(location_sources)
        .groupBy(CODE)
        .agg(
            (F.count("is_listed") > 0).alias("is_allowed"),
            F.max("case_date").alias("last_case_date"),
            F.max("vax_date").alias("last_vax_date"),
        )
        .withColumns(lag_days)
        .withColumn("status", status)
    )
