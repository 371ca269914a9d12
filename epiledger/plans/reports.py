"""Dashboard reports built from a warehouse or a snapshot.

"Total" is the maximum of a cumulative column, since reported totals can decrease. "Latest" is the
maximum date in the whole table. Rankings sort nulls last and break ties by location code.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    desc_nulls_last,
    forall,
    isnotnull,
    lit,
    rint,
    struct,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, VAX_STATE
from epiledger.functions.calendar import in_date_range
from epiledger.functions.measures import (
    COVERAGE_TARGET_PCT,
    coverage_pct,
    rate_per_100k,
    round_half_even,
)
from epiledger.operators.cleaning import clean_feed, with_coverage
from epiledger.operators.locations import (
    filter_allowed_locations,
    with_population,
    exclude_rollup,
)
from epiledger.operators.profiles import summary_statistics
from epiledger.operators.ranking import top_k, with_position
from epiledger.operators.shaping import structs_to_rows, union_by_name, union_labelled
from epiledger.operators.snapshots import earliest_date, latest_date
from epiledger.session import run_concurrently
from epiledger.sources.landing import Landing
from epiledger.storage import create_scratch_folder, write_table
from epiledger.warehouse.store import Store, open_store

# Default filters for the dashboard drill-down.
DEFAULT_CODE = "CA"
DEFAULT_START = date(2021, 3, 15)
DEFAULT_END = date(2021, 9, 15)


def national_cases_trend(
    spark: SparkSession,
    store: str,
    start: date | None = None,
    end: date | None = None,
    sum_averages: bool = False,
) -> DataFrame:
    """Return daily new cases and the mean of the per-location 7-row moving averages.

    With ``sum_averages``, the averages are summed instead, to match the scale of the new cases.
    The national rollup is treated as a location here; ``national_incidence`` excludes it.
    """
    return daily_trend(open_store(spark, store).cases(start, end), sum_averages)


def national_trend_from_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the national daily trend from the raw case feed in one plan, with no writes."""
    tables = Landing(spark, landing)
    return daily_trend(clean_feed(tables.raw(CASES), CASES, tables.locations()))


def daily_trend(cases: DataFrame, sum_averages: bool = False) -> DataFrame:
    """Sum new cases by date, and average or sum the per-location moving averages."""
    # Averages have one decimal place. Scaling to whole numbers makes the sum order-independent.
    avg_tenths = rint(col("new_cases_7d_avg") * 10)
    combined_avg = (F.sum(avg_tenths) if sum_averages else avg(avg_tenths)) / 10
    return (
        cases.groupBy(DATE)
        .agg(
            F.sum("new_cases").alias("new_cases"),
            combined_avg.alias("new_cases_7d_avg"),
        )
        .orderBy(DATE)
    )


def top_states_cases(spark: SparkSession, store: str, count: int = 15) -> DataFrame:
    """Rank the locations with the highest case totals."""
    return top_k(
        get_peak_totals(open_store(spark, store).cases()),
        _ranking_order("total_cases"),
        count,
    )


def national_vax_trend(
    spark: SparkSession, store: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the national vaccination trend, defaulting to the date range of the case data."""
    warehouse = open_store(spark, store)
    cases = warehouse.cases()
    is_in_range = in_date_range(
        start or earliest_date(cases), end or latest_date(cases)
    )
    return warehouse.vax_national().filter(is_in_range).orderBy(DATE)


def latest_vax_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Rank all locations that reported on the latest date by their vaccination coverage."""
    coverage = _get_latest_coverage(open_store(spark, store))
    return with_position(coverage, _ranking_order("pct_fully_vaccinated")).orderBy(
        "position"
    )


def top_vax_states(spark: SparkSession, store: str, count: int = 30) -> DataFrame:
    """Return the top locations by coverage on the latest date, flagging those meeting the target."""
    coverage = _get_latest_coverage(open_store(spark, store))
    return top_k(coverage, _ranking_order("pct_fully_vaccinated"), count).withColumn(
        "meets_threshold", col("pct_fully_vaccinated") >= COVERAGE_TARGET_PCT
    )


def state_cases_vs_vax(spark: SparkSession, store: str) -> DataFrame:
    """Compare each location's peak case and death rates with its latest vaccination coverage.

    ``is_complete`` flags rows where all three metrics are non-null and can be plotted.
    """
    metrics = {f"{total}_per_100k": rate_per_100k(total) for total in CASES.totals}
    metrics["pct_fully_vaccinated"] = coverage_pct()
    comparison = (
        get_peak_totals_with_vaccinations(open_store(spark, store))
        .withColumns(metrics)
        .select(CODE, *metrics, forall(array(*metrics), isnotnull).alias("is_complete"))
    )
    return with_position(comparison, _ranking_order("total_cases_per_100k")).orderBy(
        "position"
    )


def state_series(
    spark: SparkSession,
    store: str,
    code: str = DEFAULT_CODE,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
) -> DataFrame:
    """Return one location's daily cases and deaths; moving averages look back past ``start``."""
    return (
        open_store(spark, store)
        .cases(start, end)
        .filter(col(CODE) == code)
        .select(
            DATE, "new_cases", "new_cases_7d_avg", "new_deaths", "new_deaths_7d_avg"
        )
        .orderBy(DATE)
    )


def state_summary(
    spark: SparkSession,
    store: str,
    code: str = DEFAULT_CODE,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
) -> DataFrame:
    """Summarise one location's daily cases and deaths: count, mean, spread and quartiles."""
    summaries = {
        measure: summary_statistics(measure) for measure in CASES.daily_measures
    }
    stat_structs = {
        stat: struct(
            *(
                round_half_even(summaries[measure][stat], 1).alias(measure)
                for measure in summaries
            )
        )
        for stat in summaries["new_cases"]
    }
    series = (
        open_store(spark, store).reported(CASES, start, end).filter(col(CODE) == code)
    )
    return structs_to_rows(series, [], "statistic", stat_structs)


def kpi_totals(spark: SparkSession, store: str) -> DataFrame:
    """Compute the four KPIs: total cases, deaths, doses and people fully vaccinated."""
    warehouse = open_store(spark, store)
    return union_by_name(
        [exclude_rollup(warehouse.cases()), warehouse.vax_national()]
    ).agg(
        F.sum("new_cases").alias("total_new_cases"),
        F.sum("new_deaths").alias("total_new_deaths"),
        F.max("doses_administered").alias("total_doses"),
        F.max("fully_vaccinated").alias("total_fully_vax"),
    )


def report_filter_choices(
    spark: SparkSession, store: str, default_code: str = DEFAULT_CODE
) -> DataFrame:
    """List the selectable locations and date bounds; the default falls back to the first code."""
    cases = open_store(spark, store).cases()
    date_ranges = with_position(
        cases.groupBy(CODE).agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")),
        [asc(CODE)],
    )
    default_position = F.max(
        when(col(CODE) == default_code, col("position")).otherwise(1)
    )
    overall = struct(
        default_position.alias("default_position"),
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
    )
    return (
        date_ranges.withColumn("overall", date_ranges.agg(overall).scalar())
        .withColumn("is_default", col("position") == col("overall.default_position"))
        .select("position", CODE, "is_default", "overall.min_date", "overall.max_date")
        .orderBy("position")
    )


NAMED_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "national_cases_trend": national_cases_trend,
    "top_states_cases": top_states_cases,
    "national_vax_trend": national_vax_trend,
    "latest_vax_by_state": latest_vax_by_state,
    "state_cases_vs_vax": state_cases_vs_vax,
}


def run_report(spark: SparkSession, name: str, store: str, **parameters) -> DataFrame:
    """Run a named report against the store at the given path.

    Raises:
        ValueError: If the report name is unknown.
        StoreNotFoundError: If no store exists at the path.
    """
    if name not in NAMED_REPORTS:
        raise ValueError(
            f"Unknown report '{name}'; choose from {', '.join(NAMED_REPORTS)}."
        )
    return NAMED_REPORTS[name](spark, store, **parameters)


def publish_named_reports(
    spark: SparkSession,
    store: str,
    output: str | None = None,
    names: Sequence[str] = tuple(NAMED_REPORTS),
) -> DataFrame:
    """Write each named report to its own folder under ``output``, overwriting previous results.

    Returns the published reports, read back and unpivoted to one row per numeric cell.
    """
    output = output or create_scratch_folder(spark, "reports")

    def publish(name: str) -> DataFrame:
        return unpivot_report(
            write_table(run_report(spark, name, store), name, output).drop("position")
        )

    published = run_concurrently(
        spark, {name: partial(publish, name) for name in names}
    )
    return union_labelled("report_name", published)


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot metric columns to rows keyed by code, statistic or date, falling back to 'all'."""
    keys = [col(name) for name in (CODE, "statistic", DATE) if name in report.columns]
    row_key = keys[0].cast("string") if keys else lit("all")
    metrics = [name for name, dtype in report.dtypes if dtype in ("double", "bigint")]
    keyed = report.select(
        row_key.alias("row_key"), *(col(c).cast("double") for c in metrics)
    )
    return keyed.unpivot("row_key", metrics, "column_name", "cell_value")


def get_peak_totals(cases: DataFrame) -> DataFrame:
    """Return the maximum of each cumulative column per location."""
    return cases.groupBy(CODE).agg(
        *(F.max(total).alias(total) for total in CASES.totals)
    )


def get_peak_totals_with_vaccinations(warehouse: Store) -> DataFrame:
    """Return each location's peak totals, latest ``fully_vaccinated`` and population."""
    vaccinated = warehouse.latest(VAX_STATE).select(CODE, "fully_vaccinated")
    peaks = get_peak_totals(exclude_rollup(warehouse.cases()))
    return with_population(peaks.join(vaccinated, CODE, "left"), warehouse.states())


def _get_latest_coverage(warehouse: Store) -> DataFrame:
    coverage = with_coverage(
        filter_allowed_locations(warehouse.latest(VAX_STATE), warehouse.states())
    )
    return coverage.select(
        CODE, "pct_fully_vaccinated", "fully_vaccinated", "population"
    )


def _ranking_order(measure: str) -> list[Column]:
    return [desc_nulls_last(measure), asc(CODE)]
