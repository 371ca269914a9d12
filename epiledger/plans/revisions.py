"""Reporting delays and revision history, which a last-write-wins upsert does not preserve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    min_by,
    percentile,
    struct,
    try_divide,
    when,
)

from epiledger.feeds import CASES, CODE, DATE
from epiledger.functions.calendar import LATE_AFTER_DAYS, days_to_arrive
from epiledger.operators.locations import filter_allowed_locations, exclude_rollup
from epiledger.operators.shaping import structs_to_rows
from epiledger.operators.submissions import get_valid_submissions
from epiledger.operators.versions import build_version_history
from epiledger.sources.landing import Landing
from epiledger.storage import write_table

VINTAGE_AGES = (1, 2, 3, 7, 14, 28)


def first_vs_final_report(spark: SparkSession, landing: str) -> DataFrame:
    """Compare new cases between the first and last submission for each location and date."""
    tables = Landing(spark, landing)
    first = min_by("new_cases", "seq")
    final = max_by("new_cases", "seq")
    reports = (
        get_valid_submissions(tables.raw(CASES), CASES)
        .groupBy(CODE, DATE)
        .agg(
            count("*").alias("submissions"),
            first.alias("first_new_cases"),
            final.alias("final_new_cases"),
            (final - first).alias("revision"),
            min_by("received_at", "seq").alias("first_received_at"),
            max_by("received_at", "seq").alias("final_received_at"),
        )
    )
    return filter_allowed_locations(reports, tables.locations()).drop("population")


def revision_history(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Write every version of each daily case report with its validity interval (SCD Type 2).

    An unchanged resubmission does not create a version; reverting to earlier values does.
    """
    tables = Landing(spark, landing)
    submissions = get_valid_submissions(tables.raw(CASES), CASES)
    versions = build_version_history(submissions, CASES.keys, CASES.measures)
    history = filter_allowed_locations(versions, tables.locations()).drop("population")
    return write_table(history, "case_versions", output)


def national_cases_by_vintage(
    spark: SparkSession, landing: str, ages: Sequence[int] = VINTAGE_AGES
) -> DataFrame:
    """Reconstruct each date's national case count as of N days later, for each N in ``ages``.

    ``completeness`` is the ratio of that count to the final count, showing when counts stabilise.
    """
    tables = Landing(spark, landing)
    delay = col("delay")
    reports = (
        exclude_rollup(get_valid_submissions(tables.raw(CASES), CASES))
        .withColumn("delay", days_to_arrive())
        .groupBy(CODE, DATE)
        .agg(
            F.min(delay).alias("first_delay"),
            max_by("new_cases", "seq").alias("final"),
            *(
                max_by("new_cases", when(delay <= age, col("seq"))).alias(
                    f"after_{age}"
                )
                for age in ages
            ),
        )
    )
    vintages = {
        age: struct(
            count_if(col("first_delay") <= age).alias("known_locations"),
            F.sum(f"after_{age}").alias("known_cases"),
            F.sum("final").alias("final_cases"),
        )
        for age in ages
    }
    national = structs_to_rows(
        filter_allowed_locations(reports, tables.locations()),
        [DATE],
        "age_days",
        vintages,
    )
    return national.withColumn("completeness", try_divide("known_cases", "final_cases"))


def reporting_delay(spark: SparkSession, landing: str) -> DataFrame:
    """Summarise reporting delay per location, in days until a report's first submission arrives."""
    tables = Landing(spark, landing)
    quantiles = percentile("delay", [0.5, 0.9])
    delay_stats = (
        get_valid_submissions(tables.raw(CASES), CASES)
        .groupBy(CODE, DATE)
        .agg(F.min(days_to_arrive()).alias("delay"))
        .groupBy(CODE)
        .agg(
            count("*").alias("report_count"),
            count_if(col("delay") > LATE_AFTER_DAYS).alias("late_count"),
            avg("delay").alias("mean_delay"),
            quantiles[0].alias("median_delay"),
            quantiles[1].alias("p90_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return filter_allowed_locations(delay_stats, tables.locations()).drop("population")
