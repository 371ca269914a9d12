"""Cleaning jobs that write the cleaned table and log metrics on dropped rows and missing values."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epiledger.feeds import CASES, DATE, VAX_NATIONAL, VAX_STATE, Feed
from epiledger.operators.cleaning import clean_feed
from epiledger.operators.profiles import audit_feed
from epiledger.operators.submissions import ARRIVAL_ORDER, require_columns
from epiledger.session import run_concurrently
from epiledger.sources.landing import Landing
from epiledger.storage import write_table

log = logging.getLogger(__name__)


def clean_cases(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Clean the case and death feed into one row per location and report date.

    Missing daily values are imputed from the totals, and totals are forward-filled up to 3 rows.
    Each day's latest submission is kept, with 7-row rolling averages and rates per 100,000 people.
    """
    tables = Landing(spark, landing)
    return clean_and_report(tables.raw(CASES), CASES, tables.locations(), output=output)


def clean_vax_state(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Clean the vaccination feed into one row per location and report date.

    Totals are forward-filled up to 7 rows. Each day's latest submission is kept, with its coverage.
    """
    tables = Landing(spark, landing)
    return clean_and_report(
        tables.raw(VAX_STATE), VAX_STATE, tables.locations(), output=output
    )


def clean_vax_national(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Clean the national vaccination series, and derive daily doses with their 7-row average."""
    return clean_and_report(
        Landing(spark, landing).raw(VAX_NATIONAL), VAX_NATIONAL, output=output
    )


def clean_and_report(
    raw: DataFrame,
    feed: Feed,
    locations: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    output: str | None = None,
) -> DataFrame:
    """Clean a feed, write it to ``output/clean_<feed>`` and return the written table.

    Logs dropped rows per reason, negative values per measure and null percentages per column.
    The same audit identifies the hot locations, so that only those are shuffled twice.
    """
    require_columns(raw, feed, order)
    audit = (
        audit_feed(raw, feed, locations, count_reports=False)
        .first()
        .asDict(recursive=True)
    )
    cleaned_df = clean_feed(
        raw, feed, locations, order, hot_codes=audit.pop("hot_codes")
    )
    observation = Observation()
    observed_df = cleaned_df.observe(
        observation, *(F.count(name).alias(name) for name in cleaned_df.columns)
    )
    written_df = write_table(observed_df, f"clean_{feed.name}", output)
    _log_cleaning_summary(feed, audit, observation)
    return written_df


def _log_cleaning_summary(feed: Feed, audit: dict, observation: Observation) -> None:
    # Spark optimises away an empty plan, along with its observed metrics.
    non_null_counts = observation.get if audit["accepted"] else {}
    row_count = non_null_counts.get(DATE, 0)
    null_pcts = {
        name: round((row_count - count) / row_count * 100, 1)
        for name, count in non_null_counts.items()
    }
    summary = {
        **audit,
        "duplicates": audit["accepted"] - row_count,
        "rows_out": row_count,
        "null_pct": {name: pct for name, pct in null_pcts.items() if pct},
    }
    log.info("%s: %s", feed.name, summary)


def clean_all(
    raw: Mapping[Feed, DataFrame],
    locations: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> dict[Feed, DataFrame]:
    """Clean several feeds concurrently, ready for loading."""
    jobs = {
        feed: partial(clean_and_report, raw[feed], feed, locations, order)
        for feed in raw
    }
    return run_concurrently(locations.sparkSession, jobs)
