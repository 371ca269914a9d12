"""Streaming jobs that publish summary metrics to a changelog after each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, struct

from epiledger.feeds import CASES, CODE, DATE, VAX_STATE
from epiledger.operators.cleaning import with_coverage
from epiledger.operators.locations import filter_allowed_locations, exclude_rollup
from epiledger.operators.submissions import get_valid_submissions
from epiledger.sources.landing import Landing
from epiledger.streaming.facts import FactUpserts
from epiledger.streaming.job import StreamJob
from epiledger.streaming.replay import build_replay_source, replay
from epiledger.warehouse.batch_log import BatchLog


class NationalCases(FactUpserts):
    """Maintains national daily counts, where a revision replaces a location's previous value.

    A running sum cannot retract values, so the job stores each location's current values and
    re-aggregates the dates affected by each micro-batch.
    """

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(CASES, locations, output)
        self.updates = BatchLog(self.spark, f"{self.root}/national_cases")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return exclude_rollup(super().transform(stream_df))

    def after_upsert(self, affected_dates: Sequence[str], batch_id: int) -> None:
        sum_exprs = (F.sum(name).alias(name) for name in CASES.daily_measures)
        by_date = self.table.read_days(affected_dates).groupBy(DATE)
        self.updates.write(
            by_date.agg(count("*").alias("location_count"), *sum_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.updates.current([DATE])


class LatestCoverage(StreamJob):
    """Maintains each location's current vaccination coverage; state is one report per location.

    The latest report date takes precedence, so a late report for an earlier date is ignored.
    """

    output_mode = "update"

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        self.updates = BatchLog(self.spark, f"{self.root}/coverage")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_valid_submissions(stream_df, VAX_STATE)
            .filter(isnotnull("fully_vaccinated"))
            .groupBy(CODE)
            .agg(F.max(struct(DATE, "seq", "fully_vaccinated")).alias("latest"))
            .select(CODE, "latest.*")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        coverage_df = with_coverage(filter_allowed_locations(batch_df, self.locations))
        self.updates.write(coverage_df.drop("population"), batch_id)

    def result(self) -> DataFrame:
        return self.updates.current([CODE])


def stream_national_cases(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the case feed into national daily case and death counts, excluding rollup rows."""
    landing = Landing(spark, landing_dir)
    return replay(
        NationalCases(landing.locations(), output), build_replay_source(landing, CASES)
    )


def stream_latest_coverage(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the vaccination feed and return each location's current coverage."""
    landing = Landing(spark, landing_dir)
    return replay(
        LatestCoverage(landing.locations(), output),
        build_replay_source(landing, VAX_STATE),
    )
