"""Streaming ingestion jobs: page parsing, row validation and deduplication of resent reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, posexplode, struct, when

from epiledger.feeds import CASES, CODE, DATE
from epiledger.functions.calendar import collect_days, is_in_days
from epiledger.operators.locations import (
    filter_allowed_locations,
    stream_with_is_allowed,
)
from epiledger.operators.submissions import (
    negative_count,
    nullify_negative_measures,
    rejection_reason,
    get_valid_submissions,
    with_typed_fields,
)
from epiledger.sources.landing import PAGES_SCHEMA, Landing
from epiledger.sources.pages import parse_pages, string_record_type
from epiledger.streaming.job import StreamJob, cached
from epiledger.streaming.replay import ReplaySource, build_replay_source, replay
from epiledger.warehouse.batch_log import BatchLog


class PageLanding(StreamJob):
    """Parses case pages into raw records and quarantines failed pages with their failure reason.

    Pages are processed independently because a stream cannot know where pagination will end.
    """

    def __init__(self, sources_df: DataFrame, output: str | None = None):
        super().__init__(sources_df.sparkSession, output)
        self.case_sources = sources_df.filter(col("feed") == CASES.name).select(
            "source_id"
        )
        self.records = BatchLog(self.spark, f"{self.root}/records")
        self.quarantine = BatchLog(self.spark, f"{self.root}/quarantine")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Join response bodies on page_id to avoid skew from one large source.
        case_page_ids_df = batch_df.join(self.case_sources, "source_id").select(
            "page_id"
        )
        parsed_df = parse_pages(
            batch_df.join(case_page_ids_df, "page_id", "left_semi"),
            string_record_type(CASES.fields),
        )
        has_failed = isnotnull("failure")
        with cached(
            parsed_df.withColumn("body", when(has_failed, col("body")))
        ) as pages_df:
            records_df = (
                pages_df.select("*", posexplode("records").alias("place", "record"))
                .withColumn("position", col("page_offset") + col("place"))
                .select("page_id", "source_id", "position", "record.*")
            )
            self.records.write(records_df, batch_id)
            self.quarantine.write(pages_df.filter(has_failed).drop("records"), batch_id)

    def result(self) -> DataFrame:
        return self.records.read()


class CaseValidation(StreamJob):
    """Casts and validates case submissions, routing each to the accepted or quarantine table.

    Quarantined rows also retain their raw values. An invalid measure never causes a rejection.
    """

    COLUMNS = ("seq", "status", CODE, DATE, *CASES.measures, "negative_count")

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        self.accepted = BatchLog(self.spark, f"{self.root}/accepted")
        self.quarantine = BatchLog(self.spark, f"{self.root}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        typed_df = with_typed_fields(stream_df, CASES).withColumn(
            "negative_count", negative_count(CASES)
        )
        flagged_df = stream_with_is_allowed(
            nullify_negative_measures(typed_df, CASES), self.locations
        )
        return flagged_df.withColumn(
            "status", rejection_reason(CASES).otherwise("accepted")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == "accepted"
        raw_fields = when(~is_accepted, struct(*CASES.fields, "received_at"))
        with cached(batch_df.select(*self.COLUMNS, raw_fields.alias("raw"))) as df:
            self.accepted.write(df.filter(is_accepted).select(*self.COLUMNS), batch_id)
            self.quarantine.write(
                df.filter(~is_accepted).select(*self.COLUMNS, "raw.*"), batch_id
            )

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(
            self.quarantine.read().select(*self.COLUMNS)
        )


class ResendDeduplicator(StreamJob):
    """Appends each distinct case report once, no matter how late a duplicate arrives.

    Deduplicates against the output table: ``dropDuplicates`` would keep a second copy of it in the
    state store and shuffle all duplicates of a report to one task.
    """

    COLUMNS = (*CASES.keys, *CASES.measures)

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        self.reports = BatchLog(self.spark, f"{self.root}/reports")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_submissions(stream_df, CASES).select(*self.COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = filter_allowed_locations(
            batch_df.distinct(), self.locations
        ).select(*self.COLUMNS)
        if batch_id > 0:
            reports_df = self._not_passed_before(self.hold(reports_df), batch_id)
        self.reports.write(reports_df.sortWithinPartitions(DATE), batch_id)

    def _not_passed_before(self, reports_df: DataFrame, batch_id: int) -> DataFrame:
        """Anti-join against earlier batches on the same dates; files are sorted for pruning."""
        dates = reports_df.agg(collect_days(col(DATE))).first()[0]
        existing_df = self.reports.read(before=batch_id).filter(is_in_days(DATE, dates))
        join_conditions = [
            reports_df[name].eqNullSafe(existing_df[name]) for name in self.COLUMNS
        ]
        return reports_df.join(existing_df, join_conditions, "left_anti")

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_page_landing(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the saved case pages as a stream and return the raw records."""
    landing = Landing(spark, landing_dir)
    page_source = ReplaySource(
        "pages", landing.pages(), PAGES_SCHEMA, arrival="page_id"
    )
    return replay(PageLanding(landing.sources(), output), page_source)


def stream_validate_cases(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the case feed as a stream and return every submission with its status."""
    landing = Landing(spark, landing_dir)
    return replay(
        CaseValidation(landing.locations(), output), build_replay_source(landing, CASES)
    )


def stream_drop_resends(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the case feed as a stream and return the distinct reports."""
    landing = Landing(spark, landing_dir)
    return replay(
        ResendDeduplicator(landing.locations(), output),
        build_replay_source(landing, CASES),
    )
