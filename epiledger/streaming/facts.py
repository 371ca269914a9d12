"""Streaming jobs that incrementally maintain daily fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from epiledger.feeds import CASES, CODE, DATE, VAX_STATE, Feed
from epiledger.operators.locations import filter_allowed_locations
from epiledger.operators.merging import higher_seq_wins
from epiledger.operators.shaping import union_by_name
from epiledger.operators.submissions import (
    deduplicate_submissions,
    get_valid_submissions,
)
from epiledger.sources.landing import Landing
from epiledger.streaming.job import StreamJob
from epiledger.streaming.replay import build_replay_source, replay
from epiledger.warehouse.incremental import CleanCaseTable
from epiledger.warehouse.schema import build_fact_spec
from epiledger.warehouse.store import Snapshot
from epiledger.warehouse.table import Table, TableSpec


class CaseCleaning(StreamJob):
    """Incrementally updates the cleaned case table to match a full recompute of all input."""

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.cleaned = CleanCaseTable(self.spark, self.root, locations)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cleaned.absorb(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.cleaned.table.read()


class FactUpserts(StreamJob):
    """Upserts a feed's unrepaired location-level reports, keeping the latest submission per key.

    Rows retain their ``seq``, so an older submission never overwrites a newer one, even with
    out-of-order or duplicate delivery.
    """

    def __init__(self, feed: Feed, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.feed = feed
        self.locations = locations
        self.table = Table(
            self.spark, self.root, build_fact_spec(feed).with_columns(seq="bigint")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        feed = self.feed
        return get_valid_submissions(stream_df, feed).select(
            *feed.keys, *feed.measures, "seq"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = filter_allowed_locations(
            deduplicate_submissions(batch_df, self.feed), self.locations
        )
        validated_batch = self.table.check(self.hold(latest_df))
        self.table.upsert(validated_batch, higher_seq_wins)
        self.after_upsert(validated_batch.days, batch_id)

    def after_upsert(self, affected_dates: Sequence[str], batch_id: int) -> None:
        """Hook for subclasses to refresh data that depends on the batch's report dates."""

    def result(self) -> DataFrame:
        return self.table.read()


class CasesWithVaccinations(StreamJob):
    """Merges the case and vaccination streams into one current row per location and day.

    A stream-stream join can neither update an emitted row nor emit one whose match may still
    arrive. Instead, each feed updates its own columns of the stored row, using its own ``seq``.
    """

    # Columns owned by each feed: the latest submission's seq, followed by its measures.
    SIDES = {
        CASES: ("case_seq", "new_cases", "new_deaths"),
        VAX_STATE: ("vax_seq", "doses_administered", "fully_vaccinated"),
    }

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        column_types = {CODE: "string", DATE: "date"}
        for seq_column, *measures in self.SIDES.values():
            column_types |= {seq_column: "bigint"} | dict.fromkeys(measures, "double")
        spec = TableSpec(
            "cases_with_vaccinations", column_types, (CODE, DATE), monthly=True
        )
        self.table = Table(self.spark, self.root, spec)

    def transform(self, cases_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
        streams_by_feed = {CASES: cases_df, VAX_STATE: vaccinations_df}
        return union_by_name(
            get_valid_submissions(streams_by_feed[feed], feed).select(
                CODE, DATE, col("seq").alias(seq_column), *measures
            )
            for feed, (seq_column, *measures) in self.SIDES.items()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.groupBy(CODE, DATE).agg(
            *(
                max_by(name, columns[0]).alias(name)
                for columns in self.SIDES.values()
                for name in columns
            )
        )
        self.table.upsert(
            self.hold(filter_allowed_locations(latest_df, self.locations)),
            self._newer_sides,
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            CODE,
            DATE,
            isnotnull("case_seq").alias("has_cases"),
            isnotnull("vax_seq").alias("has_vax"),
            *(name for _, *measures in self.SIDES.values() for name in measures),
        )

    def _newer_sides(self, existing: Column, incoming: Column) -> Column:
        fields = []
        for columns in self.SIDES.values():
            seq_column = columns[0]
            is_newer = existing[seq_column].isNull() | (
                incoming[seq_column] > existing[seq_column]
            )
            latest = when(is_newer, incoming).otherwise(existing)
            fields += [latest[name].alias(name) for name in columns]
        return struct(*fields)


def stream_clean_cases(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the case feed as a stream, recomputing repairs affected by late reports."""
    landing = Landing(spark, landing_dir)
    return replay(
        CaseCleaning(landing.locations(), output), build_replay_source(landing, CASES)
    )


def stream_upsert_vax_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed vaccination reports into a copy of the fact table and return that copy."""
    landing = Landing(spark, data_dir)
    job = FactUpserts(VAX_STATE, landing.locations(), output)
    job.table.seed(Snapshot(spark, data_dir).reported(VAX_STATE))
    return replay(job, build_replay_source(landing, VAX_STATE))


def stream_cases_join_vax(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both feeds into one row per location and day, regardless of arrival order."""
    landing = Landing(spark, landing_dir)
    job = CasesWithVaccinations(landing.locations(), output)
    return replay(
        job,
        build_replay_source(landing, CASES),
        build_replay_source(landing, VAX_STATE),
    )
