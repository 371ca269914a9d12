"""Streaming jobs that monitor the case feed's volume, rejected rows and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    window,
)

from epiledger.feeds import CASES, CODE
from epiledger.functions.calendar import LATE_AFTER_DAYS, arrival_day, days_to_arrive
from epiledger.functions.series import running_total
from epiledger.operators.locations import (
    filter_allowed_locations,
    stream_with_is_allowed,
)
from epiledger.operators.submissions import has_key, with_typed_fields
from epiledger.sources.landing import Landing
from epiledger.storage import write_table
from epiledger.streaming.job import StreamJob
from epiledger.streaming.replay import build_replay_source, replay
from epiledger.warehouse.batch_log import BatchLog
from epiledger.warehouse.table import Table, TableSpec

# A longer gap than this between a location's submissions counts as an outage.
OUTAGE_THRESHOLD = timedelta(hours=72)

_RUN_FIELDS = "first_received_at: timestamp_ntz, last_received_at: timestamp_ntz, submissions: bigint"

# Runs are days apart, so elapsed time bounds the size of each location's array.
REPORTING_RUNS = TableSpec(
    "reporting_runs",
    {CODE: "string", "runs": f"array<struct<{_RUN_FIELDS}>>", "batch_id": "bigint"},
    keys=[CODE],
)


class FeedHealth(StreamJob):
    """Counts submissions, rejected rows and late reports in 24-hour windows sliding by 6 hours.

    State grows by only four small rows a day, so windows are never evicted.
    """

    output_mode = "update"

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        self.updates = BatchLog(self.spark, f"{self.root}/health")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_key_present = has_key(CASES)
        is_accepted = is_key_present & col("is_allowed")
        is_late = days_to_arrive() > LATE_AFTER_DAYS
        metrics = {
            "rows_in": count("*"),
            "null_keys": count_if(~is_key_present),
            "unknown_codes": count_if(is_key_present & ~is_accepted),
            "accepted": count_if(is_accepted),
            "late_reports": count_if(is_accepted & is_late),
        }
        return (
            stream_with_is_allowed(with_typed_fields(stream_df, CASES), self.locations)
            .groupBy(window("received_at", "24 hours", "6 hours"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .selectExpr(
                "window.start AS window_start", "window.end AS window_end", *metrics
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updates.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.updates.current(["window_start"])


class ReportingRuns(StreamJob):
    """Sessionizes each location's submissions into reporting runs separated by outages.

    Unlike a session window, this exposes runs that are still open and lets a late row merge two
    runs. Each batch is pre-aggregated to one interval per location and day, so high-volume
    locations cause no skew. Only the runs of locations present in the batch are merged.
    """

    def __init__(self, locations: DataFrame, output: str | None = None):
        super().__init__(locations.sparkSession, output)
        self.locations = locations
        self.table = Table(self.spark, self.root, REPORTING_RUNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(col(CASES.code_field).alias(CODE), "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.table.open_for_writing().read()
        # Counts are additive, so skip batches that were already merged to avoid double counting.
        if not stored_df.filter(col("batch_id") >= batch_id).isEmpty():
            return
        daily_df = batch_df.groupBy(CODE, arrival_day()).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("submissions"),
        )
        spans_df = write_table(
            filter_allowed_locations(daily_df, self.locations),
            "current_spans",
            self.root,
        )
        existing_runs_df = stored_df.join(spans_df, CODE, "left_semi").select(
            CODE, inline("runs")
        )
        merged_df = merge_spans(
            existing_runs_df.union(spans_df.select(existing_runs_df.columns))
        )
        runs = sort_array(collect_list(struct(*merged_df.drop(CODE).columns)))
        batch_df = merged_df.groupBy(CODE).agg(
            runs.alias("runs"), lit(batch_id).alias("batch_id")
        )
        self.table.upsert(self.hold(batch_df))

    def result(self) -> DataFrame:
        return self.table.read().select(CODE, inline("runs"))


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each location's intervals that overlap or are at most ``OUTAGE_THRESHOLD`` apart."""
    arrival_window = Window.partitionBy(CODE).orderBy(
        "first_received_at", "last_received_at"
    )
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_outage = (
        col("first_received_at")
        > F.max("last_received_at").over(preceding_window) + OUTAGE_THRESHOLD
    )
    return (
        spans_df.withColumn("resumes", follows_outage.eqNullSafe(True).cast("int"))
        .withColumn("outages", running_total("resumes", arrival_window))
        .groupBy(CODE, "outages")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("submissions").alias("submissions"),
        )
        .drop("outages")
    )


def stream_feed_health(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the case feed and return volume, reject and late-report counts per sliding window."""
    landing = Landing(spark, landing_dir)
    return replay(
        FeedHealth(landing.locations(), output), build_replay_source(landing, CASES)
    )


def stream_reporting_runs(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the case feed and return each location's continuous reporting runs."""
    landing = Landing(spark, landing_dir)
    return replay(
        ReportingRuns(landing.locations(), output), build_replay_source(landing, CASES)
    )
