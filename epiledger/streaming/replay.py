"""Replay historical landing data through a streaming job to backfill tables or test a change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epiledger.feeds import Feed
from epiledger.operators.submissions import require_columns
from epiledger.sources.landing import Landing
from epiledger.streaming.job import StreamJob, read_inbox
from epiledger.warehouse.batch_log import BatchLog

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class ReplaySource:
    """A landing table to replay, with its streaming schema and arrival-order column."""

    name: str
    rows: DataFrame
    schema: str
    arrival: str

    def deliver_next(self, inbox: BatchLog, num_deliveries: int) -> None:
        """Write the next batch of rows to the inbox.

        The arrival range is split into ``num_deliveries`` equal intervals; any further call
        writes all remaining rows. Each batch records a high-water mark for the next to resume
        from, so no row is delivered twice.
        """
        batch_id = inbox.next_id()
        high_water_mark = inbox.note(batch_id - 1)
        pending_df = (
            self.rows.filter(self._is_after(high_water_mark))
            if high_water_mark
            else self.rows
        )
        min_arrival, max_arrival = pending_df.agg(
            F.min(self.arrival), F.max(self.arrival)
        ).first()
        if min_arrival is not None:
            high_water_mark = str(
                min_arrival
                + (max_arrival - min_arrival) // max(num_deliveries - batch_id, 1)
            )
            pending_df = pending_df.filter(~self._is_after(high_water_mark))
        inbox.write(pending_df, batch_id, high_water_mark)

    def _is_after(self, cutoff: str) -> Column:
        return col(self.arrival) > lit(cutoff).cast(
            self.rows.schema[self.arrival].dataType
        )


def build_replay_source(landing: Landing, feed: Feed) -> ReplaySource:
    raw_df = landing.raw(feed)
    require_columns(raw_df, feed, ["seq", "received_at", *feed.required_fields])
    return ReplaySource(feed.name, raw_df, feed.landed_schema, "received_at")


def replay(
    job: StreamJob, *sources: ReplaySource, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Write each source to the job's inbox in arrival order and return the job's result.

    The job starts and stops once per delivery, so every delivery after the first resumes from the
    checkpoint, as a scheduled run would. Replaying into the same directory continues from the
    previous replay and picks up any rows that have arrived since.
    """
    inboxes = [
        BatchLog(job.spark, f"{job.root}/inbox/{source.name}") for source in sources
    ]
    for _ in range(max(num_deliveries - min(inbox.next_id() for inbox in inboxes), 1)):
        streams = []
        for source, inbox in zip(sources, inboxes):
            source.deliver_next(inbox, num_deliveries)
            streams.append(read_inbox(job.spark, inbox.folder.path, source.schema))
        job.start(*streams).awaitTermination()
    return job.result()
