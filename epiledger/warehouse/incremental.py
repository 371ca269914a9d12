"""Incremental updates to the cleaned case table, without reprocessing its full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, MONTH
from epiledger.functions.calendar import collect_days, is_in_days, month_start
from epiledger.functions.series import ROLLING_WINDOW_ROWS, date_ordered_window
from epiledger.operators.cleaning import clean_series
from epiledger.operators.locations import filter_allowed_locations
from epiledger.operators.merging import with_outcome
from epiledger.operators.submissions import (
    ARRIVAL_ORDER,
    get_recent_submissions,
    get_valid_submissions,
)
from epiledger.storage import write_table
from epiledger.warehouse.batch_log import BatchLog
from epiledger.warehouse.schema import FACT_CASES
from epiledger.warehouse.table import Table, TableSpec

CLEAN_CASES = TableSpec(
    "clean_cases",
    {**FACT_CASES.columns, "population": "bigint"},
    CASES.keys,
    monthly=True,
)
_REPORTED_DATES = TableSpec(
    "reported_dates", {CODE: "string", "dates": "array<date>"}, [CODE]
)


class CleanCaseTable:
    """An incrementally cleaned case table that matches a full recompute after every batch.

    Also maintains a change log for downstream consumers, the submissions that can still affect
    cleaning (partitioned by month), and an index of each location's reported dates. The index is
    used to prune the month partitions that a batch does not need.
    """

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame):
        self.root = root
        self.locations = locations
        self.table = Table(spark, root, CLEAN_CASES)
        self.changes = BatchLog(spark, f"{root}/changes")
        self._submissions = BatchLog(spark, f"{root}/submissions", partition_by=[MONTH])
        self._reported_dates = Table(spark, root, _REPORTED_DATES)

    def absorb(self, raw_df: DataFrame, batch_id: int, note: str = "") -> DataFrame:
        """Process a batch of raw rows and return the cleaned rows marked 'inserted' or 'changed'.

        Batch IDs must be consecutive. Changes are logged, along with ``note``, before they are
        applied. A retry of the last batch therefore reapplies the logged changes instead of
        computing an empty diff and losing them.
        """
        self.table.open_for_writing()
        changes_df = self.changes.completed(batch_id)
        if changes_df is None:
            recent_df = get_recent_submissions(
                get_valid_submissions(raw_df, CASES), CASES
            )
            batch_df = self._submissions.write(
                recent_df.withColumn(MONTH, month_start()), batch_id
            )
            ranges_df = write_table(self._reach(batch_df), "current_reach", self.root)
            self._reported_dates.upsert(ranges_df)
            changes_df = self.changes.write(
                self._differing_rows(batch_df, ranges_df), batch_id, note
            )
        if self.changes.next_id() == batch_id + 1:
            self.table.upsert(changes_df)
        return changes_df

    def _reach(self, batch_df: DataFrame) -> DataFrame:
        """Return each batch location's reported dates, first affected date and lookback start.

        Cleaning only looks backward, so rows before the first affected date cannot change. The
        lookback covers seven reported dates: six for the first rolling average, plus one to
        impute the oldest of those.
        """
        known_dates = coalesce("dates", "arrived")
        lookback_pos = (
            array_position("dates", col("touched_from")) - ROLLING_WINDOW_ROWS
        )
        return (
            batch_df.groupBy(CODE)
            .agg(collect_set(DATE).alias("arrived"), F.min(DATE).alias("touched_from"))
            .join(self._reported_dates.open_for_writing().read(), CODE, "left")
            .withColumn("dates", sort_array(array_union(known_dates, "arrived")))
            .withColumn("needed_from", get("dates", greatest(lookback_pos - 1, lit(0))))
            .drop("arrived")
        )

    def _differing_rows(self, batch_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Recompute each location from its first affected date and return new or changed rows."""
        is_needed = col(DATE) >= col("needed_from")
        is_affected = col(DATE) >= col("touched_from")
        needed_months, affected_days = (
            ranges_df.withColumn(DATE, explode("dates"))
            .filter(is_needed)
            .agg(
                collect_days(month_start()), collect_days(when(is_affected, col(DATE)))
            )
            .first()
        )
        # Deduplicate across batches so a redelivered submission is not its own previous row.
        is_duplicate = (
            lag("seq")
            .over(date_ordered_window(ties=ARRIVAL_ORDER))
            .eqNullSafe(col("seq"))
        )
        history_df = (
            self._submissions.read(schema=batch_df.schema)
            .filter(is_in_days(MONTH, needed_months))
            .join(
                filter_allowed_locations(ranges_df.drop("dates"), self.locations), CODE
            )
            .filter(is_needed)
            .withColumn("is_copy", is_duplicate)
            .filter("NOT is_copy")
        )
        cleaned_df = clean_series(history_df, CASES, extra_columns=["touched_from"])
        recomputed_df = cleaned_df.filter(is_affected).drop("touched_from")
        stored_df = self.table.read_days(affected_days)
        return with_outcome(recomputed_df, stored_df, CASES.keys).filter(
            "outcome != 'unchanged'"
        )
