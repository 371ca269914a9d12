"""Data store implementations: a writable warehouse and a read-only flat snapshot."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.feeds import CASES, CODE, DATE, FEEDS, VAX_NATIONAL, VAX_STATE, Feed
from epiledger.functions.calendar import in_date_range
from epiledger.operators.cleaning import with_case_averages, with_daily_doses
from epiledger.operators.constraints import find_orphan_keys
from epiledger.operators.shaping import union_labelled
from epiledger.operators.snapshots import filter_to_latest_date
from epiledger.session import run_concurrently
from epiledger.storage import Folder, write_table
from epiledger.warehouse.batch_log import BatchLog
from epiledger.warehouse.schema import DIM_STATE, FACTS, build_fact_spec
from epiledger.warehouse.table import ValidatedBatch, Table, UpsertResult


class StoreNotFoundError(FileNotFoundError):
    """No warehouse or snapshot exists at the given path."""


class LoadRefusedError(ValueError):
    """A load was rejected because vaccination rows reference codes missing from the dimension.

    Attributes:
        orphans: All orphan codes, as written to the directory named in the error message.
        batch_rows: The input row count for each table.
    """

    def __init__(
        self, orphans: DataFrame, orphans_path: str, batch_rows: Mapping[str, int]
    ):
        count, example = orphans.agg(F.count("*"), F.min(CODE)).first()
        super().__init__(
            f"Load refused: {count} codes, such as {example!r}, have vaccinations but no cases. "
            f"All are listed in {orphans_path}."
        )
        self.orphans = orphans
        self.batch_rows = batch_rows


class Store(ABC):
    """Read interface used by reports.

    Averages and daily doses are computed at read time, and only if a query uses them. The values
    stored by a load cannot be reused: they are null for older history and were computed without it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def states(self) -> DataFrame:
        """Read each location code with its population."""

    @abstractmethod
    def reported(
        self, feed: Feed, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a feed's facts without derived columns, optionally in a range of report dates."""

    def latest(self, feed: Feed) -> DataFrame:
        """Read a feed's reported facts for its latest date."""
        return filter_to_latest_date(self.reported(feed))

    def cases(self, start: date | None = None, end: date | None = None) -> DataFrame:
        # Rolling averages need earlier rows, so only the end date filter can be pushed down.
        return with_case_averages(self.reported(CASES, end=end)).filter(
            in_date_range(start, None)
        )

    def vax_state(self) -> DataFrame:
        return self.reported(VAX_STATE)

    def vax_national(self) -> DataFrame:
        return with_daily_doses(self.reported(VAX_NATIONAL))


class Warehouse(Store):
    """The four star schema tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.dimension = Table(spark, root, DIM_STATE)
        self.facts = {feed: Table(spark, root, spec) for feed, spec in FACTS.items()}

    @property
    def tables(self) -> dict[str, Table]:
        return {
            table.spec.name: table for table in (self.dimension, *self.facts.values())
        }

    def states(self) -> DataFrame:
        return self.dimension.read()

    def reported(
        self, feed: Feed, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        return self.facts[feed].read(start, end).select(*build_fact_spec(feed).columns)

    def latest(self, feed: Feed) -> DataFrame:
        table = self.facts[feed]
        df = table.read_last_month() if table.spec.monthly else table.read()
        return filter_to_latest_date(df.select(*build_fact_spec(feed).columns))

    def all_rows(self) -> DataFrame:
        """Return the union of all four tables, with each row's source in ``table_name``."""
        df = union_labelled(
            "table_name", {name: t.read() for name, t in self.tables.items()}
        )
        keys = ["table_name", CODE, DATE]
        return df.select(*keys, *df.drop(*keys).columns)

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view with the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def seed(self, snapshot: Snapshot) -> None:
        """Initialize a new warehouse from a snapshot, leaving derived columns null."""
        seed_dfs = {self.dimension: snapshot.states()}
        seed_dfs |= {
            table: snapshot.reported(feed) for feed, table in self.facts.items()
        }
        run_concurrently(
            self.spark, {t: partial(t.seed, df) for t, df in seed_dfs.items()}
        )

    def check(
        self, cleaned_dfs: Mapping[Feed, DataFrame]
    ) -> dict[Table, ValidatedBatch]:
        """Create missing tables and validate a load's keys, without loading any rows.

        The dimension is populated only from the case feed, so only vaccination rows can be
        orphaned. Each rejected load appends a batch of its orphan codes to ``refused_codes``.

        Raises:
            KeyViolationError: If a key is null or duplicated.
            LoadRefusedError: If a vaccination code is in neither the dimension nor the case batch.
        """
        for table in self.tables.values():
            table.open_for_writing()
        states_df = write_table(
            cleaned_dfs[CASES].select(*DIM_STATE.columns).distinct(), "states"
        )
        input_dfs = {self.dimension: states_df} | {
            self.facts[feed]: cleaned_dfs[feed] for feed in FEEDS
        }
        orphans_df = find_orphan_keys(
            cleaned_dfs[VAX_STATE], states_df.unionByName(self.states()), CODE
        )
        checks = {table: partial(table.check, df) for table, df in input_dfs.items()}
        batches = run_concurrently(self.spark, checks | {"orphans": orphans_df.count})
        if batches.pop("orphans"):
            rejection_log = BatchLog(self.spark, f"{self.root}/refused_codes")
            logged_orphans_df = rejection_log.write(orphans_df, rejection_log.next_id())
            row_counts = {
                table.spec.name: batch.row_count for table, batch in batches.items()
            }
            raise LoadRefusedError(
                logged_orphans_df, rejection_log.folder.path, row_counts
            )
        return batches

    def load(self, cleaned_dfs: Mapping[Feed, DataFrame]) -> dict[str, UpsertResult]:
        """Validate the cleaned feeds, then upsert the dimension followed by the three fact tables.

        Loads are idempotent, so one that was interrupted at any point can safely be rerun.
        """
        batches = self.check(cleaned_dfs)
        results = {DIM_STATE.name: self.dimension.upsert(batches[self.dimension])}
        upserts = {
            t.spec.name: partial(t.upsert, batches[t]) for t in self.facts.values()
        }
        return results | run_concurrently(self.spark, upserts)


class Snapshot(Store):
    """A read-only export of a warehouse: ``stored_*.parquet`` with reported measures only."""

    def states(self) -> DataFrame:
        return self._read("states", DIM_STATE.schema)

    def reported(
        self, feed: Feed, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        return self._read(feed.name, build_fact_spec(feed).schema).filter(
            in_date_range(start, end)
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/stored_{name}.parquet"
        )


def open_store(spark: SparkSession, path: str) -> Store:
    """Open the warehouse or snapshot at ``path`` for reading.

    Raises:
        StoreNotFoundError: If the path contains neither.
    """
    entries = Folder(spark, path).names()
    if DIM_STATE.name in entries:
        return Warehouse(spark, path)
    if any(name.startswith("stored_") for name in entries):
        return Snapshot(spark, path)
    raise StoreNotFoundError(f"No warehouse or snapshot at {path}; run a load first.")
