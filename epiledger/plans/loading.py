"""Star schema load jobs: end-to-end ETL, incremental loads, crash recovery and scheduled reruns.

A rejected load leaves the tables unchanged. Jobs log the error and still report on the store, or
raise ``LoadRefusedError`` if ``strict`` is set.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from epiledger.feeds import FEEDS, VAX_STATE, Feed
from epiledger.functions.calendar import arrived_before
from epiledger.operators.shaping import union_labelled
from epiledger.plans.cleaning import clean_all
from epiledger.session import run_concurrently
from epiledger.sources.extraction import READING_ORDER, Extraction, extract
from epiledger.sources.landing import Landing
from epiledger.storage import ManagedFolder, create_scratch_folder
from epiledger.warehouse.batch_log import BatchLog
from epiledger.warehouse.controls import compute_control_totals
from epiledger.warehouse.schema import FACT_VAX_STATE
from epiledger.warehouse.store import LoadRefusedError, Snapshot, Warehouse
from epiledger.warehouse.table import Table, UpsertResult

log = logging.getLogger(__name__)

# Default cutoff dates for scheduled_reruns.
RERUN_CUTOFFS = (date(2021, 12, 1), date(2022, 4, 1), None)


def etl_end_to_end(
    spark: SparkSession, landing: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract and clean the three feeds, then load them into the warehouse at ``output``.

    The job is idempotent. Returns all stored rows.
    """
    tables = Landing(spark, landing)
    warehouse = _open_warehouse(spark, output)
    extraction = extract(
        tables.sources(), tables.pages(), f"{warehouse.root}/extraction"
    )
    with refusal_logged(strict):
        load_extraction(extraction, tables.locations(), warehouse)
    return warehouse.all_rows()


def load_extraction(
    extraction: Extraction, locations: DataFrame, warehouse: Warehouse
) -> dict[str, UpsertResult]:
    """Clean and load the extracted records, combining all sources of each feed."""
    raw_feeds = {feed: extraction.raw(feed) for feed in FEEDS}
    return warehouse.load(clean_all(raw_feeds, locations, READING_ORDER))


def load_star(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the cleaned feeds into a warehouse seeded from the historical snapshot.

    Returns all stored rows.
    """
    warehouse = _open_warehouse(spark, output)
    load_onto_history(warehouse, data_dir, strict)
    return warehouse.all_rows()


def load_onto_history(warehouse: Warehouse, data_dir: str, strict: bool) -> None:
    """Concurrently seed the warehouse and clean the feeds from ``data_dir``, then load them."""
    spark = warehouse.spark
    jobs = {
        "history": partial(warehouse.seed, Snapshot(spark, data_dir)),
        "cleaned": partial(clean_landed, Landing(spark, data_dir)),
    }
    with refusal_logged(strict):
        warehouse.load(run_concurrently(spark, jobs)["cleaned"])


def load_star_restart(
    spark: SparkSession, landing: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Simulate crash recovery by interrupting a load mid-write and rerunning it from the start.

    The first run fails with the dimension and cases committed and the vaccinations staged but not
    published. The two runs share only the warehouse directory. The returned control totals must
    match those of an uninterrupted load.
    """
    crashing_warehouse = _open_warehouse(spark, output)
    crashing_warehouse.facts[VAX_STATE] = _CrashingTable(
        spark, crashing_warehouse.root, FACT_VAX_STATE
    )
    restarted_warehouse = Warehouse(spark, crashing_warehouse.root)
    with refusal_logged(strict):
        with suppress(InterruptedError):
            crashing_warehouse.load(clean_landed(Landing(spark, landing)))
        restarted_warehouse.load(clean_landed(Landing(spark, landing)))
    return compute_control_totals(restarted_warehouse.tables.values())


def scheduled_reruns(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    cutoffs: Sequence[date | None] = RERUN_CUTOFFS,
    strict: bool = False,
) -> DataFrame:
    """Rerun the load as of each cutoff date, logging each run's status and upsert counts.

    Each run reprocesses all data received before its cutoff (everything if None), picking up
    late-arriving and corrected reports. It also backfills any earlier rejected run, so only a
    rejection of the final run can fail the job.
    """
    tables = Landing(spark, landing)
    warehouse = _open_warehouse(spark, output)
    run_log = BatchLog(spark, f"{warehouse.root}/load_log")
    for run_no, cutoff in enumerate(cutoffs, start=1):
        with refusal_logged(strict and run_no == len(cutoffs)):
            load_with_run_log(warehouse, clean_landed(tables, cutoff), run_log, run_no)
    return run_log.read()


def load_with_run_log(
    warehouse: Warehouse,
    cleaned: Mapping[Feed, DataFrame],
    run_log: BatchLog,
    run_no: int,
) -> None:
    """Attempt a load and write one run log row per table, even if the load is rejected."""
    try:
        results = warehouse.load(cleaned)
    except LoadRefusedError as error:
        rejected_results = {
            name: UpsertResult(count) for name, count in error.batch_rows.items()
        }
        run_log.write(
            _build_run_report(warehouse, run_no, "refused", rejected_results), run_no
        )
        raise
    run_log.write(_build_run_report(warehouse, run_no, "loaded", results), run_no)


def _build_run_report(
    warehouse: Warehouse, run_no: int, status: str, results: Mapping[str, UpsertResult]
) -> DataFrame:
    counts_by_table = {
        name: warehouse.tables[name]
        .read()
        .agg(
            *(
                lit(value).cast("bigint").alias(field)
                for field, value in vars(result).items()
            ),
            F.count("*").alias("stored_rows"),
        )
        for name, result in results.items()
    }
    return union_labelled("table_name", counts_by_table).select(
        lit(run_no).alias("run_no"),
        "table_name",
        lit(status).alias("status"),
        "batch_rows",
        "inserted",
        "changed",
        "stored_rows",
    )


def clean_landed(tables: Landing, before: date | None = None) -> dict[Feed, DataFrame]:
    """Clean the three landed feeds, optionally using only rows received before a cutoff date."""
    raw_feeds = {feed: tables.raw(feed) for feed in FEEDS}
    if before is not None:
        raw_feeds = {
            feed: df.filter(arrived_before(before)) for feed, df in raw_feeds.items()
        }
    return clean_all(raw_feeds, tables.locations())


def _open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))


@contextmanager
def refusal_logged(strict: bool = False) -> Iterator[None]:
    """Log and suppress ``LoadRefusedError`` so the job can continue, or re-raise if ``strict``."""
    try:
        yield
    except LoadRefusedError as error:
        if strict:
            raise
        log.error("%s", error)


class _CrashingTable(Table):
    """A table that simulates a crash after staging its files but before publishing them."""

    def publish(self, staged: ManagedFolder, *moves: Sequence[str] | None) -> None:
        log.info("Stopping before %s is published.", staged.path)
        raise InterruptedError(staged.path)
