"""Single-table maintenance: upserts, backfills, incremental refreshes and clustered writes."""

import json
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epiledger.feeds import CASES, CODE, VAX_STATE
from epiledger.functions.calendar import arrived_before
from epiledger.operators.cleaning import clean_feed
from epiledger.operators.locations import filter_allowed_locations
from epiledger.operators.merging import Resolver, batch_wins, batch_wins_on_record
from epiledger.operators.submissions import (
    deduplicate_submissions,
    get_valid_submissions,
)
from epiledger.session import run_concurrently
from epiledger.sources.landing import Landing
from epiledger.storage import create_scratch_folder, write_table
from epiledger.warehouse.controls import compute_control_totals
from epiledger.warehouse.incremental import CLEAN_CASES, CleanCaseTable
from epiledger.warehouse.schema import DIM_STATE, build_fact_spec
from epiledger.warehouse.store import Snapshot, open_store
from epiledger.warehouse.table import Table, TableSpec

# Default date of the previous refresh.
REFRESH_CUTOFF = date(2022, 6, 1)


def load_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the case feed's codes into a copy of the dimension and return each row's outcome.

    The incoming population overwrites the stored value, even if it is null. No code is deleted.
    """
    tables = Landing(spark, data_dir)
    existing = Snapshot(spark, data_dir).states()
    codes = get_valid_submissions(tables.raw(CASES), CASES).select(CODE).distinct()
    merged = _upsert_with_outcomes(
        DIM_STATE, existing, filter_allowed_locations(codes, tables.locations()), output
    )
    before = existing.withColumnRenamed("population", "old_population")
    return merged.join(before, CODE, "left").select(
        CODE, "population", "old_population", "outcome"
    )


def upsert_case_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each report's latest submission, without imputation, into a copy of the stored cases.

    Every resulting row is classified as 'inserted', 'changed', 'unchanged' or 'kept'.
    """
    tables = Landing(spark, data_dir)
    existing = Snapshot(spark, data_dir).reported(CASES)
    deduplicated = deduplicate_submissions(
        get_valid_submissions(tables.raw(CASES), CASES), CASES
    )
    batch = filter_allowed_locations(deduplicated, tables.locations())
    return _upsert_with_outcomes(build_fact_spec(CASES), existing, batch, output)


def backfill_case_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean a batch of restated totals and upsert it into a copy of the stored cases.

    The upsert replaces whole rows and the batch has no daily values, so restated dates lose theirs.
    The ``backfilled`` column flags the affected rows.
    """
    tables = Landing(spark, data_dir)
    backfill = tables.case_backfill().select("seq", *CASES.required_fields).distinct()
    restated = clean_feed(backfill, CASES, tables.locations()).select(
        *CASES.keys, *CASES.totals
    )
    return _upsert_copy(
        build_fact_spec(CASES).with_columns(backfilled="boolean"),
        Snapshot(spark, data_dir).reported(CASES).withColumn("backfilled", lit(False)),
        restated.withColumn("backfilled", lit(True)),
        output,
    )


def incremental_case_refresh(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    cutoff: date = REFRESH_CUTOFF,
) -> DataFrame:
    """Apply new submissions to the cleaned case table and return only the changed rows.

    This includes dates with no new submission whose imputed, filled or moving-average values
    changed. A new ``output`` is initialised from submissions received before ``cutoff``. Each
    refresh saves a high-water mark that the next one resumes from, so a run with no new
    submissions changes and returns no rows.
    """
    tables = Landing(spark, landing)
    raw = tables.raw(CASES)
    clean_table = CleanCaseTable(
        spark, output or create_scratch_folder(spark, "refresh"), tables.locations()
    )
    if batch_id := clean_table.changes.next_id():
        # Replay the last batch, in case that run logged its changes but failed to apply them.
        clean_table.absorb(raw.limit(0), batch_id - 1)
    else:
        clean_table.absorb(raw.filter(arrived_before(cutoff)), batch_id)
        batch_id += 1
    watermark = clean_table.changes.note(batch_id - 1)
    batch = raw.filter(
        _arrived_after(*json.loads(watermark)) if watermark else ~arrived_before(cutoff)
    )
    new_watermark = list(
        raw.agg(F.max("seq"), F.max("received_at").cast("string")).first()
    )
    changes = clean_table.absorb(
        batch,
        batch_id,
        watermark if None in new_watermark else json.dumps(new_watermark),
    )
    value_cols = [name for name in CLEAN_CASES.columns if name not in CASES.keys]
    return changes.select(*CASES.keys, "outcome", *value_cols)


def clustered_fact_write(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Copy both location-level fact tables into a layout optimised for date and location filters.

    The output is partitioned by month, and each file holds a sorted range of codes. Returns control
    totals for the written tables.
    """
    warehouse = open_store(spark, store)
    output = output or create_scratch_folder(spark, "clustered")
    feeds = (CASES, VAX_STATE)
    rows_by_table = {
        Table(spark, output, build_fact_spec(feed)): warehouse.reported(feed)
        for feed in feeds
    }
    writes = {
        table: partial(table.seed, rows, batch_wins)
        for table, rows in rows_by_table.items()
    }
    run_concurrently(spark, writes)
    return compute_control_totals(rows_by_table, with_dates=True)


def _arrived_after(seq: int, timestamp: str) -> Column:
    return (col("seq") > seq) | (
        col("received_at") > lit(timestamp).cast("timestamp_ntz")
    )


def _upsert_copy(
    spec: TableSpec,
    existing: DataFrame,
    batch: DataFrame,
    output: str | None,
    resolver: Resolver = batch_wins,
) -> DataFrame:
    """Upsert a batch into a copy of the existing rows and read back the resulting table."""
    spark = existing.sparkSession
    table = Table(spark, output or create_scratch_folder(spark, "upsert"), spec)
    jobs = {
        "copy": partial(table.seed, existing),
        "batch": partial(write_table, batch, "batch"),
    }
    table.upsert(run_concurrently(spark, jobs)["batch"], resolver)
    return table.read()


def _upsert_with_outcomes(
    spec: TableSpec, existing: DataFrame, batch: DataFrame, output: str | None
) -> DataFrame:
    """Upsert into a copy, recording each row's ``outcome`` to avoid a separate diff."""
    return _upsert_copy(
        spec.with_columns(outcome="string"),
        existing.withColumn("outcome", lit("kept")),
        batch.withColumn("outcome", lit("inserted")),
        output,
        batch_wins_on_record,
    )
