"""Tests for star schema loads: referential integrity, idempotency and failure recovery."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from epiledger import CASES, VAX_STATE, Landing, Warehouse, clean_feed
from epiledger.plans import deliveries, loading, upserts
from epiledger.warehouse.incremental import CLEAN_CASES
from epiledger.warehouse.store import LoadRefusedError
from epiledger.warehouse.table import Table, UpsertResult
from tests.comparing import assert_tables_equal, collect_column, collect_sorted
from tests.tables import list_data_files, day, with_arrival_metadata, write_tables
from tests.worked_example import RAW_CASES, RAW_VAX_STATE, TABLES, iso_timestamp

# VI's vaccination data arrives in February, but its first case data does not arrive until April.
EARLY_VACCINATIONS = (99, iso_timestamp(3), "VI", *["1"] * 6, datetime(2021, 2, 2))
LATE_CASES = (99, iso_timestamp(3), "VI", *["1"] * 4, datetime(2021, 4, 1))
TABLES_WITH_ORPHAN = TABLES | {"raw_vax_state": [*RAW_VAX_STATE, EARLY_VACCINATIONS]}


def test_load_is_idempotent(spark, example_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    cleaned = loading.clean_landed(Landing(spark, example_dir))
    row_counts = {
        "dim_state": 3,
        "fact_cases": 12,
        "fact_vax_state": 5,
        "fact_vax_national": 14,
    }
    assert warehouse.load(cleaned) == {
        name: UpsertResult(n, n) for name, n in row_counts.items()
    }
    files_before = list_data_files(tmp_path)
    assert warehouse.load(cleaned) == {
        name: UpsertResult(n) for name, n in row_counts.items()
    }
    assert list_data_files(tmp_path) == files_before


def test_load_with_orphan_code_is_refused_before_writing_rows(spark, tmp_path):
    landing_dir = write_tables(tmp_path / "landing", **TABLES_WITH_ORPHAN)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(LoadRefusedError, match="VI") as exc_info:
        warehouse.load(loading.clean_landed(Landing(spark, landing_dir)))
    assert exc_info.value.orphans.collect() == [("VI",)]
    assert warehouse.all_rows().isEmpty()


def test_refused_load_records_all_orphan_codes(spark, tmp_path):
    codes = [f"C{n:02}" for n in range(70)]
    data_dir = write_tables(
        tmp_path / "landing",
        locations=[(code, 1) for code in codes],
        raw_vax_state=with_arrival_metadata(
            [(iso_timestamp(1), code, *["1"] * 6) for code in codes]
        ),
    )
    assert loading.load_star(spark, data_dir, str(tmp_path)).isEmpty()
    assert (
        sorted(
            collect_column(
                spark.read.parquet(f"{tmp_path}/refused_codes"), "state_code"
            )
        )
        == codes
    )


@pytest.mark.parametrize(("stored_code", "rows_after"), [("VI", 36), ("PR", 1)])
def test_vaccinations_without_cases_require_existing_dimension_row(
    spark, tmp_path, stored_code, rows_after
):
    data_dir = write_tables(
        tmp_path, **TABLES_WITH_ORPHAN, stored_states=[(stored_code, 5)]
    )
    assert loading.load_star(spark, data_dir).count() == rows_after


def test_refused_run_records_orphan_codes_and_does_not_block_next_run(spark, tmp_path):
    tables = TABLES_WITH_ORPHAN | {"raw_cases": [*RAW_CASES, LATE_CASES]}
    landing_dir = write_tables(tmp_path / "landing", **tables)
    output_dir = str(tmp_path / "warehouse")
    runs_df = loading.scheduled_reruns(
        spark, landing_dir, output_dir, cutoffs=[date(2021, 3, 1), None]
    )
    assert collect_sorted(
        runs_df.filter("table_name = 'fact_cases'").drop("table_name")
    ) == [
        (1, "refused", 12, 0, 0, 0),
        (2, "loaded", 13, 13, 0, 13),
    ]
    assert collect_column(
        spark.read.parquet(f"{output_dir}/refused_codes"), "state_code"
    ) == ["VI"]


def test_load_can_be_retried_after_task_failure(
    spark, example_dir, example_warehouse, tmp_path
):
    cleaned = loading.clean_landed(Landing(spark, example_dir))

    class FailingWarehouse(Warehouse):
        def check(self, cleaned):
            batches = super().check(cleaned)
            table = self.facts[VAX_STATE]
            error_expr = when(col("state_code") == "WY", raise_error("made-up failure"))
            failing_df = batches[table].rows.withColumn(
                "boosters", error_expr.otherwise(0.0)
            )
            return batches | {table: replace(batches[table], rows=failing_df)}

    with pytest.raises(PySparkException, match="made-up failure"):
        FailingWarehouse(spark, str(tmp_path)).load(cleaned)

    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.cases().count() == cleaned[CASES].count()
    assert warehouse.vax_state().isEmpty()
    warehouse.load(cleaned)
    assert_tables_equal(
        warehouse.all_rows(), Warehouse(spark, example_warehouse).all_rows()
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.etl_end_to_end,
        upserts.load_dimension,
        upserts.upsert_case_facts,
        upserts.backfill_case_totals,
        upserts.clustered_fact_write,
        deliveries.export_fallback_csv,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert first_result.num_rows
    assert_tables_equal(job(spark, odd_dir, str(tmp_path)), first_result)


def test_incremental_refresh_processes_newly_arrived_rows(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "refresh")
    original_upsert = Table.upsert

    def run_refresh(num_rows: int) -> list[tuple]:
        tables = TABLES | {"raw_cases": RAW_CASES[:num_rows]}
        landing = Landing(spark, write_tables(landing_dir, **tables))
        changes_df = upserts.incremental_case_refresh(
            spark, landing.root, output_dir, cutoff=day(1)
        )
        expected_df = clean_feed(landing.raw(CASES), CASES, landing.locations())
        assert_tables_equal(Table(spark, output_dir, CLEAN_CASES).read(), expected_df)
        return [row[1:3] for row in collect_sorted(changes_df)]

    def fail_before_upsert(table, *args):
        if table.spec == CLEAN_CASES and not args[0].isEmpty():
            raise InterruptedError
        return original_upsert(table, *args)

    assert run_refresh(4) == [(day(n), "inserted") for n in range(1, 5)]
    assert run_refresh(6) == [(day(4), "changed"), (day(5), "inserted")]
    assert run_refresh(6) == []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", fail_before_upsert)
        run_refresh(7)
    assert run_refresh(8) == [(day(7), "inserted")]
