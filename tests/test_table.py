"""Tests for keyed tables: upserts, file layout and recovery from interrupted writes."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql.functions import col, input_file_name

from epiledger.operators.merging import higher_seq_wins, merge_rows
from epiledger.storage import Folder
from epiledger.warehouse.batch_log import BatchLog
from epiledger.warehouse.table import (
    KeyViolationError,
    SchemaMismatchError,
    Table,
    TableSpec,
    UpsertResult,
)
from tests.comparing import collect_column, collect_sorted
from tests.plans import count_scanned_rows
from tests.tables import list_data_files, day, make_df

SPEC = TableSpec(
    "facts",
    {"state_code": "string", "report_date": "date", "cases": "double", "seq": "bigint"},
    ["state_code", "report_date"],
    monthly=True,
)
JANUARY = day(5)
FEBRUARY = day(36)
MARCH = day(64)
STORED_ROWS = [("A", JANUARY, 1, 10), ("A", FEBRUARY, 2, 10), ("B", FEBRUARY, None, 10)]


@pytest.fixture(params=[True, False], ids=["monthly", "whole"])
def table(request, spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(SPEC, monthly=request.param))
    assert table.upsert(make_df(spark, SPEC.schema, STORED_ROWS)) == UpsertResult(
        3, inserted=3
    )
    return table


def test_upsert_replaces_matched_rows_inserts_new_rows_and_preserves_others(
    spark, table
):
    batch = [("A", FEBRUARY, None, 11), ("B", FEBRUARY, None, 10), ("C", MARCH, 5, 12)]
    assert table.upsert(make_df(spark, SPEC.schema, batch)) == UpsertResult(
        3, inserted=1, changed=1
    )
    assert collect_sorted(table.read()) == [STORED_ROWS[0], *batch]


def test_replayed_or_empty_batch_does_not_rewrite_files(spark, table, tmp_path):
    original_files = list_data_files(tmp_path)
    assert table.upsert(make_df(spark, SPEC.schema, STORED_ROWS)) == UpsertResult(3)
    assert table.upsert(make_df(spark, SPEC.schema, [])) == UpsertResult(0)
    assert list_data_files(tmp_path) == original_files


@pytest.mark.parametrize("table", [True], indirect=True)
def test_upsert_rewrites_only_changed_partitions(spark, table, tmp_path):
    january_partition = tmp_path / "facts" / "report_month=2021-01-01"
    original_files = list_data_files(january_partition)
    table.upsert(make_df(spark, SPEC.schema, [STORED_ROWS[0], ("A", FEBRUARY, 9, 11)]))
    assert original_files and list_data_files(january_partition) == original_files


def test_single_row_update_rewrites_one_file_and_insert_only_appends(spark, tmp_path):
    rows = [(f"C{n:02}", FEBRUARY, n, 1) for n in range(40)]
    table = Table(spark, str(tmp_path), replace(SPEC, file_rows=5))
    table.upsert(make_df(spark, SPEC.schema, rows))
    original_files = list_data_files(tmp_path / "facts")
    assert len(original_files) == 8

    rows.append(("C07", day(37), 0, 2))
    table.upsert(make_df(spark, SPEC.schema, rows[-1:]))
    assert original_files < list_data_files(tmp_path / "facts")
    rows[21] = ("C21", FEBRUARY, 99, 3)
    table.upsert(make_df(spark, SPEC.schema, [rows[21]]))
    (replaced_file,) = original_files - list_data_files(tmp_path / "facts")
    assert [path.name for path in list_data_files(tmp_path / "_replaced")] == [
        replaced_file.name
    ]
    assert collect_sorted(table.read()) == sorted(rows)


def test_upsert_skips_staging_for_unchanged_batch(spark, table, monkeypatch):
    later_rows = [("A", day(37), 3, 11)]
    table.upsert(make_df(spark, SPEC.schema, later_rows))
    monkeypatch.setattr(
        Folder, "create", lambda folder: pytest.fail(f"Made {folder.path}")
    )
    assert table.upsert(
        make_df(spark, SPEC.schema, STORED_ROWS + later_rows)
    ) == UpsertResult(4)


@pytest.mark.parametrize("table", [True], indirect=True)
def test_rerun_merges_only_changed_partitions(spark, table, monkeypatch):
    merged_dates = []

    def merge_rows_spy(target_df, source_df, *args):
        merged_dates.extend(
            set(collect_column(df, "report_date")) for df in (target_df, source_df)
        )
        return merge_rows(target_df, source_df, *args)

    monkeypatch.setattr("epiledger.warehouse.table.merge_rows", merge_rows_spy)
    rows = [*STORED_ROWS, ("C", MARCH, 5, 12)]
    assert table.upsert(make_df(spark, SPEC.schema, rows)) == UpsertResult(
        4, inserted=1
    )
    assert merged_dates == []
    rows[1] = ("A", FEBRUARY, 9, 13)
    assert table.upsert(make_df(spark, SPEC.schema, rows)) == UpsertResult(4, changed=1)
    assert merged_dates == [{FEBRUARY}, {FEBRUARY}]
    assert collect_sorted(table.read()) == rows


def test_upsert_detects_swapped_values_as_changes(spark, tmp_path):
    spec = SPEC.with_columns(deaths="double", ages="array<int>")
    table = Table(spark, str(tmp_path), spec)
    first = (5.0, 1, None, [1, None])
    second = (6.0, 1, None, [1, None])
    versions = [
        ((first, second), UpsertResult(2, inserted=2)),
        ((second, first), UpsertResult(2, changed=2)),
        ((second, (5.0, None, None, [1, None])), UpsertResult(2, changed=1)),
        ((second, (None, None, 5.0, [1, None])), UpsertResult(2, changed=1)),
        ((second, (None, None, 5.0, [None, 1])), UpsertResult(2, changed=1)),
    ]
    for values, expected in versions:
        rows = [("A", day(n), *value) for n, value in enumerate(values, start=30)]
        assert table.upsert(spark.createDataFrame(rows, spec.schema)) == expected
        assert table.read().orderBy("report_date").collect() == rows


def test_check_returns_distinct_dates_and_state_code_range(spark, tmp_path):
    keys = [
        ("M", day(1)),
        ("M", day(31)),
        ("N", day(31)),
        ("B", day(32)),
        ("X", day(90)),
    ]
    keys_df = make_df(spark, "state_code string, report_date date", keys)
    batch_stats = Table(spark, str(tmp_path), SPEC).check(keys_df)
    assert batch_stats.days == ["2021-01-01", "2021-01-31", "2021-02-01", "2021-03-31"]
    assert (batch_stats.row_count, batch_stats.codes) == (5, ["B", "X"])


def test_rows_per_task_stay_bounded_as_batch_size_grows(spark, tmp_path):
    def make_reports(size: int, cases: int):
        return make_df(
            spark, SPEC.schema, [(f"C{n:03}", FEBRUARY, cases, 1) for n in range(size)]
        )

    def get_max_rows_per_task() -> int:
        return max(
            collect_column(table.read().groupBy(input_file_name()).count(), "count")
        )

    table = Table(spark, str(tmp_path), replace(SPEC, task_rows=100))
    table.seed(make_reports(400, 1))
    assert get_max_rows_per_task() <= 120
    assert table.upsert(make_reports(800, 2)) == UpsertResult(
        800, inserted=400, changed=400
    )
    assert get_max_rows_per_task() <= 120
    assert collect_sorted(table.read()) == collect_sorted(make_reports(800, 2))


def test_upsert_aligns_columns_by_name(spark, table):
    df = make_df(
        spark, "note string, report_date date, state_code string", [("x", MARCH, "C")]
    )
    table.upsert(df)
    assert table.read(start=MARCH).collect() == [("C", MARCH, None, None)]


def test_reseeding_inserts_missing_keys_without_overwriting_existing_rows(spark, table):
    table.seed(
        make_df(spark, SPEC.schema, [("A", JANUARY, 7, 99), ("C", JANUARY, 8, 1)])
    )
    assert collect_sorted(table.read()) == [*STORED_ROWS, ("C", JANUARY, 8, 1)]


def test_older_submission_does_not_overwrite_newer_submission(spark, table):
    batch_df = make_df(
        spark, SPEC.schema, [("A", JANUARY, 7, 9), ("A", FEBRUARY, 8, 11)]
    )
    table.upsert(batch_df, higher_seq_wins)
    assert collect_sorted(table.read()) == [
        STORED_ROWS[0],
        ("A", FEBRUARY, 8, 11),
        STORED_ROWS[2],
    ]


@pytest.mark.parametrize(
    ("rows", "violation"),
    [
        ([("A", MARCH, 1, 1), ("A", MARCH, 2, 2)], "repeated_key"),
        ([("A", None, 1, 1)], "null_key"),
    ],
)
def test_upsert_rejects_duplicate_or_null_keys(spark, table, rows, violation):
    with pytest.raises(KeyViolationError, match=violation):
        table.upsert(make_df(spark, SPEC.schema, rows))
    assert collect_sorted(table.read()) == STORED_ROWS


def test_open_for_writing_rejects_schema_mismatch(spark, table, tmp_path):
    with pytest.raises(SchemaMismatchError):
        Table(
            spark, str(tmp_path), table.spec.with_columns(deaths="double")
        ).open_for_writing()


@pytest.mark.parametrize("moves_made", [0, 1])
def test_next_writer_completes_interrupted_write(
    spark, table, tmp_path, monkeypatch, moves_made
):
    move_counter, original_move = count(), Folder.move

    def move_with_injected_failure(*args):
        if next(move_counter) == moves_made:
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_with_injected_failure)
    with pytest.raises(InterruptedError):
        table.upsert(make_df(spark, SPEC.schema, [("A", FEBRUARY, 9, 11)]))

    recovered = Table(spark, str(tmp_path), table.spec).open_for_writing()
    assert collect_sorted(recovered.read()) == [
        STORED_ROWS[0],
        ("A", FEBRUARY, 9, 11),
        STORED_ROWS[2],
    ]

    recovered.upsert(make_df(spark, SPEC.schema, STORED_ROWS))
    assert collect_sorted(recovered.open_for_writing().read()) == STORED_ROWS


def test_uncommitted_staged_rows_are_not_visible(spark, table):
    table.stage(make_df(spark, SPEC.schema, [("LEFTOVER", JANUARY, 1, 1)]))
    assert collect_sorted(table.open_for_writing().read()) == STORED_ROWS


def test_date_and_state_code_filters_prune_scans(spark, tmp_path):
    num_codes, num_days = 1000, 90
    seed_df = spark.range(num_codes * num_days).selectExpr(
        f"format_string('C%04d', id % {num_codes}) AS state_code",
        f"date_add(DATE '2021-01-01', int(id div {num_codes})) AS report_date",
    )
    table = Table(spark, str(tmp_path), SPEC)
    table.seed(seed_df)
    feb_df = table.read(day(32), day(59))
    assert count_scanned_rows(feb_df) == num_codes * 28
    assert (
        count_scanned_rows(feb_df.filter(col("state_code") == "C0500"))
        < num_codes * 28 / 5
    )


def test_batch_log_overwrites_replayed_batch_id(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 5)]),
        (1, [("a", None)]),
    ]:
        batch_log.write(make_df(spark, "key string, value int", rows), batch_id)
    assert batch_log.read().count() == 3
    assert batch_log.read(before=1).count() == 2
    assert collect_sorted(batch_log.current(["key"])) == [("a", None), ("b", 1)]
    assert batch_log.completed(2) is None and batch_log.next_id() == 2
