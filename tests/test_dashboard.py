"""Check dashboard reports against their reference SQL after loading into existing history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epiledger.feeds import CODE, DATE, FEEDS
from epiledger.plans.dashboard import dashboard_cells, load_and_serve_dashboard
from epiledger.plans.reports import DEFAULT_END, DEFAULT_START, NAMED_REPORTS
from epiledger.sql_specs import load_spec
from epiledger.warehouse.schema import build_fact_spec
from epiledger.warehouse.store import StoreNotFoundError
from tests.comparing import assert_tables_equal, run_sql


def expected_cells(data_dir: str, snapshot_dir: Path) -> dict[tuple, float | None]:
    tables = {"states": ("dim_state", ["state_code", "population"])}
    tables |= {
        feed.name: (f"fact_{feed.name}", build_fact_spec(feed).columns)
        for feed in FEEDS
    }
    for name, (table, columns) in tables.items():
        query = f"FROM ({load_spec('load_star')}) WHERE table_name = '{table}'"
        rows = run_sql(data_dir, query).select(list(columns))
        pq.write_table(rows, snapshot_dir / f"stored_{name}.parquet")
    cells = {}
    for report in (*NAMED_REPORTS, "kpi_totals", "state_series", "state_summary"):
        for row in run_sql(str(snapshot_dir), load_spec(report)).to_pylist():
            keys = [row.pop(key) for key in (CODE, "statistic", DATE) if key in row]
            row.pop("is_complete", None)
            cells |= {
                (report, str(*keys or ["all"]), name): value
                for name, value in row.items()
            }
    return cells


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_reports_include_existing_and_newly_loaded_rows(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    dashboard_df = load_and_serve_dashboard(
        spark, data_dir, start=DEFAULT_START, end=DEFAULT_END
    )
    cells = dashboard_df.collect()
    expected = expected_cells(data_dir, tmp_path)
    assert len(cells) == len(expected)
    assert {cell[:3]: cell.cell_value for cell in cells} == pytest.approx(expected)


def test_warehouse_persists_and_drill_down_defaults_to_first_code(
    spark, example_dir, tmp_path
):
    dashboard_df = load_and_serve_dashboard(spark, example_dir, str(tmp_path))
    series_df = dashboard_df.filter(
        "report_name = 'state_series' AND column_name = 'new_cases'"
    )
    assert series_df.select("row_key", "cell_value").collect() == [("2021-01-01", 50)]
    assert_tables_equal(dashboard_cells(spark, str(tmp_path), "GU"), dashboard_df)
    with pytest.raises(StoreNotFoundError):
        dashboard_cells(spark, str(tmp_path / "absent"))
