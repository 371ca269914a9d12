"""Test reports on a loaded warehouse against manually calculated results."""

import pytest

from epiledger import Warehouse
from epiledger.plans import reports
from epiledger.warehouse.store import StoreNotFoundError
from tests.comparing import assert_tables_equal, collect_column
from tests.tables import day


def test_trend_includes_national_rollup_and_takes_mean_of_averages(
    spark, example_warehouse
):
    trend_rows = reports.national_cases_trend(spark, example_warehouse).collect()
    assert len(trend_rows) == 10
    assert trend_rows[0] == (day(1), 1050, 525)
    assert trend_rows[5] == (day(6), None, 4.2)
    summed_df = reports.national_cases_trend(
        spark, example_warehouse, sum_averages=True
    )
    assert summed_df.first() == (day(1), 1050, 1050)


@pytest.mark.parametrize("store", ["example_warehouse", "small_dir"])
def test_date_range_is_inclusive_and_preserves_averages(spark, request, store):
    store = request.getfixturevalue(store)
    all_rows = reports.national_cases_trend(spark, store).collect()
    assert (
        reports.national_cases_trend(spark, store, day(4), day(6)).collect()
        == all_rows[3:6]
    )


def test_rankings_use_max_values_and_latest_date_in_table(spark, example_warehouse):
    assert reports.top_states_cases(spark, example_warehouse, count=2).collect() == [
        (1, "US", 1000, 10),
        (2, "WY", 207, 3),
    ]
    assert reports.top_vax_states(spark, example_warehouse).collect() == [
        (1, "WY", 100, 600_000, 578_759, True),
        (2, "GU", None, 5000, None, None),
    ]
    assert reports.state_cases_vs_vax(spark, example_warehouse).collect() == [
        (1, "WY", 35.77, 0.52, 100, True),
        (2, "GU", None, None, None, False),
    ]


def test_kpi_totals_exclude_national_rollup(spark, example_warehouse):
    assert reports.kpi_totals(spark, example_warehouse).collect() == [(84, 2, 200, 40)]


def test_summary_interpolates_quartiles(spark, example_warehouse):
    summary_df = reports.state_summary(spark, example_warehouse, "WY", None, None)
    assert collect_column(summary_df, "new_cases") == [7, 4.9, 3.3, 0, 3, 5, 6.5, 10]
    assert collect_column(summary_df, "new_deaths") == [10, 0.2, 0.4, 0, 0, 0, 0, 1]


def test_unknown_state_code_returns_empty_series_and_zero_count(
    spark, example_warehouse
):
    assert reports.state_series(spark, example_warehouse, "wy", None, None).isEmpty()
    summary_df = reports.state_summary(spark, example_warehouse, "wy", None, None)
    assert collect_column(summary_df, "new_cases") == [0, *[None] * 7]


def test_default_filter_choice_falls_back_to_first_state_code(spark, example_warehouse):
    assert reports.report_filter_choices(spark, example_warehouse).collect() == [
        (1, "GU", True, day(1), day(21)),
        (2, "US", False, day(1), day(21)),
        (3, "WY", False, day(1), day(21)),
    ]


def test_reports_run_by_name_with_parameters(spark, example_warehouse):
    trend_df = reports.run_report(
        spark, "national_vax_trend", example_warehouse, end=day(2)
    )
    assert trend_df.collect() == [
        (day(1), 100, 40, 0, None, None),
        (day(2), 105, 40, 0, 5, 5),
    ]


def test_run_report_raises_on_unknown_report_or_missing_store(
    spark, example_warehouse, tmp_path
):
    with pytest.raises(ValueError, match="Unknown report 'nope'"):
        reports.run_report(spark, "nope", example_warehouse)
    with pytest.raises(StoreNotFoundError):
        reports.run_report(spark, "top_states_cases", str(tmp_path / "absent"))


def test_republishing_overwrites_report_directories(spark, example_warehouse, tmp_path):
    first_result = reports.publish_named_reports(
        spark, example_warehouse, str(tmp_path)
    ).toArrow()
    assert_tables_equal(
        reports.publish_named_reports(spark, example_warehouse, str(tmp_path)),
        first_result,
    )
    assert {path.name for path in tmp_path.iterdir()} == set(reports.NAMED_REPORTS)


def test_warehouse_can_be_queried_with_sql(spark, example_warehouse):
    Warehouse(spark, example_warehouse).register_views()
    query = "SELECT count(population) FROM fact_cases JOIN dim_state USING (state_code)"
    assert spark.sql(query).first() == (10,)
