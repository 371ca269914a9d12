"""Test data quality checks and corrections on fact tables with deliberately injected errors."""

import pytest

from epiledger.models.regression import cases_vs_vax_fit
from epiledger.plans.backlogs import backlog_spikes, redistribute_backlogs
from epiledger.plans.incidence import case_growth_rates
from epiledger.plans.store_quality import store_integrity
from tests.comparing import collect_column, collect_sorted
from tests.tables import day, with_row_numbers, write_tables


def write_case_store(tmp_path, new_cases):
    rows = [("A", day(n), None, cases, None, None) for n, cases in enumerate(new_cases)]
    return write_tables(tmp_path, stored_cases=with_row_numbers(rows))


def test_integrity_check_counts_each_violation_type(spark, tmp_path):
    cases = [
        ("A", day(1), 5, 1, 0, 0),
        ("A", day(1), 5, -1, 0, 0),
        ("A", None, 5, 1, 6, 0),
        ("UNLISTED", day(1), None, None, None, None),
    ]
    store_dir = write_tables(
        tmp_path, stored_states=[("A", 9)], stored_cases=with_row_numbers(cases)
    )
    assert collect_sorted(
        store_integrity(spark, store_dir).filter("checked_rows > 0")
    ) == [
        ("fact_cases", "deaths_above_cases", 4, 1),
        ("fact_cases", "negative_measure", 4, 1),
        ("fact_cases", "null_key", 4, 1),
        ("fact_cases", "orphan_code", 4, 1),
        ("fact_cases", "repeated_key", 4, 2),
    ]


def test_backlog_is_flagged_and_redistributed_over_preceding_reports(spark, tmp_path):
    store_dir = write_case_store(tmp_path, [5] * 15 + [None, 33, 15])
    assert backlog_spikes(spark, store_dir).collect() == [("A", day(16), 33, 5, 0)]
    adjusted_df = redistribute_backlogs(spark, store_dir).orderBy("report_date")
    assert collect_column(adjusted_df, "adjusted_cases") == [5, *[7] * 14, 5, 15]


def test_growth_rates_recover_known_doubling_time(spark, tmp_path):
    rates_df = case_growth_rates(
        spark, write_case_store(tmp_path, [2 ** (n / 5) for n in range(20)])
    )
    doubling_days = collect_column(rates_df.orderBy("report_date"), "doubling_days")
    assert doubling_days == pytest.approx([None] * 14 + [5] * 6)


def test_constant_incidence_has_zero_growth_for_any_reporting_frequency(
    spark, tmp_path
):
    reports = [("DAILY", n, None if n == 20 else 10) for n in range(40)]
    reports += [("WEEKLY", n, 70) for n in range(0, 40, 7)]
    reports += [("WEEKDAYS", n, 10 if n % 7 else 30) for n in range(40) if n % 7 < 5]
    rows = [(code, day(n), None, cases, None, None) for code, n, cases in reports]
    rates_df = case_growth_rates(
        spark, write_tables(tmp_path, stored_cases=with_row_numbers(rows))
    )
    expected = [0 if n >= 14 else None for _, n, _ in sorted(reports)]
    assert [row.daily_growth for row in collect_sorted(rates_df)] == expected


@pytest.mark.parametrize(
    ("vaccinated", "line"),
    [((1, 1, 1), (None, None, None)), ((1, 2, 3), (0, 50_000, None))],
)
def test_regression_returns_null_for_statistics_undefined_at_zero_variance(
    spark, tmp_path, vaccinated, line
):
    vaccinations = [
        (code, day(1), 9, n, *[None] * 4) for code, n in zip("ABC", vaccinated)
    ]
    store_dir = write_tables(
        tmp_path,
        stored_states=[(code, 10) for code in "ABC"],
        stored_cases=with_row_numbers(
            [(code, day(1), 5, None, 5, None) for code in "ABC"]
        ),
        stored_vax_state=with_row_numbers(vaccinations),
    )
    assert [fit[1:] for fit in cases_vs_vax_fit(spark, store_dir).collect()] == [
        (3, *line)
    ] * 2
