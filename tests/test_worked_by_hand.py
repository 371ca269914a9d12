"""Tests for data quality and analytics jobs, using synthetic rows and hand-computed results."""

from datetime import datetime, time

import pytest

from epiledger import VAX_STATE
from epiledger.catalog import discover_jobs
from tests.comparing import collect_column, collect_sorted
from tests.tables import day, with_row_numbers, write_tables

JOBS = discover_jobs()
JANUARY, FEBRUARY = day(1), day(32)


def noon(day_number: int) -> datetime:
    return datetime.combine(day(day_number), time(12))


TABLES = {
    "locations": [("A", 1000), ("B", 2000), ("US", None), ("NEW", 500)],
    "stored_states": [("A", 1000), ("B", 2000), ("US", None)],
    "stored_cases": [
        (1, "A", day(3), 10, 10, 1, 1),
        (2, "A", day(4), 8, None, 1, 0),
        (3, "A", day(7), 40, 30, None, 3),
        (4, "B", day(3), 20, 20, 0, None),
        (5, "B", day(32), 30, 10, 2, 2),
        (6, "US", day(3), 40, 40, 2, 2),
    ],
    "stored_vax_state": [
        (1, "A", day(3), 100, 350, None, 10, 30, 50),
        (2, "A", day(20), 200, 990, None, 20, 60, 100),
        (3, "B", day(4), 50, 700, None, None, 20, 30),
        (4, "B", day(33), 40, 1900, None, 10, 20, 30),
    ],
    "stored_vax_national": [
        (1, day(2), 5, 0, 0),
        (2, day(4), 160, 0, 0),
        (3, day(33), None, 0, 0),
    ],
    "raw_cases": [
        (1, "2021-01-01", "A", "10", "10", None, "0", noon(2)),
        (2, "2021-01-01", "A", "12", "x", None, "-1", noon(3)),
        (3, "2021-01-01", "A", "14", "14", None, "", noon(10)),
        (4, "2021-01-01", "B", "6", "6", "0", "0", noon(9)),
        (5, "2021-01-02", "A", "20", "6", "0", "0", noon(2)),
        (6, "2021-01-02", " a", "1", "1", "0", "0", noon(2)),
        (7, "soon", "A", "1", "1", "0", "0", noon(2)),
        (8, "2021-01-02", None, "1", "1", "0", "0", noon(2)),
        (9, "2021-01-02", "NEW", "1", "1", "0", "0", noon(5)),
    ],
    "raw_vax_state": [
        (1, "2021-01-01", "NEW", *["1"] * 6, noon(2)),
        (2, "2021-01-03", "NEW", *["1"] * 6, noon(4)),
        (3, "2021-01-04", "ZZ", *["1"] * 6, noon(4)),
        (4, "2021-01-05", " a", *["1"] * 6, noon(5)),
    ],
    "raw_vax_national": [
        (1, "2021-01-01", "5", "1", "0", noon(1)),
        (2, "2021-01-01", "6", None, "0", noon(2)),
    ],
}

EXPECTED = {
    "falling_totals": [
        ("A", day(4), "total_cases", 8, 10, day(3), 2),
        ("B", day(33), "doses_administered", 40, 50, day(4), 10),
    ],
    "manufacturer_share": [
        (JANUARY, "doses_janssen", 1, 20, 10),
        (JANUARY, "doses_moderna", 1, 60, 30),
        (JANUARY, "doses_pfizer", 1, 100, 50),
        (JANUARY, "unattributed", 1, 20, 10),
        (FEBRUARY, "doses_janssen", 1, 10, 25),
        (FEBRUARY, "doses_moderna", 1, 20, 50),
        (FEBRUARY, "doses_pfizer", 1, 30, 75),
        (FEBRUARY, "unattributed", 1, -20, -50),
    ],
    "monthly_rollup": [
        ("month", None, JANUARY, 4, 2, 60, 4, 20 / 3),
        ("month", None, FEBRUARY, 1, 1, 10, 2, 20),
        ("state", "A", None, 3, 1, 40, 4, 10),
        ("state", "B", None, 2, 1, 30, 2, 20 / 3),
        ("state_month", "A", JANUARY, 3, 1, 40, 4, 10),
        ("state_month", "B", JANUARY, 1, 1, 20, None, None),
        ("state_month", "B", FEBRUARY, 1, 1, 10, 2, 20),
        ("total", None, None, 5, 2, 70, 6, 60 / 7),
    ],
    "national_incidence": [
        (day(3), 2, 30, 30, 3000, 1000),
        (day(4), 1, None, 10, 1000, 1000),
        (day(7), 1, 30, 20, 1000, 2000),
        (day(32), 1, 10, 15, 2000, 750),
    ],
    "outcomes_by_coverage_band": [
        (JANUARY, -1, 2, 3000, 60, 4, 2000, 400 / 3),
        (FEBRUARY, 30, 1, 2000, 10, 2, 500, 100),
    ],
    "reporting_gaps": [("A", day(5), day(6), 2, 32), ("B", day(4), day(31), 28, 10)],
    "rollup_reconciliation": [
        (day(3), "new_cases", 40, 30, 2, 10, 25),
        (day(3), "new_deaths", 2, 1, 1, 1, 50),
        (day(4), "new_cases", None, None, 0, None, None),
        (day(4), "new_deaths", None, 0, 1, None, None),
        (day(7), "new_cases", None, 30, 1, None, None),
        (day(7), "new_deaths", None, 3, 1, None, None),
        (day(32), "new_cases", None, 10, 1, None, None),
        (day(32), "new_deaths", None, 2, 1, None, None),
    ],
    "running_totals": [
        ("A", day(3), 10, 1, 0, 0),
        ("A", day(4), 10, 1, -2, 0),
        ("A", day(7), 40, 4, 0, None),
        ("B", day(3), 20, None, 0, None),
        ("B", day(32), 30, 2, 0, 0),
        ("US", day(3), 40, 2, 0, 0),
    ],
    "stale_locations": [
        ("A", True, day(7), day(20), 25, 13, "stale"),
        ("B", True, day(32), day(33), 0, 0, "current"),
        ("NEW", True, None, None, None, None, "never"),
        ("US", True, day(3), None, 29, None, "partial"),
    ],
    "vax_national_reconciliation": [
        (day(2), 5, None, 0, 0, None),
        (day(4), 160, 150, 2, 1, 10),
        (day(33), None, 240, 2, 1, None),
    ],
    "weekly_incidence": [
        ("A", day(-3), 1, 10, 1, 1000, None),
        ("A", day(4), 2, 30, 3, 3000, 200),
        ("B", day(-3), 1, 20, None, 1000, None),
        ("B", day(32), 1, 10, 2, 500, None),
        ("US", day(-3), 1, 40, 2, None, None),
    ],
    "weekday_reporting_profile": [
        ("A", 0, 1, 100 / 3, None, None),
        ("A", 3, 1, 100 / 3, 30, 1.5),
        ("A", 6, 1, 100 / 3, 10, 0.5),
        ("B", 0, 1, 50, 10, 2 / 3),
        ("B", 6, 1, 50, 20, 4 / 3),
        ("US", 6, 1, 100, 40, 1),
    ],
    "smooth_case_trend": [
        ("A", day(3), 10, None, 10, 0),
        ("A", day(7), 30, 10, 16, 0.6),
        ("B", day(3), 20, None, 20, 0),
        ("B", day(32), 10, 20, 17, -0.3),
        ("US", day(3), 40, None, 40, 0),
    ],
    "first_vs_final_report": [
        ("A", day(1), 3, 10, 14, 4, noon(2), noon(10)),
        ("A", day(2), 1, 6, 6, 0, noon(2), noon(2)),
        ("B", day(1), 1, 6, 6, 0, noon(9), noon(9)),
        ("NEW", day(2), 1, 1, 1, 0, noon(5), noon(5)),
    ],
    "national_cases_by_vintage": [
        (day(1), 1, 1, 10, 20, 0.5),
        *((day(1), age, 1, None, 20, None) for age in (2, 3, 7)),
        *((day(1), age, 2, 20, 20, 1) for age in (14, 28)),
        *((day(2), age, 1, 6, 7, 6 / 7) for age in (1, 2)),
        *((day(2), age, 2, 7, 7, 1) for age in (3, 7, 14, 28)),
    ],
    "measure_audit": [
        ("cases", "new_cases", 0, 1, 0, 5, 1, 14),
        ("cases", "new_deaths", 0, 1, 1, 4, -1, 0),
        ("cases", "total_cases", 0, 0, 0, 6, 1, 20),
        ("cases", "total_deaths", 3, 0, 0, 3, 0, 0),
        ("vax_national", "boosters", 0, 0, 0, 2, 0, 0),
        ("vax_national", "doses_administered", 0, 0, 0, 2, 5, 6),
        ("vax_national", "fully_vaccinated", 1, 0, 0, 1, 1, 1),
        *(
            ("vax_state", measure, 0, 0, 0, 2, 1, 1)
            for measure in sorted(VAX_STATE.measures)
        ),
    ],
    "orphan_codes": [("NEW", 2, noon(2), noon(5), True)],
    "quarantine_rejected_rows": [
        ("cases", 1, "superseded", "2021-01-01", "A", 3),
        ("cases", 2, "superseded", "2021-01-01", "A", 3),
        ("cases", 6, "unknown_code", "2021-01-02", " a", None),
        ("cases", 7, "bad_date", "soon", "A", None),
        ("cases", 8, "null_code", "2021-01-02", None, None),
        ("vax_national", 1, "superseded", "2021-01-01", None, 2),
        ("vax_state", 3, "unknown_code", "2021-01-04", "ZZ", None),
        ("vax_state", 4, "unknown_code", "2021-01-05", " a", None),
    ],
    "reporting_delay": [
        ("A", 2, 0, 0.5, 0.5, 0.9, 1),
        ("B", 1, 1, 8, 8, 8, 8),
        ("NEW", 1, 0, 3, 3, 3, 3),
    ],
    "unknown_code_report": [
        (" a", 1, 1, day(2), day(5), "A"),
        ("ZZ", 0, 1, day(4), day(4), None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, folder, name):
    def round_floats(row: tuple) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    actual_rows = collect_sorted(JOBS[name](spark, folder))
    assert list(map(round_floats, actual_rows)) == list(
        map(round_floats, EXPECTED[name])
    )


def test_feed_is_paginated_newest_first(spark, folder):
    pages_df = JOBS["feed_select_newest_first"](spark, folder, page_limit=4).orderBy(
        "position"
    )
    assert collect_column(pages_df, "seq") == [5, 6, 8, 9, 1, 2, 3, 4, 7]
    assert collect_column(pages_df, "page_offset") == [0] * 4 + [4] * 4 + [8]


def test_top_n_rankings_break_ties_by_state_code_at_cutoff(spark, tmp_path):
    codes = [f"C{n:02}" for n in range(40)]
    cases = [(code, day(1), None, n // 4, None, None) for n, code in enumerate(codes)]
    cases += [(code, day(2), None, 100 * (code == "C00"), None, None) for code in codes]
    vaccinations = [
        (code, day(1), None, n // 4 * 10, *[None] * 4) for n, code in enumerate(codes)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_states=[(code, 100) for code in codes],
        stored_cases=with_row_numbers(cases),
        stored_vax_state=with_row_numbers(vaccinations),
    )
    ranked_codes = [
        code for start in range(36, -1, -4) for code in codes[start : start + 4]
    ]

    hotspots_df = JOBS["daily_hotspots"](spark, data_dir).orderBy(
        "report_date", "position"
    )
    assert collect_column(hotspots_df, "state_code") == [
        *ranked_codes[:15],
        "C00",
        *ranked_codes[:14],
    ]
    assert collect_column(hotspots_df, "previous_position") == [
        *[None] * 16,
        *range(1, 15),
    ]
    top_vax_df = JOBS["top_vax_states"](spark, data_dir)
    assert collect_column(top_vax_df, "state_code") == ranked_codes[:30]
    assert collect_column(top_vax_df, "meets_threshold") == [True] * 12 + [False] * 18
