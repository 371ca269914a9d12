"""Tests for feed cleaning against hand-computed results."""

import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, regexp_replace

from epiledger import CASES, VAX_NATIONAL, VAX_STATE, Landing, clean_feed
from epiledger.plans.cleaning import clean_cases, clean_vax_national, clean_vax_state
from epiledger.plans.feed_quality import cleaning_audit, repair_lineage
from epiledger.warehouse.incremental import CleanCaseTable
from tests.comparing import assert_tables_equal, collect_column, collect_sorted
from tests.tables import list_data_files, day
from tests.worked_example import CLEAN_CASES


def test_cases_are_repaired_deduplicated_and_averaged(spark, example_dir):
    assert collect_sorted(clean_cases(spark, example_dir)) == CLEAN_CASES


def test_coverage_is_filled_and_capped(spark, example_dir):
    cleaned_df = clean_vax_state(spark, example_dir)
    assert collect_sorted(
        cleaned_df.select(*VAX_STATE.keys, "pct_fully_vaccinated")
    ) == [
        ("GU", day(3), None),
        ("US", day(2), None),
        ("WY", day(1), 17.28),
        ("WY", day(2), 17.28),
        ("WY", day(3), 100),
    ]


def test_national_doses_are_forward_filled_before_differencing(spark, example_dir):
    cleaned_df = clean_vax_national(spark, example_dir).orderBy("report_date")
    assert collect_column(cleaned_df, "doses_administered") == [
        100,
        105,
        105,
        103,
        *[128] * 8,
        None,
        200,
    ]
    assert collect_column(cleaned_df, "daily_doses") == [
        None,
        5,
        0,
        0,
        25,
        *[0] * 7,
        None,
        None,
    ]
    assert collect_column(cleaned_df, "daily_doses_7d_avg") == [
        None,
        5,
        2,
        2,
        8,
        6,
        5,
        4,
        4,
        4,
        4,
        0,
        0,
        0,
    ]


def test_cleaning_logs_dropped_row_counts_and_null_percentages(
    spark, example_dir, caplog
):
    with caplog.at_level(logging.INFO, "epiledger"):
        clean_cases(spark, example_dir)
    (metrics,) = [
        record.args[1]
        for record in caplog.records
        if record.name.startswith("epiledger")
    ]
    assert metrics == {
        "rows_in": 17,
        "null_keys": 2,
        "unknown_codes": 2,
        "accepted": 13,
        "negatives": {
            "total_cases": 1,
            "new_cases": 1,
            "total_deaths": 0,
            "new_deaths": 0,
        },
        "duplicates": 1,
        "rows_out": 12,
        "null_pct": {
            "total_cases": 8.3,
            "new_cases": 25.0,
            "new_cases_7d_avg": 8.3,
            "total_cases_per_100k": 25.0,
            "total_deaths_per_100k": 16.7,
            "population": 16.7,
        },
    }


def test_audit_accounts_for_every_row(spark, example_dir):
    assert collect_sorted(cleaning_audit(spark, example_dir)) == [
        ("cases", 17, 2, 2, 2, 1, 12),
        ("vax_national", 14, 0, 0, 0, 0, 14),
        ("vax_state", 5, 0, 0, 0, 0, 5),
    ]


def test_lineage_records_source_submission_for_each_repair(spark, example_dir):
    lineage_df = repair_lineage(spark, example_dir).filter("measure = 'total_cases'")
    assert collect_sorted(
        lineage_df.select("seq", "problem", "repair", "donor_seq")
    ) == [
        (6, "missing", "filled", 5),
        (7, "missing", "filled", 5),
        (8, "negative", "filled", 5),
        (9, "missing", "none", None),
    ]


@pytest.mark.parametrize(
    ("feed", "absent"),
    [
        (CASES, "state"),
        (CASES, "tot_death"),
        (CASES, "seq"),
        (VAX_STATE, "booster_cum"),
        (VAX_NATIONAL, "date"),
    ],
)
def test_missing_required_column_is_named_in_error(spark, example_dir, feed, absent):
    landing = Landing(spark, example_dir)
    with pytest.raises(ValueError, match=rf"lacks \['{absent}'\]"):
        clean_feed(landing.raw(feed).drop(absent), feed, landing.locations())


def test_cleaning_allows_missing_daily_measures_and_extra_columns(spark, example_dir):
    landing = Landing(spark, example_dir)
    raw_df = landing.raw(CASES)
    locations_df = landing.locations()
    input_df = raw_df.drop("new_death").withColumn("population", lit("unrelated"))
    expected_df = clean_feed(raw_df, CASES, locations_df).drop(
        "new_deaths", "new_deaths_7d_avg"
    )
    assert_tables_equal(clean_feed(input_df, CASES, locations_df), expected_df)


def test_cleaning_supports_custom_date_field_and_format(spark, example_dir):
    landing = Landing(spark, example_dir)
    us_format_date = regexp_replace(
        "submission_date", r"(....)-(..)-(..).*", "$2/$3/$1"
    )
    input_df = (
        landing.raw(CASES).withColumn("day", us_format_date).drop("submission_date")
    )
    feed = replace(CASES, date_field="day", date_format="MM/dd/yyyy")
    assert (
        collect_sorted(clean_feed(input_df, feed, landing.locations())) == CLEAN_CASES
    )


def test_late_arriving_record_updates_later_days_and_replay_is_idempotent(
    spark, example_dir, tmp_path
):
    landing = Landing(spark, example_dir)
    raw_df = landing.raw(CASES)
    case_table = CleanCaseTable(spark, str(tmp_path), landing.locations())
    case_table.absorb(raw_df.filter("seq != 5"), 0)

    changes_df = case_table.absorb(raw_df.filter("seq = 5"), 1)
    assert sorted(collect_column(changes_df, "report_date")) == [
        day(n) for n in (4, 5, 6, 7, 8, 20, 21)
    ]
    assert collect_sorted(case_table.table.read()) == CLEAN_CASES

    files_before = list_data_files(tmp_path / "clean_cases")
    assert case_table.absorb(raw_df.filter("seq = 5"), 1).count() == 7
    assert case_table.absorb(raw_df.filter("seq = 5"), 2).count() == 0
    assert case_table.absorb(raw_df.filter("seq != 5"), 0).count() == 12
    assert list_data_files(tmp_path / "clean_cases") == files_before
