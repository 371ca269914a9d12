"""Test schema validation and cleaning of fallback files using synthetic data."""

import pytest

from epiledger import FEEDS
from epiledger.plans.screening import screen_and_clean_files
from epiledger.sql_specs import load_spec
from tests.comparing import assert_tables_equal, collect_column, run_sql, collect_sorted
from tests.tables import write_tables

FILES = [
    (
        "cases",
        "z,state,submission_date,tot_death,tot_cases,Note,tot_cases,z,booster_cum\n"
        'last,A,2021-01-01,0,5," a;b ",99,ignored,7\n'
        "gone,A,2021-01-02,0,8\n",
    ),
    (
        "cases",
        "\r\nsubmission_date,state,tot_cases,tot_death,z\r\n2021-01-02,A,,0,\r\n",
    ),
    ("cases", "submission_date,State,tot_cases\n2021-01-02,A,1000\n"),
    ("vax_national", None),
    ("vax_national", "date,administered_cum,series_complete_cum,booster_cum"),
]


def test_rejects_files_with_missing_columns_and_keeps_extra_fields_per_record(
    spark, tmp_path
):
    sources = [(n, feed, 10, text) for n, (feed, text) in enumerate(FILES)]
    landing_dir = write_tables(tmp_path, feed_sources=sources, locations=[("A", 100)])
    columns = [
        "source_id",
        "position",
        "status",
        "missing_columns",
        "total_cases",
        "extra_fields",
    ]
    assert collect_sorted(
        screen_and_clean_files(spark, landing_dir).select(columns)
    ) == [
        (0, 0, "cleaned", None, 5, "Note= a;b ;booster_cum=7;z=last"),
        (1, 0, "cleaned", None, 8, None),
        (2, None, "refused", "state,tot_death", None, None),
        (
            3,
            None,
            "refused",
            "administered_cum,booster_cum,date,series_complete_cum",
            None,
            None,
        ),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_accepted_files_are_cleaned_like_landed_feeds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = screen_and_clean_files(spark, data_dir)
    rejected_ids = collect_column(result_df.filter("status = 'refused'"), "source_id")
    for feed in FEEDS:
        expected = run_sql(
            data_dir,
            f"""WITH raw_{feed.name} AS (
                SELECT *, row_number() OVER (ORDER BY source_id, position) AS seq, 0 AS received_at
                FROM ({load_spec("extract_live_api")})
                WHERE feed = '{feed.name}' AND source_id NOT IN {rejected_ids}
            ) FROM ({load_spec(f"clean_{feed.name}")})""",
        )
        cleaned_df = result_df.filter(f"status = 'cleaned' AND feed = '{feed.name}'")
        assert_tables_equal(cleaned_df.select(expected.column_names), expected)
