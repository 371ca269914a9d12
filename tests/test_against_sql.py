"""Check that every job with an exact result matches its reference SQL in DuckDB."""

import pytest

from epiledger.catalog import discover_jobs
from epiledger.sql_specs import has_spec, load_spec
from tests.comparing import assert_tables_equal, run_sql

JOBS = discover_jobs()
# Tested separately against the reference SQL of its component jobs.
COMBINED_JOB = "load_and_serve_dashboard"


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(JOBS[name](spark, data_dir), run_sql(data_dir, load_spec(name)))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_spec(name) and name != COMBINED_JOB]
)
def test_estimation_job_handles_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_df = JOBS[name](spark, odd_dir)
    empty_df = JOBS[name](spark, empty_dir)
    assert edge_case_df.collect()
    assert not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes
