"""Test that streaming results are unaffected by out-of-order delivery and micro-batch failures."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from epiledger import CASES, VAX_STATE, Landing, Snapshot, clean_feed
from epiledger.operators.locations import stream_with_is_allowed
from epiledger.sources.landing import PAGES_SCHEMA
from epiledger.sql_specs import load_spec
from epiledger.streaming.facts import CaseCleaning, CasesWithVaccinations, FactUpserts
from epiledger.streaming.intake import (
    CaseValidation,
    PageLanding,
    ResendDeduplicator,
    stream_validate_cases,
)
from epiledger.streaming.job import read_inbox
from epiledger.streaming.live_figures import LatestCoverage, NationalCases
from epiledger.streaming.monitoring import FeedHealth, ReportingRuns, stream_feed_health
from tests.comparing import assert_tables_equal, collect_column, run_sql, collect_sorted
from tests.tables import list_data_files, make_df

JOBS = {
    "stream_validate_cases": (CaseValidation, [CASES]),
    "stream_drop_resends": (ResendDeduplicator, [CASES]),
    "stream_clean_cases": (CaseCleaning, [CASES]),
    "stream_upsert_vax_facts": (partial(FactUpserts, VAX_STATE), [VAX_STATE]),
    "stream_national_cases": (NationalCases, [CASES]),
    "stream_latest_coverage": (LatestCoverage, [VAX_STATE]),
    "stream_feed_health": (FeedHealth, [CASES]),
    "stream_reporting_runs": (ReportingRuns, [CASES]),
    "stream_cases_join_vax": (CasesWithVaccinations, [CASES, VAX_STATE]),
}


def deliver_out_of_order_with_a_crash(make_job, inputs, tmp_path):
    """Deliver rows in two batches split by hash; crash after writing the second, then restart."""

    def deliver_batch(has_positive_hash):
        for index, (df, schema) in enumerate(inputs):
            inbox_dir = str(tmp_path / f"inbox{index}")
            df.filter((F.hash(df.columns[0]) > 0) == has_positive_hash).write.mode(
                "append"
            ).parquet(inbox_dir)
            yield read_inbox(df.sparkSession, inbox_dir, schema)

    def process_batch_and_fail(batch_df, batch_id):
        make_job().absorb(batch_df, batch_id)
        raise InterruptedError("made-up crash")

    make_job().start(*deliver_batch(True)).awaitTermination()
    streams = list(deliver_batch(False))
    failing_job = make_job()
    failing_job.absorb = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.start(*streams).awaitTermination()
    make_job().start(*streams).awaitTermination()
    return make_job()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_delivery_order_and_crashes(
    spark, odd_dir, tmp_path, name
):
    job_class, feeds = JOBS[name]
    landing = Landing(spark, odd_dir)
    make_job = partial(job_class, landing.locations(), str(tmp_path / "job"))
    if name == "stream_upsert_vax_facts":
        make_job().table.seed(Snapshot(spark, odd_dir).reported(VAX_STATE))
    inputs = [(landing.raw(feed), feed.landed_schema) for feed in feeds]
    job = deliver_out_of_order_with_a_crash(make_job, inputs, tmp_path)
    assert_tables_equal(job.result(), run_sql(odd_dir, load_spec(name)))


def test_pages_are_landed_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    landing = Landing(spark, odd_dir)
    make_job = partial(PageLanding, landing.sources(), str(tmp_path / "job"))
    job = deliver_out_of_order_with_a_crash(
        make_job, [(landing.pages(), PAGES_SCHEMA)], tmp_path
    )
    assert_tables_equal(
        job.result(), run_sql(odd_dir, load_spec("stream_page_landing"))
    )
    failed_pages_query = f"""
        SELECT page_id, failure, body
        FROM ({load_spec("parsed_pages")}) JOIN feed_sources USING (source_id)
        WHERE feed = 'cases' AND failure IS NOT NULL
    """
    quarantined_df = job.quarantine.read().select("page_id", "failure", "body")
    assert_tables_equal(quarantined_df, run_sql(odd_dir, failed_pages_query))


def test_stateful_stream_joins_locations_too_large_to_broadcast(
    spark, odd_dir, monkeypatch
):
    salted_join = partial(stream_with_is_allowed, max_broadcast_bytes=0)
    monkeypatch.setattr(
        "epiledger.streaming.monitoring.stream_with_is_allowed", salted_join
    )
    expected = run_sql(odd_dir, load_spec("stream_feed_health"))
    assert_tables_equal(stream_feed_health(spark, odd_dir), expected)


def test_streaming_cleaning_matches_batch_result_after_each_delivery(
    spark, example_dir, tmp_path
):
    landing = Landing(spark, example_dir)
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    job = CaseCleaning(landing.locations())
    query = job.start(
        read_inbox(spark, str(inbox_dir), CASES.landed_schema), every="100 milliseconds"
    )
    try:
        for batch_filter in ("seq >= 5", "seq IN (1, 4)", "seq IN (2, 3)"):
            landing.raw(CASES).filter(batch_filter).write.mode("append").parquet(
                str(inbox_dir)
            )
            query.processAllAvailable()
            delivered_df = spark.read.parquet(str(inbox_dir))
            assert_tables_equal(
                job.result(), clean_feed(delivered_df, CASES, landing.locations())
            )
    finally:
        query.stop()


def test_replay_resumes_after_crash_and_quarantine_preserves_raw_text(
    spark, example_dir, tmp_path, monkeypatch
):
    process_batch = CaseValidation.absorb

    def fail_after_second_batch(job, batch_df, batch_id):
        process_batch(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CaseValidation, "absorb", fail_after_second_batch)
        stream_validate_cases(spark, example_dir, str(tmp_path))
    expected = run_sql(example_dir, load_spec("stream_validate_cases"))
    for _ in range(2):
        assert_tables_equal(
            stream_validate_cases(spark, example_dir, str(tmp_path)), expected
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_column(
        quarantined_df.filter("status = 'bad_date'"), "submission_date"
    ) == ["garbage"]


def test_batch_does_not_rewrite_reporting_runs_of_other_locations(
    spark, example_dir, tmp_path
):
    job = ReportingRuns(Landing(spark, example_dir).locations(), str(tmp_path))
    files_after_batch = []
    for batch_id, code in enumerate(["GU", "WY", "WY"]):
        rows = [(code, datetime(2021, 3, 12))]
        job.absorb(
            make_df(spark, "state_code string, received_at timestamp_ntz", rows),
            batch_id,
        )
        files_after_batch.append(list_data_files(tmp_path / "reporting_runs"))
    assert files_after_batch[0] < files_after_batch[2]
    assert collect_column(job.result().orderBy("state_code"), "submissions") == [1, 2]


def test_reporting_runs_split_on_gaps_over_72_hours_and_merge_on_late_data(
    spark, example_dir
):
    job = ReportingRuns(Landing(spark, example_dir).locations())
    first_ts = datetime(2021, 3, 12)
    second_ts = first_ts + timedelta(hours=72)
    third_ts = second_ts + timedelta(hours=72, microseconds=1)

    def process_batch(batch_id, *timestamps):
        rows = [("WY", ts) for ts in timestamps]
        job.absorb(
            make_df(spark, "state_code string, received_at timestamp_ntz", rows),
            batch_id,
        )
        return collect_sorted(job.result())

    assert process_batch(0, first_ts, second_ts, third_ts) == [
        ("WY", first_ts, second_ts, 2),
        ("WY", third_ts, third_ts, 1),
    ]
    assert process_batch(1, second_ts + timedelta(hours=1)) == [
        ("WY", first_ts, third_ts, 4)
    ]
