"""Test physical plans, and force the code paths for large or skewed data on small inputs."""

from datetime import datetime, timedelta
from itertools import accumulate, chain, groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from epiledger import CASES, VAX_STATE, Landing, Warehouse, clean_feed
from epiledger.operators.blocks import (
    block_id,
    with_position_by_recency,
    with_exclusive_prefix_sums,
)
from epiledger.operators.locations import stream_with_is_allowed, with_is_allowed
from epiledger.operators.ranking import top_per_group, with_position
from epiledger.operators.submissions import with_typed_fields
from epiledger.operators.versions import build_version_history
from epiledger.plans import backlogs, cleaning, incidence, reports, vaccination
from epiledger.sources.landing import LOCATIONS_SCHEMA
from epiledger.storage import create_scratch_folder, get_shared_root
from epiledger.warehouse.incremental import CleanCaseTable
from tests.comparing import assert_tables_equal, collect_column, collect_sorted
from tests.plans import physical_plan, shuffle_count
from tests.tables import day, make_df, with_arrival_metadata


def corrupt_partition(root_dir: Path, month: str) -> None:
    """Corrupt the files in a monthly partition so that any scan of it fails."""
    files = list(root_dir.rglob(f"report_month={month}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoilt")


@pytest.mark.parametrize("feed", [CASES, VAX_STATE], ids=lambda feed: feed.name)
def test_cleaning_partially_deduplicates_before_any_shuffle(
    spark, configure, small_dir, feed
):
    landing = Landing(spark, small_dir)
    assert shuffle_count(clean_feed(landing.raw(feed), feed, landing.locations())) == 2

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(clean_feed(landing.raw(feed), feed, landing.locations()))
    _, pre_dedup_plan = plan[: plan.index("FileScan")].split(", Partial")
    assert "Exchange" not in pre_dedup_plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize(("most", "listed"), [(2, ["HOT", "UNKNOWN"]), (1, None)])
def test_cleaning_job_shuffles_only_hot_keys_twice(spark, monkeypatch, most, listed):
    row_counts = {"HOT": 60, "UNKNOWN": 60, "CALM": 30}
    rows = [
        (str(day(n % 4)), code, str(n) if n % 3 else None, None, None, "1")
        for code, row_count in row_counts.items()
        for n in range(row_count)
    ]
    raw_df = make_df(spark, CASES.landed_schema, with_arrival_metadata(rows))
    locations_df = make_df(spark, LOCATIONS_SCHEMA, [("HOT", 1000), ("CALM", 1000)])
    expected_df = clean_feed(raw_df, CASES, locations_df)
    deduplicated_codes = set()

    def spy_top_per_group(df, *args):
        deduplicated_codes.update(collect_column(df, "state_code"))
        return top_per_group(df, *args)

    monkeypatch.setattr(
        "epiledger.operators.submissions.top_per_group", spy_top_per_group
    )
    monkeypatch.setattr("epiledger.operators.profiles.HOT_SUBMISSIONS", 30)
    monkeypatch.setattr("epiledger.operators.profiles.MAX_LISTED_CODES", most)
    assert_tables_equal(
        cleaning.clean_and_report(raw_df, CASES, locations_df), expected_df
    )
    assert deduplicated_codes == set(listed or row_counts)


def test_cleaning_parses_each_date_once(spark):
    raw_df = spark.range(3).selectExpr(
        "id AS seq", *(f"string(id) AS {name}" for name in CASES.fields)
    )
    plan = physical_plan(
        clean_feed(raw_df, CASES, make_df(spark, LOCATIONS_SCHEMA, [("1", 1)]))
    )
    assert plan.count("[0-9]{4}") == 1


@pytest.mark.parametrize(
    "job",
    [
        incidence.calendar_case_series,
        incidence.all_state_summaries,
        incidence.surge_episodes,
        backlogs.redistribute_backlogs,
        vaccination.cases_with_coverage_asof,
        vaccination.coverage_threshold_dates,
        vaccination.daily_doses_by_state,
    ],
)
def test_time_series_jobs_use_single_shuffle(spark, small_dir, job):
    assert shuffle_count(job(spark, small_dir)) == 1


def test_state_drill_down_pushes_filters_to_scan(spark, configure, example_warehouse):
    configure("spark.sql.maxMetadataStringLength", 1000)
    series_plan = physical_plan(reports.state_series(spark, example_warehouse))
    assert "EqualTo(state_code,CA)" in series_plan
    assert "PartitionFilters: [isnotnull(report_month" in series_plan
    assert "total_cases" not in series_plan
    summary_plan = physical_plan(reports.state_summary(spark, example_warehouse))
    assert "Window" not in summary_plan and "rangepartitioning" not in summary_plan


def test_latest_date_lookup_scans_only_latest_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [("A", day(5)), ("A", day(36)), ("B", day(37))]
    warehouse.facts[VAX_STATE].seed(
        make_df(spark, "state_code string, report_date date", rows)
    )
    corrupt_partition(tmp_path, "2021-01-01")
    assert collect_column(warehouse.latest(VAX_STATE), "state_code") == ["B"]


def test_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 7)
    numbered_df = with_position(spark.range(1000), [desc("id")])
    assert collect_sorted(numbered_df) == [(n + 1, 999 - n) for n in range(1000)]


def test_blocks_are_bounded_and_ordered_for_skewed_values(spark):
    values = sorted(
        {*range(-200, 200), *(n**3 for n in range(-999, 999)), -(2**63), 2**63 - 1}
    )
    df = make_df(spark, "seq bigint", list(zip(values)))
    block_ids = collect_column(df.select(block_id("seq", 20).alias("block")), "block")
    assert block_ids == sorted(block_ids) and max(map(block_ids.count, block_ids)) == 20


def test_position_by_recency_is_correct_when_date_spans_blocks(spark):
    rng = Random(1)
    days = [None, day(1), day(2), day(2), day(2), day(40)]
    rows = [(seq, rng.choice(days)) for seq in rng.sample(range(-999, 999), 300)]
    numbered_df = with_position_by_recency(
        make_df(spark, "seq bigint, d date", rows), col("d"), "seq", 16
    )
    rows.sort(key=lambda row: (-row[1].toordinal() if row[1] else 0, row[0]))
    assert numbered_df.orderBy("position").collect() == [
        (*row, n) for n, row in enumerate(rows)
    ]


def test_prefix_sums_accumulate_across_blocks(spark):
    amounts = {index: index * 3 for index in sorted(Random(2).sample(range(200), 60))}
    rows = [(key, *pair) for key in "ab" for pair in amounts.items()]
    df = make_df(spark, "key string, index bigint, amount int", rows)
    summed_df = with_exclusive_prefix_sums(
        df, "key", "index", {"before": col("amount")}, block_rows=8
    )
    expected = list(accumulate(amounts.values(), initial=0))[:-1]
    assert collect_column(summed_df.orderBy("key", "index"), "before") == expected * 2


@pytest.mark.parametrize("max_block_rows", [2, 11, 1000])
def test_version_history_is_independent_of_block_size(spark, max_block_rows):
    rng = Random(3)
    runs = [[rng.choice([None, 1, 2])] * rng.choice([1, 2, 25]) for _ in range(40)]
    submissions = {"hot": list(chain(*runs)), "copies": [None] * 50, "quiet": [1]}
    rows, expected = [], []
    for key, values in submissions.items():
        timestamps = [
            datetime(2021, 1, 1) + timedelta(hours=rng.randrange(99)) for _ in values
        ]
        rows += [
            (key, seq, ts, value)
            for seq, (ts, value) in enumerate(zip(timestamps, values))
        ]
        starts = [
            next(run)
            for _, run in groupby(zip(values, timestamps), key=lambda pair: pair[0])
        ]
        ends = [ts for _, ts in starts[1:]] + [None]
        for version, (start, end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, *start, end, end is None))
    df = make_df(
        spark, "key string, seq bigint, received_at timestamp_ntz, value int", rows
    )
    versions_df = build_version_history(df, ["key"], ["value"], max_block_rows)
    assert collect_sorted(versions_df) == sorted(expected)


def test_batch_scans_only_partitions_needed_for_its_locations(spark, tmp_path):
    report_days = {
        "DAILY": range(200),
        "WEEKLY": range(3, 200, 7),
        "BACK": [*range(20), 190, 191],
    }
    history = [(code, n) for code in report_days for n in report_days[code]]
    incoming = [(code, 200) for code in (*report_days, "NEW")]
    rows = [
        (str(day(n)), code, str(n * n), None, None, "1")
        for code, n in history + incoming
    ]
    raw_df = make_df(spark, CASES.landed_schema, with_arrival_metadata(rows))
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [(code, 1000) for code, _ in incoming]
    )

    clean_cases = CleanCaseTable(spark, str(tmp_path), locations_df)
    clean_cases.absorb(raw_df.filter(col("seq") <= len(history)), 0)
    for month in (2, 3, 4):
        corrupt_partition(tmp_path / "submissions", f"2021-0{month}-01")
    clean_cases.absorb(raw_df.filter(col("seq") > len(history)), 1)
    assert_tables_equal(
        clean_cases.table.read(), clean_feed(raw_df, CASES, locations_df)
    )


def test_uses_salted_join_when_locations_exceed_broadcast_threshold(spark, odd_dir):
    landing = Landing(spark, odd_dir)
    typed_df = with_typed_fields(landing.raw(CASES), CASES)
    salted_df = stream_with_is_allowed(
        typed_df, landing.locations(), max_broadcast_bytes=10
    )
    assert "Broadcast" not in physical_plan(salted_df)
    assert_tables_equal(salted_df, with_is_allowed(typed_df, landing.locations()))


def test_scratch_folder_is_under_shared_root(spark):
    assert create_scratch_folder(spark, "test").startswith(get_shared_root(spark))


def session_stub(master: str, conf: dict):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    configured_session = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_stub("yarn", {}))


def test_local_mode_creates_and_reuses_default_shared_root():
    local_session = session_stub("local[2]", {})
    assert get_shared_root(local_session) == get_shared_root(local_session)
    assert Path(get_shared_root(local_session)).is_dir()
