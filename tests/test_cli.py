"""Tests for the CLI, using the shared test Spark session."""

import pytest

from epiledger import FEEDS, Landing, Snapshot, Warehouse, cli
from epiledger.catalog import discover_jobs
from tests.comparing import assert_tables_equal, collect_column
from tests.tables import day, with_arrival_metadata, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {"etl", *discover_jobs()} <= set(help_tokens)


def test_job_parameters_are_exposed_as_options(spark, example_warehouse, tmp_path):
    output_dir = str(tmp_path / "series")
    options = [
        "--code",
        "WY",
        "--start",
        "2021-01-07",
        "--end",
        "2021-01-20",
        "--save",
        output_dir,
    ]
    cli.main(["state_series", example_warehouse, *options])
    assert sorted(collect_column(spark.read.parquet(output_dir), "report_date")) == [
        day(7),
        day(8),
        day(20),
    ]


def test_offline_load_restores_data_from_exported_csv(spark, small_dir, tmp_path):
    cli.main(["export_fallback_csv", small_dir, "--output", str(tmp_path)])
    fallback_args = [f"--fallback={feed.name}={tmp_path / feed.name}" for feed in FEEDS]
    locations_arg = f"--locations={small_dir}/locations.parquet"
    cli.main(["etl", str(tmp_path / "warehouse"), locations_arg, *fallback_args])

    locations_df = Landing(spark, small_dir).locations()
    exported_df = Snapshot(spark, small_dir).cases().join(locations_df, "state_code")
    expected_df = exported_df.select("state_code", "report_date", "new_cases").dropna()
    loaded_df = Warehouse(spark, str(tmp_path / "warehouse")).cases()
    assert loaded_df.count() == exported_df.count() > 0
    assert_tables_equal(
        loaded_df.select(expected_df.columns).intersect(expected_df), expected_df
    )


@pytest.mark.parametrize(
    ("job", "option"), [("load_star", "--output"), ("etl", "--locations")]
)
def test_load_exits_when_required_option_is_missing(capsys, job, option):
    with pytest.raises(SystemExit):
        cli.main([job, "folder"])
    assert f"required: {option}" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", [["load_star"], ["scheduled_reruns", "--cutoffs=2022-01-01"]]
)
def test_refused_load_exits_with_error(tmp_path, job):
    vaccinations = with_arrival_metadata([("2021-01-01", "A", *["1"] * 6)])
    landing_dir = write_tables(
        tmp_path, locations=[("A", 9)], raw_vax_state=vaccinations
    )
    with pytest.raises(SystemExit, match="Load refused"):
        cli.main([*job, "--output", str(tmp_path / "warehouse"), landing_dir])
