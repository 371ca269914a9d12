"""Test that forecasts and nowcasts beat their baselines on held-out days without data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from epiledger.models.forecast import weekly_case_forecast
from epiledger.models.nowcast import nowcast_final_cases
from tests.comparing import assert_tables_equal, collect_column
from tests.tables import day, with_row_numbers, with_arrival_metadata, write_tables


def log_errors(
    predictions: pd.DataFrame, estimate_col: str, actual_col: str
) -> pd.Series:
    return np.log1p(predictions[estimate_col]) - np.log1p(predictions[actual_col])


def test_forecast_beats_last_week_baseline(spark, medium_dir):
    predictions = weekly_case_forecast(spark, medium_dir).toPandas()
    assert (
        np.isfinite(predictions.predicted_cases).all()
        and (predictions.predicted_cases >= 0).all()
    )
    model_error = (
        log_errors(predictions, "predicted_cases", "actual_cases").abs().mean()
    )
    assert (
        model_error
        < 0.9 * log_errors(predictions, "baseline_cases", "actual_cases").abs().mean()
    )


def test_forecast_ignores_held_out_weeks(spark, small_dir, tmp_path):
    cases = pd.read_parquet(f"{small_dir}/stored_cases.parquet")
    latest_date = cases.report_date.max()
    is_held_out = cases.report_date > latest_date - timedelta(days=14)
    cases.loc[is_held_out, "new_cases"] = 1e6
    perturbed_cases = cases[~is_held_out | (cases.report_date == latest_date)]
    perturbed_cases.to_parquet(tmp_path / "stored_cases.parquet", index=False)
    assert_tables_equal(
        weekly_case_forecast(spark, str(tmp_path)).drop("actual_cases"),
        weekly_case_forecast(spark, small_dir).drop("actual_cases"),
    )


@pytest.mark.parametrize("days", [7, 700])
def test_forecast_is_constant_for_constant_series(spark, tmp_path, days):
    rows = [("A", day(n), None, 10, None, None) for n in range(days)]
    store_dir = write_tables(tmp_path, stored_cases=with_row_numbers(rows))
    forecast_df = weekly_case_forecast(spark, store_dir, held_out_days=0)
    assert collect_column(forecast_df, "predicted_cases") == pytest.approx([70, 70])


def test_forecast_learns_exponential_growth_from_one_short_series(spark, tmp_path):
    rows = [("A", day(n), None, 10 * 1.02**n, None, None) for n in range(266)]
    forecast_df = weekly_case_forecast(
        spark, write_tables(tmp_path, stored_cases=with_row_numbers(rows))
    )
    actual_cases = collect_column(forecast_df, "actual_cases")
    assert collect_column(forecast_df, "predicted_cases") == pytest.approx(
        actual_cases, rel=0.01
    )


def test_nowcast_beats_first_report_baseline(spark, medium_dir):
    predictions = nowcast_final_cases(spark, medium_dir).toPandas()
    assert predictions.report_date.nunique() == 56
    assert (
        np.isfinite(predictions.predicted_cases).all()
        and (predictions.predicted_cases >= 0).all()
    )
    model_error = (
        log_errors(predictions, "predicted_cases", "final_cases") ** 2
    ).mean()
    assert (
        model_error
        < 0.7 * (log_errors(predictions, "first_cases", "final_cases") ** 2).mean()
    )


def test_nowcast_learns_per_location_revision_ratio_from_earlier_days_only(
    spark, tmp_path
):
    counts = {"HALF": ["500", "1000"], "FULL": ["500"]}
    rows = [
        (day(n), code, count)
        for n in range(200)
        for code in counts
        for count in counts[code]
    ]
    rows += [
        (day(200), code, count)
        for code in (*counts, "NEW")
        for count in ("500", "999999")
    ]
    landing_dir = write_tables(
        tmp_path,
        locations=[("HALF", 1), ("FULL", 1), ("NEW", 1)],
        raw_cases=with_arrival_metadata(
            [(str(date), code, None, count, None, None) for date, code, count in rows]
        ),
    )
    nowcast_df = nowcast_final_cases(spark, landing_dir, held_out_days=1).orderBy(
        "state_code"
    )
    assert collect_column(nowcast_df, "predicted_cases") == pytest.approx(
        [500, 1000, 707], rel=0.015
    )
