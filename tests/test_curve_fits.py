"""Tests for per-location curve fitting against brute-force solutions and known curves."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiledger.models.least_squares import fit_curves
from epiledger.models.regression import death_lag_fit
from epiledger.models.smoothing import isotonic, monotone_totals
from epiledger.models.uptake import (
    LOWER_BOUNDS,
    UPPER_BOUNDS,
    fit_logistics,
    uptake_curve_fit,
)
from epiledger.models.waves import wave_decomposition
from tests.comparing import run_sql, collect_sorted
from tests.tables import day, with_row_numbers, write_tables


def brute_force_isotonic_fit(values):
    """Compute isotonic regression using the max-min formula over interval means."""
    indices = range(len(values))
    means = [
        [np.mean(values[a : b + 1]) if a <= b else np.inf for b in indices]
        for a in indices
    ]
    return [max(min(means[a][n:]) for a in range(n + 1)) for n in indices]


def grid_search_min_rmse(days, coverage):
    midpoints = np.linspace(-365, 730, 550)[:, None]
    min_mse = np.inf
    for scale in np.geomspace(1, 365, 60):
        sigmoids = (1 + np.tanh((days - midpoints) / scale / 2)) / 2
        plateaus = np.clip(
            sigmoids @ coverage / (np.sum(sigmoids**2, axis=1) + 1e-300), 0, 200
        )
        min_mse = min(
            min_mse,
            np.mean((plateaus[:, None] * sigmoids - coverage) ** 2, axis=1).min(),
        )
    return np.sqrt(min_mse)


def write_case_store(tmp_path, new_cases, new_deaths=None):
    rows = [
        (code, day(n), None, cases, None, new_deaths[n] if new_deaths else None)
        for code, series in new_cases.items()
        for n, cases in enumerate(series)
    ]
    return write_tables(tmp_path, stored_cases=with_row_numbers(rows))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=12))
def test_isotonic_regression_matches_brute_force(values):
    values = np.array(values, dtype=float)
    assert isotonic(values) == pytest.approx(brute_force_isotonic_fit(values))


def test_monotone_totals_match_isotonic_fit_per_location(spark, odd_dir):
    repaired_pdf = monotone_totals(spark, odd_dir).toPandas().sort_values("report_date")
    stored_cases = run_sql(odd_dir, "FROM stored_cases WHERE total_cases IS NOT NULL")
    assert len(repaired_pdf) == stored_cases.num_rows
    for _, series in repaired_pdf.groupby("state_code"):
        expected = brute_force_isotonic_fit(series.total_cases.to_numpy())
        assert series.repaired_total.tolist() == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_uptake_fit_rmse_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coverage_sql = """
        SELECT state_code, list(report_date - DATE '2021-01-01') AS days,
            list(fully_vaccinated / population * 100) AS coverage
        FROM stored_vax_state JOIN stored_states USING (state_code)
        WHERE population > 0 AND fully_vaccinated IS NOT NULL
        GROUP BY state_code HAVING count(*) >= 10 ORDER BY state_code
    """
    series = run_sql(data_dir, coverage_sql).to_pandas().itertuples(index=False)
    fits = collect_sorted(uptake_curve_fit(spark, data_dir))
    for (code, days, coverage), fit in zip(series, fits, strict=True):
        assert fit[:2] == (code, len(days))
        assert np.array_equal(np.clip(fit[2:5], LOWER_BOUNDS, UPPER_BOUNDS), fit[2:5])
        curve = fit.plateau_pct / (
            1 + np.exp(-(days - fit.midpoint_day) / fit.scale_days)
        )
        assert fit.rmse == pytest.approx(np.sqrt(np.mean((curve - coverage) ** 2)))
        assert fit.rmse <= 1.001 * grid_search_min_rmse(days, coverage)


def test_logistic_fit_recovers_known_curve_in_batch_with_degenerate_series():
    days = [np.arange(0, 300, 7), np.arange(10), np.arange(2000)]
    coverages = [
        64 / (1 + np.exp(-(days[0] - 130) / 28)),
        np.zeros(10),
        np.full(2000, 40.0),
    ]
    fits = fit_logistics(pd.Series(days), pd.Series(coverages))
    assert fits.iloc[0].tolist() == pytest.approx([64, 130, 28, 0, True], abs=1e-4)
    assert fits.rmse.max() < 1e-3


def test_separates_overlapping_waves_with_noise_and_weekly_seasonality(spark, tmp_path):
    days = np.arange(300)
    true_waves = [(70, 15, 400), (120, 20, 900), (240, 12, 300)]
    rate = 20 + sum(
        amplitude * np.exp(-(((days - mu) / sigma) ** 2) / 2)
        for mu, sigma, amplitude in true_waves
    )
    weekday_factors = np.resize([1.2] * 5 + [0.5] * 2, len(days))
    series = {
        "WAVY": np.random.default_rng(0).poisson(rate * weekday_factors).tolist(),
        "FLAT": [5] * 100,
        "ZERO": [0] * 100,
        "ONCE": [9],
    }
    rows = collect_sorted(wave_decomposition(spark, write_case_store(tmp_path, series)))
    flat_fits = [(*row[:3], row.background) for row in rows[:2] + rows[-1:]]
    fitted_waves = rows[2:-1]
    assert flat_fits == [
        ("FLAT", 0, None, 5),
        ("ONCE", 0, None, 9),
        ("ZERO", 0, None, 0),
    ]
    assert all(row.converged for row in rows)
    assert [wave[:2] for wave in fitted_waves] == [
        ("WAVY", 1),
        ("WAVY", 2),
        ("WAVY", 3),
    ]
    for wave, (peak, width, height) in zip(fitted_waves, true_waves):
        assert abs((wave.peak_date - day(peak)).days) <= 2
        assert (wave.width_days, wave.height) == pytest.approx((width, height), rel=0.1)


def test_all_null_series_returns_row_with_null_fit(spark, tmp_path):
    waves_df = wave_decomposition(
        spark, write_case_store(tmp_path, {"BLANK": [None] * 3})
    )
    assert waves_df.collect() == [("BLANK", 0, *[None] * 6)]


def test_each_wave_in_long_series_is_detected_once(spark, tmp_path):
    days = np.arange(3000)
    peaks = range(110, 3000, 200)
    rate = 20 + sum(500 * np.exp(-(((days - peak) / 20) ** 2) / 2) for peak in peaks)
    waves = collect_sorted(
        wave_decomposition(spark, write_case_store(tmp_path, {"LONG": rate.tolist()}))
    )
    assert [wave.wave_no for wave in waves] == list(range(1, len(waves) + 1))
    assert [wave.peak_date for wave in waves if wave.height > 1] == [
        day(peak) for peak in peaks
    ]


def test_noisy_wave_near_two_year_boundary_is_detected_once_per_location(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    days = np.arange(1000)
    gaussians = {
        f"C{n:02}": np.exp(-(((days - 722 - n / 5) / 20) ** 2) / 2) for n in range(80)
    }
    series = {
        code: rng.poisson(20 + 500 * gaussian).tolist()
        for code, gaussian in gaussians.items()
    }
    waves = collect_sorted(
        wave_decomposition(spark, write_case_store(tmp_path, series)).where(
            "height > 50"
        )
    )
    assert [wave.state_code for wave in waves] == list(series)
    assert [wave.height for wave in waves] == pytest.approx([500] * 80, rel=0.1)


def test_fit_reports_non_convergence_at_max_steps():
    def linear_model(slopes, times):
        return slopes * times, times[:, None].copy()

    points = np.array([[1.0, 2.0]]), np.array([[3.0, 7.0]]), np.ones((1, 2))
    fits = (
        fit_curves(linear_model, np.zeros((1, 1)), (0, 9), points, max_steps=n)
        for n in (1, 100)
    )
    assert [converged[0] for *_, converged in fits] == [False, True]


def test_death_lag_fit_recovers_known_lag(spark, tmp_path):
    cases = np.random.default_rng(0).integers(1, 500, 100).tolist()
    deaths = [None] * 12 + [0.02 * count for count in cases]
    (fit,) = death_lag_fit(
        spark, write_case_store(tmp_path, {"A": cases}, deaths)
    ).collect()
    assert fit == ("A", 12, 88, pytest.approx(1), pytest.approx(0.02))
