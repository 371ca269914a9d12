"""Model each location's case history as a constant background plus overlapping Gaussian waves."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    isnotnull,
    lag,
    lit,
    pandas_udf,
    posexplode_outer,
    rint,
    sort_array,
    unix_date,
    zeroifnull,
)

from epiledger.feeds import CODE, DATE
from epiledger.functions.calendar import week_start
from epiledger.functions.series import date_ordered_window
from epiledger.models.least_squares import fit_curves, padded_groups
from epiledger.models.packing import pack_series
from epiledger.session import register_module_by_value
from epiledger.warehouse.store import open_store

register_module_by_value(__name__)

# Narrower waves are treated as reporting artefacts, and wider ones as background.
MIN_WIDTH_DAYS = 7.0
MAX_WIDTH_DAYS = 120.0

# A week's variance is modelled as proportional to its cases plus this fraction of the mean. With
# uniform weights, noise near a peak would be fitted as a second wave.
_BASE_VARIANCE = 0.25
# The cost of a joint fit grows steeply with the number of waves, and distant waves barely interact.
_WAVES_PER_REFIT = 8
# A candidate wave is scored over this many weeks on either side, beyond which it is negligible.
_TRIAL_WEEKS = 24
_TRIAL_WIDTHS = (10.0, 20.0, 40.0)
_FIT_TYPE = (
    "background double, rmse double, converged boolean, waves array<array<double>>"
)


def wave_decomposition(spark: SparkSession, store: str) -> DataFrame:
    """Decompose each location's case history into Gaussian waves, numbered by peak date.

    A wave adds ``height`` cases per day on its ``peak_date``, and ``width_days`` is its standard
    deviation. ``background`` and ``rmse`` (both in cases per day) and ``converged`` describe the
    overall fit. Waves are added while the Bayesian information criterion (BIC) improves. A location
    with flat case counts has no waves and gets a single row with ``wave_no`` 0; if it never
    reported a count, the rest of that row is null.
    """
    cases = open_store(spark, store).cases()
    series = pack_series(weekly_mean_daily_cases(cases), "day", "pace")
    peak_day, width, height = (col("wave")[i] for i in range(3))
    return (
        series.withColumn("fit", pandas_udf(fit_waves, _FIT_TYPE)("day", "pace"))
        .join(cases.select(CODE).distinct(), CODE, "right")
        .select("*", posexplode_outer(sort_array("fit.waves")).alias("place", "wave"))
        .select(
            CODE,
            zeroifnull(col("place") + 1).alias("wave_no"),
            date_from_unix_date(rint(peak_day).cast("int")).alias("peak_date"),
            width.alias("width_days"),
            height.alias("height"),
            "fit.background",
            "fit.rmse",
            "fit.converged",
        )
    )


def weekly_mean_daily_cases(cases: DataFrame) -> DataFrame:
    """Return mean daily cases per location and week, dated at the midpoint of the days covered.

    A report covers the days since the previous one. Weekly averaging removes the weekend dip and
    makes locations that report daily comparable with those that report weekly.
    """
    days_covered = coalesce(
        datediff(DATE, lag(DATE).over(date_ordered_window())), lit(1)
    )
    midpoint = unix_date(DATE) - (col("days") - 1) / 2
    return (
        cases.withColumn("days", days_covered)
        .where(isnotnull("new_cases"))
        .groupBy(CODE, week_start())
        .agg(
            (F.sum(midpoint * col("days")) / F.sum("days")).alias("day"),
            (F.sum("new_cases") / F.sum("days")).alias("pace"),
        )
    )


def fit_waves(days: pd.Series, paces: pd.Series) -> pd.DataFrame:
    """Fit waves, as (peak day, width, height), to each pair of day and daily case rate arrays."""
    fits = [None] * len(days)
    for rows, mask, times, values in padded_groups(days, paces):
        means = np.maximum(values.sum(axis=1) / mask.sum(axis=1), 1e-12)
        values = values / means[:, None]
        batch_fits = _fit_waves_stepwise(
            times, values, mask / (values + _BASE_VARIANCE)
        )
        for i, (row, mean, (params, converged)) in enumerate(
            zip(rows, means, batch_fits)
        ):
            residuals = (values[i] - _evaluate_waves(params[None], times[[i]])[0][0])[
                mask[i]
            ]
            waves = params[1:].reshape(-1, 3) * (1, 1, mean)
            rmse = np.sqrt(np.mean(residuals**2)) * mean
            fits[row] = (
                params[0] * mean,
                rmse,
                converged,
                waves[waves[:, 2] > 0].tolist(),
            )
    return pd.DataFrame(fits, columns=["background", "rmse", "converged", "waves"])


def _fit_waves_stepwise(
    times: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> list[tuple[np.ndarray, bool]]:
    """Add waves to unit-mean series while BIC improves; return each series' last accepted fit."""
    num_points = np.count_nonzero(weights, axis=1)
    params = np.average(values, axis=1, weights=weights, keepdims=True)
    sse = np.sum(weights * (values - params) ** 2, axis=1)
    best_fits = [(fit, True) for fit in params]
    active = np.arange(len(times))
    while len(active):
        points = (times[active], values[active], weights[active])
        initial_guess = np.hstack([params, _best_candidate_wave(params, *points)])
        trial_params, trial_sse, converged = _refit(initial_guess, *points)
        bic_penalty = num_points[active] ** (3 / num_points[active])
        is_accepted = (trial_sse + 1e-9) * bic_penalty < sse[active]
        is_accepted &= 2 * trial_params.shape[1] <= num_points[active]
        active, params = active[is_accepted], trial_params[is_accepted]
        sse[active] = trial_sse[is_accepted]
        for row, *fit in zip(active, params, converged[is_accepted]):
            best_fits[row] = fit
    return best_fits


def _refit(
    parameters: np.ndarray, times: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refit the background and one block of adjacent waves at a time, using all weeks."""
    waves = parameters[:, 1:].reshape(len(times), -1, 3)
    sorted_waves = np.take_along_axis(waves, np.argsort(waves[..., :1], axis=1), axis=1)
    parameters = np.hstack([parameters[:, :1], sorted_waves.reshape(len(times), -1)])
    converged = np.ones(len(times), bool)
    for start in range(1, parameters.shape[1], 3 * _WAVES_PER_REFIT):
        free_idx = np.r_[
            0, start : min(start + 3 * _WAVES_PER_REFIT, parameters.shape[1])
        ]
        fixed_component = (
            _evaluate_waves(parameters, times)[0]
            - _evaluate_waves(parameters[:, free_idx], times)[0]
        )
        bounds = _parameter_bounds(len(free_idx) // 3, times, values, weights > 0)
        points = (times, values - fixed_component, weights)
        block_params, sse, block_converged = fit_curves(
            _evaluate_waves, parameters[:, free_idx], bounds, points, 1e-3
        )
        parameters[:, free_idx] = block_params
        converged &= block_converged
    return parameters, sse, converged


def _evaluate_waves(
    parameters: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    peak, width, height = (parameters[:, start::3, None] for start in (1, 2, 3))
    z = (times[:, None] - peak) / width
    gaussian = np.exp(-np.minimum(z**2 / 2, 50))
    jacobian = np.ones((*parameters.shape, times.shape[1]))
    jacobian[:, 1::3] = height * gaussian * z / width
    jacobian[:, 2::3] = jacobian[:, 1::3] * z
    jacobian[:, 3::3] = gaussian
    return parameters[:, :1] + np.sum(height * gaussian, axis=1), jacobian


def _best_candidate_wave(
    parameters: np.ndarray, times: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Grid-search peak week and width for the Gaussian that best matches the current residuals."""
    residuals = values - _evaluate_waves(parameters, times)[0]
    padded = np.pad(
        [times, residuals, weights], ((0, 0), (0, 0), (_TRIAL_WEEKS, _TRIAL_WEEKS))
    )
    windows = sliding_window_view(padded, 2 * _TRIAL_WEEKS + 1, axis=2)[:, :, ::2]
    window_times, window_residuals, window_weights = windows
    peaks, candidates, scores = times[:, ::2], [], []
    for width in _TRIAL_WIDTHS:
        z = (window_times - peaks[..., None]) / width
        gaussian = np.exp(-np.minimum(z**2 / 2, 50))
        inner_product = np.sum(window_weights * gaussian * window_residuals, axis=2)
        squared_norm = np.sum(window_weights * gaussian**2, axis=2) + 1e-12
        candidates.append(
            np.dstack([peaks, np.full_like(peaks, width), inner_product / squared_norm])
        )
        scores.append(
            np.where(
                weights[:, ::2] > 0, inner_product / np.sqrt(squared_norm), -np.inf
            )
        )
    return np.hstack(candidates)[
        np.arange(len(times)), np.hstack(scores).argmax(axis=1)
    ]


def _parameter_bounds(
    num_waves: int, times: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound waves near the observed range, so an outlier is not fitted as a huge wave's tail."""
    lower = np.zeros((len(times), 1 + 3 * num_waves))
    upper = np.full_like(lower, np.inf)
    lower[:, 1::3] = times[:, :1] - 30
    upper[:, 1::3] = (
        np.max(times, axis=1, where=mask, initial=-np.inf, keepdims=True) + 30
    )
    lower[:, 2::3], upper[:, 2::3] = MIN_WIDTH_DAYS, MAX_WIDTH_DAYS
    upper[:, 3::3] = 2 * values.max(axis=1, keepdims=True)
    return lower, upper
