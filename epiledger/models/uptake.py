"""Logistic curve fits of vaccination uptake per location."""

import logging
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, pandas_udf, size

from epiledger.feeds import CODE, DATE
from epiledger.functions.measures import per_capita
from epiledger.models.least_squares import fit_curves, padded_groups
from epiledger.models.packing import pack_series
from epiledger.operators.locations import filter_populated_locations
from epiledger.session import register_module_by_value
from epiledger.storage import write_table
from epiledger.warehouse.store import open_store

register_module_by_value(__name__)
log = logging.getLogger(__name__)

CAMPAIGN_START = date(2021, 1, 1)

# Plausible bounds for the plateau (percent), midpoint (days) and time scale (days).
LOWER_BOUNDS = (0.0, -365.0, 1.0)
UPPER_BOUNDS = (200.0, 730.0, 365.0)

_FIT_COLUMNS = ("plateau_pct", "midpoint_day", "scale_days", "rmse")


def uptake_curve_fit(
    spark: SparkSession,
    store: str,
    day_zero: date = CAMPAIGN_START,
    min_points: int = 10,
) -> DataFrame:
    """Fit a logistic curve to each location's coverage to estimate plateau, midpoint and scale.

    Coverage on day t is ``plateau_pct / (1 + exp(-(t - midpoint_day) / scale_days))``. Fits that
    do not converge are returned with their latest estimates, and their count is logged.
    """
    warehouse = open_store(spark, store)
    reports = filter_populated_locations(
        warehouse.vax_state().where(isnotnull("fully_vaccinated")), warehouse.states()
    )
    points = reports.select(
        CODE,
        datediff(DATE, lit(day_zero)).alias("day"),
        per_capita("fully_vaccinated", 100).alias("coverage"),
    )
    fields = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    fit_udf = pandas_udf(fit_logistics, f"{fields}, converged boolean")
    fits = (
        pack_series(points, "day", "coverage")
        .withColumn("point_count", size("day").cast("bigint"))
        .where(col("point_count") >= min_points)
        .withColumn("fit", fit_udf("day", "coverage"))
        .select(CODE, "point_count", "fit.*")
    )
    fits = write_table(fits, "uptake_fits")
    num_unconverged, example_code = (
        fits.where("NOT converged").agg(count("*"), F.min(CODE)).first()
    )
    if num_unconverged:
        log.warning(
            "%d uptake fits did not converge, such as that of %r.",
            num_unconverged,
            example_code,
        )
    return fits.drop("converged")


def fit_logistics(days: pd.Series, coverages: pd.Series) -> pd.DataFrame:
    """Fit one logistic curve to each pair of day and coverage arrays."""
    fits = np.empty((len(days), len(_FIT_COLUMNS)))
    converged = np.empty(len(days), bool)
    for rows, mask, times, values in padded_groups(days, coverages):
        points = (times, values, mask)
        initial_guess = _grid_search_start(*points)
        bounds = (LOWER_BOUNDS, UPPER_BOUNDS)
        parameters, sse, converged[rows] = fit_curves(
            _logistic, initial_guess, bounds, points
        )
        fits[rows] = np.column_stack([parameters, np.sqrt(sse / mask.sum(axis=1))])
    return pd.DataFrame(fits, columns=_FIT_COLUMNS).assign(converged=converged)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _logistic(
    parameters: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    plateau, midpoint, scale = parameters.T[..., None]
    z = (times - midpoint) / scale
    sigmoid = _sigmoid(z)
    d_midpoint = -plateau * sigmoid * (1 - sigmoid) / scale
    return plateau * sigmoid, np.stack([sigmoid, d_midpoint, d_midpoint * z], axis=1)


def _grid_search_start(
    times: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Grid-search midpoint and scale for an initial guess, solving the plateau in closed form."""
    first = times[:, :1]
    last = np.max(times, axis=1, where=mask, initial=-np.inf, keepdims=True)
    candidates, errors = [], []
    for fraction in np.linspace(-0.2, 1.2, 8):
        midpoint = np.clip(
            first + fraction * (last - first), LOWER_BOUNDS[1], UPPER_BOUNDS[1]
        )
        for scale in (5.0, 25.0, 125.0):
            sigmoid = _sigmoid((times - midpoint) / scale) * mask
            plateau = np.sum(sigmoid * values, axis=1) / np.maximum(
                np.sum(sigmoid**2, axis=1), 1e-12
            )
            plateau = np.minimum(plateau, UPPER_BOUNDS[0])[:, None]
            candidates.append(
                np.hstack([plateau, midpoint, np.full_like(plateau, scale)])
            )
            errors.append(np.sum((values - plateau * sigmoid) ** 2, axis=1))
    return np.array(candidates)[np.argmin(errors, axis=0), np.arange(len(times))]
