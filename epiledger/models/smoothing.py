"""Holt smoothing and isotonic regression, where each output depends on earlier results."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull, pandas_udf

from epiledger.feeds import DATE
from epiledger.models.packing import pack_series, unpack_series
from epiledger.session import register_module_by_value
from epiledger.warehouse.store import open_store

register_module_by_value(__name__)


def smooth_case_trend(
    spark: SparkSession,
    store: str,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Smooth each location's daily cases into a level and a trend using Holt's linear method.

    These estimates lag less than a trailing average. Each reported value is one time step, and
    ``expected`` is its one-step-ahead forecast.
    """

    @arrow_udf("expected array<double>, level array<double>, trend array<double>")
    def smooth(series: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(series.value_lengths())).astype(np.int32)
        smoothed = holt(
            series.flatten().to_numpy(), offsets, level_weight, trend_weight
        )
        flat_arrays = [pa.array(values, mask=np.isnan(values)) for values in smoothed]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["expected", "level", "trend"])

    cases = open_store(spark, store).cases().where(isnotnull("new_cases"))
    packed = pack_series(cases, DATE, "new_cases").withColumn(
        "holt", smooth("new_cases")
    )
    return unpack_series(
        packed, DATE, "new_cases", "holt.expected", "holt.level", "holt.trend"
    )


def monotone_totals(spark: SparkSession, store: str) -> DataFrame:
    """Make cumulative case totals non-decreasing using least-squares isotonic regression."""

    @pandas_udf("array<double>")
    def fit_isotonic(series: pd.Series) -> pd.Series:
        return series.map(isotonic)

    cases = open_store(spark, store).cases().where(isnotnull("total_cases"))
    packed = pack_series(cases, DATE, "total_cases")
    return unpack_series(
        packed, DATE, "total_cases", fit_isotonic("total_cases").alias("repaired_total")
    )


def holt(
    values: np.ndarray, offsets: np.ndarray, level_weight: float, trend_weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Holt forecasts, levels and trends for concatenated series delimited by ``offsets``.

    Each series starts at its first value with zero trend. Steps are vectorized across series.
    """
    expected = np.full(len(values), np.nan)
    level = values.copy()
    trend = np.zeros(len(values))
    idx, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := idx < ends).any():
        idx, ends = idx[is_active], ends[is_active]
        expected[idx] = level[idx - 1] + trend[idx - 1]
        level[idx] = level_weight * values[idx] + (1 - level_weight) * expected[idx]
        trend[idx] = (
            trend_weight * (level[idx] - level[idx - 1])
            + (1 - trend_weight) * trend[idx - 1]
        )
        idx += 1
    return expected, level, trend


def isotonic(values: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing series using the pool adjacent violators algorithm (PAVA)."""
    if np.all(values[:-1] <= values[1:]):
        return values
    sums, sizes = [], []
    for value in values.tolist():
        total, size = value, 1
        while sums and sums[-1] / sizes[-1] > total / size:
            total += sums.pop()
            size += sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.divide(sums, sizes), sizes)
