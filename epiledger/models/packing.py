"""Pack each location's time series into a single row of array columns.

A series has at most one value per day, so row size is bounded by the date range. Packing lets a UDF
process thousands of locations in one Arrow batch instead of one Python call per location.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from epiledger.feeds import CODE


def pack_series(
    df: DataFrame, time_col: str, value_col: str, keys: Sequence[str] = (CODE,)
) -> DataFrame:
    """Collect each key's rows into a time array and a value array, both sorted by time."""
    series = sort_array(collect_list(struct(time_col, value_col)))
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(series.alias("series"))
        .select(
            *keys, *(col("series")[name].alias(name) for name in (time_col, value_col))
        )
    )


def unpack_series(packed: DataFrame, *array_cols: Column | str) -> DataFrame:
    """Explode equal-length array columns into one row per location and data point."""
    selected = packed.select(CODE, *array_cols)
    return selected.select(CODE, inline(arrays_zip(*selected.columns[1:])))
