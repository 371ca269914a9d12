"""Weekly case curves per location, normalized by total case count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from epiledger.feeds import CODE
from epiledger.functions.calendar import week_start
from epiledger.operators.locations import exclude_rollup
from epiledger.session import register_module_by_value
from epiledger.storage import write_table

register_module_by_value(__name__)


def case_curves(cases: DataFrame) -> DataFrame:
    """Build a ``curve`` for each location with cases: weekly shares of its total, in week order.

    The result is materialized because downstream algorithms make several passes over it.
    """
    all_weeks = cases.agg(sort_array(collect_set(week_start()))).scalar()
    weekly_shares = transform(
        "weeks", lambda week: zeroifnull(try_element_at("by_week", week)) / col("total")
    )
    curves = (
        exclude_rollup(cases)
        .groupBy(CODE, week_start().alias("week"))
        .agg(F.sum("new_cases").alias("cases"))
        .groupBy(CODE)
        .agg(
            map_from_entries(collect_list(struct("week", "cases"))).alias("by_week"),
            F.sum("cases").alias("total"),
        )
        .filter(col("total") > 0)
        .withColumn("weeks", all_weeks)
        .select(CODE, weekly_shares.alias("curve"))
    )
    return write_table(curves, "curves")


def curve_matrix(curves: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of curves to a NumPy matrix with one curve per row."""
    return curves.flatten().to_numpy().reshape(len(curves), -1)
