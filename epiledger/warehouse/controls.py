"""Control totals for reconciling two copies of a warehouse without a row-by-row comparison."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from epiledger.feeds import CODE, DATE, MONTH
from epiledger.functions.calendar import month_start
from epiledger.operators.shaping import align_to_schema, union_labelled
from epiledger.warehouse.schema import (
    DIM_STATE,
    FACT_CASES,
    FACT_VAX_NATIONAL,
    FACT_VAX_STATE,
)
from epiledger.warehouse.table import Table

_CONTROL_MEASURES = {
    DIM_STATE.name: "population",
    FACT_CASES.name: "new_cases",
    FACT_VAX_STATE.name: "doses_administered",
    FACT_VAX_NATIONAL.name: "daily_doses",
}


def compute_control_totals(
    tables: Iterable[Table], with_dates: bool = False
) -> DataFrame:
    """Return the row count, distinct code count and control measure sum per table and month."""
    df = union_labelled(
        "table_name",
        {table.spec.name: _select_control_columns(table) for table in tables},
    )
    date_aggs = (
        [F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")]
        if with_dates
        else []
    )
    return df.groupBy("table_name", month_start().alias(MONTH)).agg(
        count("*").alias("row_count"),
        count_distinct(CODE).alias("code_count"),
        *date_aggs,
        F.sum("measure").alias("control_sum"),
    )


def _select_control_columns(table: Table) -> DataFrame:
    df = table.read().withColumnRenamed(_CONTROL_MEASURES[table.spec.name], "measure")
    return align_to_schema(df, {CODE: "string", DATE: "date", "measure": "double"})
