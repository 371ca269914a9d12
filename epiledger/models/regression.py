"""Linear regressions between measures, computed with Spark aggregate functions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    inline,
    isnotnull,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from epiledger.feeds import CASES, CODE, DATE
from epiledger.functions.measures import clip_upper, per_capita
from epiledger.functions.series import trailing_days_window
from epiledger.operators.ranking import top_per_group
from epiledger.operators.shaping import structs_to_rows
from epiledger.plans.reports import get_peak_totals_with_vaccinations
from epiledger.warehouse.store import open_store

# Scores within this tolerance differ only by floating-point error and are treated as tied.
_SCORE_TOLERANCE = 1e-12


def cases_vs_vax_fit(spark: SparkSession, store: str) -> DataFrame:
    """Regress case and death rates on vaccination coverage across locations.

    Each peak rate per 100,000 is regressed on the latest coverage, weighting locations equally.
    """
    outcomes = {
        f"{total}_per_100k": per_capita(total, 100_000) for total in CASES.totals
    }
    points = (
        get_peak_totals_with_vaccinations(open_store(spark, store))
        .withColumns(
            {
                "coverage": clip_upper(per_capita("fully_vaccinated", 100), 100),
                **outcomes,
            }
        )
        .dropna(subset=["coverage", *outcomes])
    )
    return structs_to_rows(
        points, [], "outcome", {y: _linear_fit(y, "coverage") for y in outcomes}
    )


def _linear_fit(y: str, x: str) -> Column:
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    # Spark's corr raises an error on a constant column in ANSI mode.
    correlation = try_divide(covar_pop(y, x), stddev_pop(y) * stddev_pop(x))
    return struct(
        count("*").alias("point_count"),
        when(x_varies, regr_slope(y, x)).alias("slope"),
        when(x_varies, regr_intercept(y, x)).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )


def death_lag_fit(
    spark: SparkSession, store: str, max_lag_days: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Estimate each location's case-to-death lag in days and its deaths per case.

    Deaths are paired with lagged cases for each candidate lag. The lag with the highest cosine
    similarity is selected, with ties broken by the shortest lag.
    """
    report = when(isnotnull("new_cases"), struct(col(DATE).alias("day"), "new_cases"))
    x, y = col("new_cases"), col("new_deaths")
    lag_fits = (
        open_store(spark, store)
        .cases()
        .withColumn(
            "earlier", collect_list(report).over(trailing_days_window(max_lag_days + 1))
        )
        .filter(y.isNotNull())
        .select(CODE, DATE, y, inline("earlier"))
        .groupBy(CODE, datediff(DATE, "day").alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y))).alias(
                "fit_score"
            ),
            try_divide(F.sum(x * y), F.sum(x * x)).alias("deaths_per_case"),
        )
        .filter((col("pair_count") >= min_pairs) & isnotnull("fit_score"))
    )
    score_gap = F.max("fit_score").over(Window.partitionBy(CODE)) - col("fit_score")
    best_fits = lag_fits.withColumn("shortfall", score_gap).filter(
        col("shortfall") <= _SCORE_TOLERANCE
    )
    return top_per_group(best_fits, [CODE], [asc("lag_days")], 1).select(
        lag_fits.columns
    )
