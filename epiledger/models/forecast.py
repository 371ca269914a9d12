"""Weekly case forecasts per location, from a regression pooled over all locations.

A single location has too few weeks to train on. With pooling, every past week of every location is
a training example of case growth given the recent trend.
"""

import logging
import math
from functools import partial
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    date_sub,
    datediff,
    exp,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    median,
    when,
    zeroifnull,
)

from epiledger.feeds import CODE, DATE
from epiledger.operators.locations import exclude_rollup
from epiledger.operators.shaping import union_by_name
from epiledger.operators.snapshots import latest_date
from epiledger.session import run_concurrently
from epiledger.storage import write_table
from epiledger.warehouse.store import open_store

log = logging.getLogger(__name__)

HORIZON_WEEKS = (1, 2)

# Ridge penalty per example. An extra 1 / n is added to stabilize fits on small training sets.
_RIDGE_PENALTY = 1e-3


def weekly_case_forecast(
    spark: SparkSession, store: str, held_out_days: int = 14
) -> DataFrame:
    """Forecast each location's cases for the two weeks after a cutoff, alongside the actuals.

    The cutoff is ``held_out_days`` before the latest date, and later data is withheld from the
    model; pass 0 to forecast the future. Logs the held-out error of the model and of a naive
    baseline that repeats the last week before the cutoff.
    """
    cases = exclude_rollup(open_store(spark, store).cases())
    weekly_cases = _aggregate_weekly_cases(
        cases, date_sub(latest_date(cases), held_out_days)
    )
    examples = write_table(_with_features(weekly_cases), "forecast_examples")
    tasks = {
        horizon: partial(_forecast_horizon, examples, horizon)
        for horizon in HORIZON_WEEKS
    }
    forecasts = union_by_name(run_concurrently(spark, tasks).values())
    errors = forecasts.agg(
        *(
            avg(F.abs(log1p(prediction_col) - log1p("actual_cases")))
            for prediction_col in ("predicted_cases", "baseline_cases")
        )
    )
    log.info("Held-out mean absolute log error: model %s, baseline %s", *errors.first())
    return forecasts


def _aggregate_weekly_cases(cases: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate each location's cases into 7-day periods; week 0 ends on the cutoff."""
    return (
        cases.filter(isnotnull("new_cases"))
        .withColumn("week", ceil(datediff(DATE, cutoff) / 7))
        .repartition(CODE)
        .groupBy(CODE, "week")
        .agg(
            F.sum("new_cases").alias("cases"),
            F.count("*").alias("reports"),
            avg("new_cases").alias("mean_report"),
            median("new_cases").alias("median_report"),
        )
    )


def _with_features(weekly_cases: DataFrame) -> DataFrame:
    """Build features from the current and earlier weeks only, and add later weeks as targets."""
    window = Window.partitionBy(CODE).orderBy("week")

    def value_at_offset(col_name: str, week_offset: int) -> Column:
        return F.max(col_name).over(window.rangeBetween(week_offset, week_offset))

    window_cols = {
        "usual_reports": F.max("reports").over(window.rangeBetween(-5, 0)),
        "usual_level": avg(log1p("cases")).over(window),
        **{f"mean_{lag}": value_at_offset("mean_report", -lag) for lag in range(4)},
    }
    actuals = {
        f"cases_in_{horizon}": value_at_offset("cases", horizon)
        for horizon in HORIZON_WEEKS
    }
    # Log case counts for the current and three previous weeks, adjusted for missing reports.
    log_levels = [log1p(col(f"mean_{lag}") * col("usual_reports")) for lag in range(4)]
    missing_report_effect = log_levels[0] - log1p("cases")
    outlier_effect = log_levels[0] - log1p(col("median_report") * col("usual_reports"))
    level_deviation = log_levels[0] - col("usual_level")
    growth_rates = [
        zeroifnull(later - earlier) for later, earlier in pairwise(log_levels)
    ]
    signals = [missing_report_effect, outlier_effect, level_deviation, *growth_rates]
    # Small counts are noisy; interaction terms let the model downweight signals as noise grows.
    noise = exp(-log_levels[0] / 2)
    features = array(*signals, noise, *(signal * noise for signal in signals))
    return weekly_cases.withColumns(window_cols | actuals).select(
        CODE, "week", "cases", features.alias("features"), *actuals
    )


def _forecast_horizon(examples: DataFrame, ahead: int) -> DataFrame:
    actual = col(f"cases_in_{ahead}")
    train_df = examples.filter((col("week") <= -ahead) & actual.isNotNull())
    log_growth = _fit_ridge(train_df, log1p(actual) - log1p("cases"))
    raw_prediction = expm1(log1p("cases") + log_growth)
    predicted = when(raw_prediction < math.inf, raw_prediction).otherwise(col("cases"))
    return examples.filter(col("week") == 0).select(
        CODE,
        lit(ahead).alias("horizon_week"),
        col("cases").alias("baseline_cases"),
        actual.alias("actual_cases"),
        greatest(predicted, lit(0.0)).alias("predicted_cases"),
    )


def _fit_ridge(examples: DataFrame, label: Column) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression."""
    count = examples.count()
    if not count:
        log.warning(
            "No week has a known outcome to learn from, so the last week is repeated."
        )
        return lit(0.0)
    train_df = examples.select(
        array_to_vector("features").alias("features"), label.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY + 1 / count).fit(
        train_df
    )
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        weight * col("features")[i] for i, weight in enumerate(weights)
    )
