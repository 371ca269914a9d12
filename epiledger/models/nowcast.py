"""Nowcasts of a day's final case count from its first, provisional report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    max_by,
    min_by,
    try_divide,
    zeroifnull,
)

from epiledger.feeds import CASES, CODE, DATE
from epiledger.operators.locations import filter_allowed_locations
from epiledger.operators.snapshots import latest_date
from epiledger.operators.submissions import get_valid_submissions
from epiledger.sources.landing import Landing
from epiledger.storage import write_table

log = logging.getLogger(__name__)

# Shrinkage strength: the pooled estimate is weighted like this many of a location's own reports.
_POOLED_WEIGHT = 5.0


def nowcast_final_cases(
    spark: SparkSession, landing: str, held_out_days: int = 56
) -> DataFrame:
    """Predict the final count for each of the last ``held_out_days`` days from its first report.

    The model is trained on all earlier days. Logs the held-out error of the model and of a
    baseline that uses the first report unchanged.
    """
    tables = Landing(spark, landing)
    counts = (
        get_valid_submissions(tables.raw(CASES), CASES)
        .filter(isnotnull("new_cases"))
        .groupBy(CODE, DATE)
        .agg(
            min_by("new_cases", "seq").alias("first_cases"),
            max_by("new_cases", "seq").alias("final_cases"),
        )
    )
    reports = write_table(
        filter_allowed_locations(counts, tables.locations()).drop("population"),
        "reports",
    )
    is_held_out = col(DATE) > date_sub(latest_date(reports), held_out_days)
    nowcast = write_table(
        predict_final_cases(reports.filter(~is_held_out), reports.filter(is_held_out)),
        "nowcast",
    )
    errors = nowcast.agg(
        *(
            avg((log1p(prediction_col) - log1p("final_cases")) ** 2)
            for prediction_col in ("predicted_cases", "first_cases")
        )
    )
    log.info(
        "Held-out mean squared log error: model %s, first reports %s", *errors.first()
    )
    return nowcast


def predict_final_cases(finalized: DataFrame, provisional: DataFrame) -> DataFrame:
    """Add ``predicted_cases`` to provisional reports, based on how finalized ones were revised.

    Some locations consistently underreport at first. Each location's revision factor is fitted by
    least squares on the log scale, then shrunk towards the pooled factor of all locations to avoid
    overfitting a short history.
    """
    first_cases = col("first_cases")
    # Derivative of ln(1 + count) with respect to the log of a scale factor applied to the count.
    sensitivity = first_cases / (1 + first_cases)
    log_revision = log1p("final_cases") - log1p(first_cases)
    revision_stats = finalized.groupBy(CODE).agg(
        F.sum(sensitivity * log_revision).alias("evidence"),
        F.sum(sensitivity * sensitivity).alias("weight"),
    )
    pooled_log_factor = revision_stats.agg(
        zeroifnull(try_divide(F.sum("evidence"), F.sum("weight")))
    ).scalar()
    log_factor = (zeroifnull("evidence") + _POOLED_WEIGHT * pooled_log_factor) / (
        zeroifnull("weight") + _POOLED_WEIGHT
    )
    predicted = greatest(expm1(log1p(first_cases) + log_factor * sensitivity), lit(0.0))
    return provisional.join(revision_stats, CODE, "left").select(
        *provisional.columns, predicted.alias("predicted_cases")
    )
