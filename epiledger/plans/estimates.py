"""Approximate monthly metrics, computed in one pass with only fixed-size sketches shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from epiledger.feeds import CASES, CODE, DATE, VAX_STATE
from epiledger.functions.calendar import arrival_day, month_label, month_start
from epiledger.functions.measures import per_capita
from epiledger.operators.locations import filter_populated_locations, exclude_rollup
from epiledger.operators.shaping import union_labelled
from epiledger.operators.submissions import get_valid_submissions
from epiledger.sources.landing import Landing
from epiledger.warehouse.store import open_store

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Tracking this many items bounds the error in a code's row count to 0.04% of all rows.
_TRACKED_CODES = 10_000


def approx_incidence_quantiles(
    spark: SparkSession, store: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of daily cases per 100,000 across locations, per month and overall."""
    star_schema = open_store(spark, store)
    reports = exclude_rollup(star_schema.cases()).filter(isnotnull("new_cases"))
    rate = per_capita("new_cases", 100_000)
    estimates = percentile_approx(
        rate, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_populated_locations(reports, star_schema.states())
        .withColumn("month", month_start())
        .rollup("month")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", lit(list(percentiles))[col("place")])
        .select(_period_label(), "percentile", "value_count", "estimate")
    )


def approx_distinct_reports(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate distinct location and report counts for each feed, per month and overall.

    Overall counts are computed by merging the monthly sketches, which avoids a second pass.
    """
    tables = Landing(spark, landing)
    keys_by_feed = {
        feed.name: get_valid_submissions(tables.raw(feed), feed).select(
            CODE, DATE, "received_at"
        )
        for feed in (CASES, VAX_STATE)
    }
    hashes = {"approx_codes": xxhash64(CODE), "approx_reports": xxhash64(CODE, DATE)}
    monthly_sketches = (
        union_labelled("feed", keys_by_feed)
        .groupBy("feed", month_start(arrival_day()).alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(hashes[name], _DISTINCT_SKETCH_BITS).alias(name)
                for name in hashes
            ),
        )
    )
    return (
        monthly_sketches.groupingSets([["feed", "month"], ["feed"]], "feed", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes),
        )
        .select("feed", _period_label(), "row_count", *hashes)
    )


def approx_heavy_submitters(
    spark: SparkSession, landing: str, share: float = 0.01
) -> DataFrame:
    """Find the codes that account for at least ``share`` of a month's case submissions.

    Counts are approximate, so the threshold is 75% of ``share`` to avoid false negatives.
    """
    threshold = 0.75 * share
    k = int(1 / threshold) + 1
    max_items_tracked = max(_TRACKED_CODES, 50 * k)
    top_codes = expr(f"approx_top_k({CASES.code_field}, {k}, {max_items_tracked})")
    return (
        Landing(spark, landing)
        .raw(CASES)
        .filter(isnotnull(CASES.code_field))
        .groupBy(month_start(arrival_day()).alias("arrival_month"))
        .agg(count("*").alias("month_rows"), top_codes.alias("heaviest"))
        .select("*", inline("heaviest").alias("code_text", "approx_rows"))
        .filter(col("approx_rows") >= threshold * col("month_rows"))
        .select("arrival_month", "code_text", "month_rows", "approx_rows")
    )


def _period_label() -> Column:
    return coalesce(month_label(col("month")), lit("all")).alias("period")
