"""Data quality reports on the landed feeds and on the rows that cleaning drops or repairs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    translate,
    trim,
    when,
)

from epiledger.feeds import CASES, CODE, DATE, FEEDS, VAX_STATE, Feed
from epiledger.functions.series import forward_fill, date_ordered_window
from epiledger.operators.cleaning import clean_feed, is_last_of_day, impute_measure
from epiledger.operators.constraints import count_keys
from epiledger.operators.locations import filter_allowed_locations, with_is_allowed
from epiledger.operators.profiles import audit_feed, null_percentages, sum_or_zero
from epiledger.operators.shaping import structs_to_rows, union_labelled
from epiledger.operators.submissions import (
    ARRIVAL_ORDER,
    has_key,
    get_recent_submissions,
    nullify_negative_measures,
    rejection_reason,
    get_valid_submissions,
    with_typed_fields,
)
from epiledger.sources.landing import Landing
from epiledger.storage import write_table
from epiledger.warehouse.store import open_store

# One bucket per bit of the bigint bitmask that tracks the salts in use.
_SALT_BUCKETS = 64


def cleaning_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile each feed's raw row count: null keys, unknown codes, duplicates and output rows."""
    tables = Landing(spark, landing)
    locations = tables.locations()

    def build_audit(feed: Feed) -> DataFrame:
        return audit_feed(tables.raw(feed), feed, locations).select(
            "rows_in",
            "null_keys",
            "unknown_codes",
            sum(col(f"negatives.{name}") for name in feed.measures).alias(
                "negative_values"
            ),
            (col("accepted") - col("rows_out")).alias("duplicates"),
            "rows_out",
        )

    return union_labelled("feed", {feed.name: build_audit(feed) for feed in FEEDS})


def measure_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count each measure's missing, unparseable, negative and valid values in accepted rows."""
    tables = Landing(spark, landing)
    locations = tables.locations()
    return union_labelled(
        "feed",
        {
            feed.name: _audit_measures(tables.raw(feed), feed, locations)
            for feed in FEEDS
        },
    )


def _audit_measures(raw_df: DataFrame, feed: Feed, locations: DataFrame) -> DataFrame:
    series_aggs = {
        name: F.struct(
            count_if(isnull(field)).alias("missing"),
            (count(field) - count(name)).alias("unreadable"),
            count_if(col(name) < 0).alias("negative"),
            count_if(col(name) >= 0).alias("usable"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for field, name in feed.measure_fields.items()
    }
    series_stats = (
        with_typed_fields(raw_df, feed)
        .filter(has_key(feed))
        .groupBy(*feed.series_keys)
        .agg(*(struct.alias(name) for name, struct in series_aggs.items()))
    )
    if feed.code_field:
        series_stats = filter_allowed_locations(series_stats, locations)
    count_fields = ("missing", "unreadable", "negative", "usable")
    overall_aggs = {
        name: F.struct(
            *(sum_or_zero(f"{name}.{metric}").alias(metric) for metric in count_fields),
            F.min(f"{name}.min_value").alias("min_value"),
            F.max(f"{name}.max_value").alias("max_value"),
        )
        for name in series_aggs
    }
    return structs_to_rows(series_stats, [], "measure", overall_aggs)


def null_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the nulls that remain in each feed's columns after cleaning."""
    tables = Landing(spark, landing)
    locations = tables.locations()
    cleaned = {
        feed.name: clean_feed(tables.raw(feed), feed, locations) for feed in FEEDS
    }
    return union_labelled(
        "feed", {name: null_percentages(df) for name, df in cleaned.items()}
    )


def key_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Find null and duplicate keys in the raw feeds that would violate fact table constraints."""
    tables = Landing(spark, landing)
    seq_bounds = (F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    key_counts = {
        feed.name: count_keys(
            with_typed_fields(tables.raw(feed), feed), feed.keys, *seq_bounds
        )
        for feed in FEEDS
    }
    return union_labelled("feed", key_counts).filter(isnotnull("violation"))


def orphan_codes(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Find vaccination codes missing from the stored dimension and flag those that block a load.

    The dimension is populated from cases only, so a code blocks every load from the arrival of its
    first vaccination record until its first case record. ``store`` defaults to the landing folder.
    """
    tables = Landing(spark, landing)
    missing_locations = tables.locations().join(
        open_store(spark, store or landing).states(), CODE, "anti"
    )
    vax_summary = (
        get_valid_submissions(tables.raw(VAX_STATE), VAX_STATE)
        .groupBy(CODE)
        .agg(
            count_distinct(DATE).alias("vax_dates"),
            F.min("received_at").alias("first_vax_at"),
        )
    )
    first_cases = (
        get_valid_submissions(tables.raw(CASES), CASES)
        .groupBy(CODE)
        .agg(F.min("received_at").alias("first_case_at"))
    )
    cases_arrived_first = (col("first_case_at") <= col("first_vax_at")).eqNullSafe(True)
    return (
        filter_allowed_locations(vax_summary, missing_locations)
        .drop("population")
        .join(first_cases, CODE, "left")
        .withColumn("blocks_load", ~cases_arrived_first)
    )


def quarantine_rejected_rows(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with its rejection reason.

    Writes the rows to ``output/quarantine`` with all raw fields so that they can be replayed,
    and returns an index of the quarantined rows.
    """
    tables = Landing(spark, landing)
    locations = tables.locations()
    dropped = {
        feed.name: _find_dropped_rows(tables.raw(feed), feed, locations)
        for feed in FEEDS
    }
    return write_table(union_labelled("feed", dropped), "quarantine", output).select(
        "feed",
        "seq",
        "reason",
        coalesce(CASES.date_field, VAX_STATE.date_field).alias("date_text"),
        coalesce(CASES.code_field, VAX_STATE.code_field).alias("code_text"),
        "winner_seq",
    )


def _find_dropped_rows(
    raw_df: DataFrame, feed: Feed, locations: DataFrame
) -> DataFrame:
    """Compute the rejection reason once per report key, then join it back to the submissions.

    The join is salted to handle skew, since a key can have any number of submissions. A bitmask
    tracks the salts each key uses, so its rejection is replicated only to those buckets.
    """
    salted_df = with_typed_fields(raw_df, feed).withColumn(
        "salt", pmod(F.hash("seq"), lit(_SALT_BUCKETS))
    )
    reports = salted_df.groupBy(*feed.keys).agg(
        count("*").alias("submissions"),
        F.max("seq").alias("last_seq"),
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
    )
    if feed.code_field:
        reports = with_is_allowed(reports, locations)
    rejections = (
        reports.withColumn(
            "reason", rejection_reason(feed).when(col("submissions") > 1, "superseded")
        )
        .filter(isnotnull("reason"))
        .withColumn("salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1))))
        .filter(bit_get("salts", "salt") == 1)
        .select(
            F.struct(*feed.keys, "salt").alias("salted_key"),
            "reason",
            when(col("reason") == "superseded", col("last_seq")).alias("winner_seq"),
        )
    )
    # A struct join key makes the join null-safe: null struct fields compare as equal.
    return (
        salted_df.join(rejections, F.struct(*feed.keys, "salt") == col("salted_key"))
        .filter(~col("seq").eqNullSafe(col("winner_seq")))
        .select(*raw_df.columns, "reason", "winner_seq")
    )


def unknown_code_report(spark: SparkSession, landing: str) -> DataFrame:
    """List unknown codes with their rejected row counts and a suggested allowed code, if any."""
    tables = Landing(spark, landing)
    locations = tables.locations()
    keys_by_feed = {
        feed.name: get_valid_submissions(tables.raw(feed), feed).select(*feed.keys)
        for feed in (CASES, VAX_STATE)
    }
    code_stats = (
        union_labelled("feed", keys_by_feed)
        .groupBy(CODE)
        .agg(
            count_if(col("feed") == CASES.name).alias("case_rows"),
            count_if(col("feed") == VAX_STATE.name).alias("vax_rows"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )
    unknown_codes = code_stats.join(locations, CODE, "anti").withColumnRenamed(
        CODE, "code_text"
    )
    # Unlike upper(), this preserves non-ASCII letters, which may indicate a different code.
    normalized_code = translate(trim("code_text"), ascii_lowercase, ascii_uppercase)
    suggestions = locations.select(col(CODE).alias("suggested_code"))
    return unknown_codes.join(
        suggestions, normalized_code == col("suggested_code"), "left"
    )


def repair_lineage(spark: SparkSession, landing: str) -> DataFrame:
    """Report whether each missing or invalid case value was imputed, forward-filled or left null.

    ``donor_seq`` identifies the earlier submission used for the repair.
    """
    tables = Landing(spark, landing)
    problem_columns = {
        f"{name}_problem": _problem(field, name)
        for field, name in CASES.measure_fields.items()
    }
    typed_df = (
        with_typed_fields(tables.raw(CASES), CASES)
        .filter(has_key(CASES))
        .withColumns(problem_columns)
    )
    recent_df = get_recent_submissions(
        nullify_negative_measures(typed_df, CASES),
        CASES,
        extra_columns=list(problem_columns),
    )
    window = date_ordered_window(ties=ARRIVAL_ORDER)
    repairs = array(*(_describe_repair(name, window) for name in CASES.measures))
    is_repaired = isnotnull("repaired_value")
    return (
        filter_allowed_locations(recent_df, tables.locations())
        .withColumns({"is_final": is_last_of_day(window), "repairs": repairs})
        .filter("is_final")
        .select(CODE, DATE, "seq", inline_outer("repairs"))
        .filter(isnotnull("problem"))
        .select(
            CODE,
            DATE,
            "measure",
            "seq",
            "problem",
            when(is_repaired, col("method")).otherwise("none").alias("repair"),
            "repaired_value",
            when(is_repaired, col("donor_seq")).alias("donor_seq"),
        )
    )


def _problem(field: str, measure: str) -> Column:
    return (
        when(isnull(field), "missing")
        .when(isnull(measure), "unreadable")
        .when(col(measure) < 0, "negative")
    )


def _describe_repair(measure: str, window: WindowSpec) -> Column:
    """Build a struct describing how cleaning would repair a measure in the current row."""
    if measure in CASES.daily_measures:
        method = "imputed"
        donor_seq = lag("seq").over(window)
    else:
        reported_seq = when(isnotnull(measure), col("seq"))
        method = "filled"
        donor_seq = forward_fill(reported_seq, window, CASES.fill_limit)
    return F.struct(
        lit(measure).alias("measure"),
        col(f"{measure}_problem").alias("problem"),
        lit(method).alias("method"),
        impute_measure(measure, CASES, window).alias("repaired_value"),
        donor_seq.alias("donor_seq"),
    )
