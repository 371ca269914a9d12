"""Joins to the locations table, which has one row per allowed code with its population.

The table grows with the data, so no join forces a broadcast without a size check. Batch joins leave
the strategy to Spark, which broadcasts below its size threshold and splits skewed partitions above.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from epiledger.feeds import CODE, ROLLUP_CODE

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 48
_NUM_SALTS = 32


def filter_allowed_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows whose code has an exact match in ``locations``, and add their population.

    The inner join is intentional: Spark would push a semi join below the step that prunes
    a hot location's submissions.
    """
    return df.join(locations.select(CODE, "population"), CODE)


def with_population(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the population, which is null for unmatched codes."""
    return df.join(locations.select(CODE, "population"), CODE, "left")


def filter_populated_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the population and keep rows where it is positive, so that rates can be computed."""
    return filter_allowed_locations(df, locations.filter(col("population") > 0))


def exclude_rollup(df: DataFrame, rollup_code: str = ROLLUP_CODE) -> DataFrame:
    """Drop the national rollup rows to avoid double counting."""
    return df.filter(col(CODE) != rollup_code)


def with_is_allowed(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``is_allowed``: whether the row's code has an exact match in ``locations``."""
    return _flag_matches(df, locations.select(CODE), [CODE])


def stream_with_is_allowed(
    stream: DataFrame,
    locations: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``is_allowed`` in a stateful stream, where Spark does not handle join skew itself.

    The size of the codes is estimated once, and they are broadcast if they fit. Otherwise the join
    is salted: each code is replicated a fixed number of times, and submissions are salted by
    ``seq`` to spread hot locations across partitions.
    """
    codes = locations.select(CODE)
    size_bytes = codes.agg(F.sum(octet_length(CODE) + _BYTES_PER_ENTRY)).first()[0] or 0
    if size_bytes <= max_broadcast_bytes:
        return _flag_matches(stream, broadcast(codes), [CODE])
    salted_codes = codes.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salted_stream = stream.withColumn("salt", pmod(F.hash("seq"), lit(_NUM_SALTS)))
    return _flag_matches(
        salted_stream, salted_codes.hint("merge"), [CODE, "salt"]
    ).drop("salt")


def _flag_matches(df: DataFrame, codes: DataFrame, join_keys: list[str]) -> DataFrame:
    joined_df = df.join(codes.withColumn("is_allowed", lit(True)), join_keys, "left")
    return joined_df.withColumn("is_allowed", col("is_allowed").isNotNull())
