"""Primary and foreign key checks, since Parquet enforces neither constraint."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when


def count_keys(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return each key's ``violation``, ``row_count`` and any extra aggregates.

    ``violation`` is 'null_key' if any key column is null, 'repeated_key' if the key is
    duplicated, and null if the key is valid.
    """
    has_null = reduce(or_, (col(key).isNull() for key in keys))
    violation = when(has_null, "null_key").when(count("*") > 1, "repeated_key")
    return df.groupBy(*keys).agg(
        violation.alias("violation"), count("*").alias("row_count"), *extra_aggs
    )


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct fact keys that are missing from the dimension table."""
    return facts.select(key).distinct().join(dimension, key, "left_anti")
