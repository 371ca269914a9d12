"""Ranking operations that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from epiledger.storage import write_table

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top k rows with a 1-based ``position``; each task emits only its local top k."""
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top k rows per group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most k rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_position(df: DataFrame, order: Sequence[Column], start: int = 1) -> DataFrame:
    """Number all rows consecutively in the given order, which must have no ties.

    Rows are sorted into range partitions, numbered within each, and offset by the sizes of the
    preceding partitions. The sorted rows are materialised first, because Spark resamples
    the range boundaries whenever it recomputes a sort.
    """
    sorted_df = write_table(
        df.orderBy(*order).withColumn("sorted_id", monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright("sorted_id", _ROW_BITS).cast("int")
    index_in_partition = col("sorted_id").bitwiseAND(2**_ROW_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    position = lit(list(offsets))[partition_id] + index_in_partition
    return sorted_df.select(position.alias("position"), *df.columns)
