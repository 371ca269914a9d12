"""Ordered window operations on groups too large for a single task.

Each group is split into blocks of consecutive rows. Blocks are processed independently, and only
one summary row per block goes through the group-wide window.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    unix_date,
    zeroifnull,
)

BLOCK_ROWS = 65_536


def block_id(index_col: str, block_rows: int) -> Column:
    """Return a row's block ID. With unique indexes, a block has at most ``block_rows`` rows."""
    return expr(f"`{index_col}` div {block_rows} - int(`{index_col}` < 0)")


def with_exclusive_prefix_sums(
    df: DataFrame,
    key: str,
    index_col: str,
    amounts: Mapping[str, Column],
    block_rows: int = 1024,
) -> DataFrame:
    """Add a running sum of each named amount per key, excluding the current row.

    The index numbers each key's rows, possibly with gaps, so an index range bounds the block size.
    """
    block_keys = [key, "block"]
    blocked_df = df.withColumn("block", block_id(index_col, block_rows))
    key_window = Window.partitionBy(key).orderBy("block")
    offsets_df = (
        blocked_df.groupBy(block_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {name: _exclusive_prefix_sum(name, key_window) for name in amounts}
        )
    )
    block_window = Window.partitionBy(block_keys).orderBy(index_col)
    sums = {
        name: col(name) + _exclusive_prefix_sum(amount, block_window)
        for name, amount in amounts.items()
    }
    return blocked_df.join(offsets_df, block_keys).withColumns(sums).drop("block")


def with_position_by_recency(
    df: DataFrame, date_col: Column, tie_breaker: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a 0-based ``position``, ordered by date descending (nulls last), then a unique integer.

    Unlike ``ranking.with_position``, this writes no intermediate table, so it suits a full feed.
    Block sizes are summed within each day, and only one total per day enters the global window.
    """
    block_keys = ["age", "block"]
    age = coalesce(-unix_date(date_col), lit(2**31 - 1))
    blocked_df = df.withColumns(
        {"age": age, "block": block_id(tie_breaker, block_rows)}
    )
    block_sizes_df = blocked_df.groupBy(block_keys).count()
    days_df = block_sizes_df.groupBy("age").agg(F.sum("count").alias("count"))
    days_df = days_df.select(
        "age", _exclusive_prefix_sum("count", Window.orderBy("age")).alias("newer")
    )
    offset = col("newer") + _exclusive_prefix_sum(
        "count", Window.partitionBy("age").orderBy("block")
    )
    offsets_df = block_sizes_df.join(days_df, "age").select(
        *block_keys, offset.alias("start")
    )
    index_in_block = (
        row_number().over(Window.partitionBy(block_keys).orderBy(tie_breaker)) - 1
    )
    position = col("start") + index_in_block
    return blocked_df.join(offsets_df, block_keys).select(
        *df.columns, position.alias("position")
    )


def _exclusive_prefix_sum(amount: Column | str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
