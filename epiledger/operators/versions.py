"""Build a version history with validity intervals (SCD Type 2) from repeated submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from epiledger.operators.blocks import BLOCK_ROWS, block_id
from epiledger.storage import write_table


def build_version_history(
    submissions: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    max_block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per run of equal values among each key's submissions in ``seq`` order.

    Each version has a ``version_no``, its values, ``valid_from`` (its first arrival), ``valid_to``
    (the next version's ``valid_from``) and ``is_current``. Hot keys, those with more than
    ``max_block_rows`` submissions, are split into blocks of consecutive submissions, which are
    versioned independently and then merged at the block boundaries.
    """
    block_keys = [*keys, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("seq")
    df = submissions.select(
        *keys, "seq", "received_at", struct(*value_cols).alias("figures")
    )
    runs_df = (
        _with_blocks(df, keys, max_block_rows)
        # Without this, Spark would reuse any partitioning by key, leaving its blocks in one task.
        .repartition(*block_keys)
        .withColumn(
            "repeats", lag("figures").over(block_window).eqNullSafe(col("figures"))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "run_no": row_number().over(block_window),
                "ends": lead("received_at").over(block_window),
            }
        )
    )
    joined_df = runs_df.join(
        _get_block_boundaries(runs_df, keys), block_keys, "left"
    ).fillna(0, ["continued", "before"])
    valid_to = coalesce("ends", "next_version_at")
    return joined_df.filter(col("run_no") > col("continued")).select(
        *keys,
        (col("before") + col("run_no") - col("continued")).alias("version_no"),
        "figures.*",
        col("received_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _with_blocks(df: DataFrame, keys: Sequence[str], max_block_rows: int) -> DataFrame:
    """Add ``block``, which increases with ``seq`` for hot keys and is null for all others."""
    # Materialise the hot keys so that Spark knows their size and can decide whether to broadcast.
    counts_df = df.groupBy(*keys).count()
    hot_keys_df = write_table(
        counts_df.filter(col("count") > max_block_rows), "crowded_keys"
    )
    if hot_keys_df.isEmpty():
        return df.withColumn("block", lit(None).cast("bigint"))
    block = when(isnotnull("count"), block_id("seq", max_block_rows))
    return (
        df.join(hot_keys_df, list(keys), "left")
        .withColumn("block", block)
        .drop("count")
    )


def _get_block_boundaries(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the boundary metadata needed to merge versions across a hot key's blocks.

    ``continued`` is 1 if the block's first run continues the previous block's last version,
    ``before`` counts the versions in earlier blocks, and ``next_version_at`` is the start time of
    the first new version in a later block.
    """
    blocks_df = (
        runs_df.filter(col("block").isNotNull())
        .groupBy(*keys, "block")
        .agg(
            count("*").alias("runs"),
            min_by(struct("figures", "received_at", "ends"), "seq").alias("first_run"),
            max_by("figures", "seq").alias("last_figures"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("block"))
    is_continuation = (
        lag("last_figures").over(key_window).eqNullSafe(col("first_run.figures"))
    )
    first_version_at = when(col("continued") == 1, col("first_run.ends")).otherwise(
        col("first_run.received_at")
    )
    return blocks_df.withColumn("continued", is_continuation.cast("int")).select(
        *keys,
        "block",
        "continued",
        F.sum(col("runs") - col("continued")).over(preceding_window).alias("before"),
        last(first_version_at, ignorenulls=True)
        .over(following_window)
        .alias("next_version_at"),
    )
