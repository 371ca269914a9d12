"""Upserts and conflict resolution for batch rows and stored rows with the same key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# Takes one key's stored and arriving values, as structs, and returns the values to store.
# Must be idempotent for the same arriving row, so that a load can be rerun safely.
Resolver = Callable[[Column, Column], Column]


def batch_wins(stored: Column, arriving: Column) -> Column:
    """Replace the whole stored row, so that an arriving null overwrites a stored value."""
    return arriving


def stored_wins(stored: Column, arriving: Column) -> Column:
    """Keep the stored row, so that a batch only inserts new keys."""
    return stored


def higher_seq_wins(stored: Column, arriving: Column) -> Column:
    """Replace the whole stored row unless it has a higher ``seq``."""
    return when(stored["seq"] > arriving["seq"], stored).otherwise(arriving)


def batch_wins_on_record(stored: Column, arriving: Column) -> Column:
    """Replace the whole stored row and record the change type in its ``outcome`` column."""
    is_unchanged = stored.dropFields("outcome").eqNullSafe(
        arriving.dropFields("outcome")
    )
    new_outcome = (
        when(~is_unchanged, "changed")
        .when(stored["outcome"] == "kept", "unchanged")
        .otherwise(stored["outcome"])
    )
    return arriving.withField("outcome", new_outcome)


def outcome(stored: Column, merged: Column) -> Column:
    """Classify a batch key's merge result as 'inserted', 'changed' or 'unchanged'."""
    return (
        when(stored.isNull(), "inserted")
        .when(stored.eqNullSafe(merged), "unchanged")
        .otherwise("changed")
    )


def with_outcome(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``outcome`` each batch row would have if upserted, using a null-safe comparison."""
    values = struct(*(name for name in batch.columns if name not in keys))
    stored_values_df = stored.select(*keys, values.alias("stored"))
    return batch.join(stored_values_df, list(keys), "left").select(
        *batch.columns, outcome(col("stored"), values).alias("outcome")
    )


def row_hashes(df: DataFrame) -> list[Column]:
    """Return two differently seeded 64-bit hashes over all columns.

    Spark's hash skips nulls, so null positions are hashed too. Nested values are hashed as JSON.
    """
    values = [
        (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in df.schema
    ]
    null_positions = [when(value.isNull(), index) for index, value in enumerate(values)]
    return [xxhash64(lit(seed), *null_positions, lit(-1), *values) for seed in (1, 2)]


def merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    resolver: Resolver = batch_wins,
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert a batch into stored rows, both unique by key, and add each row's ``merge_outcome``.

    Stored rows with no match in the batch are 'kept'. The merge uses a union and one range
    shuffle instead of a join, which leaves the result clustered by key and ready to be written.
    Spark chooses the number of partitions unless ``num_partitions`` is given.
    """
    values = struct(*(name for name in stored.columns if name not in keys))
    combined_df = stored.select(
        *keys, values.alias("values"), lit(False).alias("is_arriving")
    ).union(batch.select(*keys, values, lit(True)))
    window = Window.partitionBy(*keys).orderBy("is_arriving")
    previous = col("stored")
    current = col("values")
    merge_outcome = when(
        col("is_arriving"), outcome(previous, col("merged"))
    ).otherwise("kept")
    repartition_args = [num_partitions, *keys] if num_partitions else keys
    return (
        combined_df.repartitionByRange(*repartition_args)
        .withColumns(
            {
                "stored": lag(current).over(window),
                "next": lead("is_arriving").over(window),
            }
        )
        .filter(isnull("next"))
        .withColumn(
            "merged",
            when(previous.isNull(), current).otherwise(resolver(previous, current)),
        )
        .select(*keys, "merged.*", merge_outcome.alias("merge_outcome"))
    )
