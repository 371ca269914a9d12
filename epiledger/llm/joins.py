"""Skew-resistant joins and group aggregations."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    pmod,
    sha2,
    size,
    substring,
    unhex,
)

BROADCAST_BYTES = 1 << 24
_ROW_BYTES = 64
_NUM_SALTS = 1024


def content_key(*columns: Column | str) -> Column:
    """Hash the columns to a 128-bit key so rows with null or duplicate ids can be joined."""
    values = [col(column) if isinstance(column, str) else column for column in columns]
    digests = [coalesce(sha2(value.cast("string"), 256), lit("")) for value in values]
    return unhex(substring(sha2(concat_ws(",", *digests), 256), 1, 32))


def row_key() -> Column:
    """Return a document's join key, derived from its id and text."""
    return content_key("doc_id", "text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialised table of keys, numbers and numeric arrays if it is small enough."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    row_bytes = sum((8 * size(name) for name in array_cols), lit(_ROW_BYTES))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def join_findings(
    rows: DataFrame, findings: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join a materialised findings table on ``row_key``, shuffling only if that table is large."""
    key_col = unique_column_name(rows, "row_key")
    right_df = broadcast_if_small(findings.withColumnRenamed("row_key", key_col))
    return rows.withColumn(key_col, key).join(right_df, key_col, how).drop(key_col)


def with_group_aggregates(
    rows: DataFrame,
    keys: list[str],
    salt_by: Column | str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to every row, like a window but without moving a group to one partition.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated only to salts it uses.
    Groups that fail ``having`` are dropped. Null is treated as a regular key value.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    groups_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    return _join_on_salts(salted_df, groups_df, keys, "inner")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    table_rows: int,
) -> DataFrame:
    """Left-join a lookup table with one row per key and at most ``table_rows`` rows.

    A small table is broadcast. For a large one the rows are salted by ``salt_by``.
    """
    if table_rows * _ROW_BYTES <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, "left")
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    matched_df = (
        salted_df.groupBy(key)
        .agg(collect_set("_salt").alias("_salts"))
        .join(lookup_df, key)
    )
    return _join_on_salts(salted_df, matched_df, [key], "left")


def _join_on_salts(
    salted_df: DataFrame, groups_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    aliases = {key: f"_group_{key}" for key in [*keys, "_salt"]}
    exploded_df = groups_df.withColumn("_salt", explode("_salts")).withColumnsRenamed(
        aliases
    )
    condition = reduce(
        and_, (col(left).eqNullSafe(col(right)) for left, right in aliases.items())
    )
    return salted_df.join(exploded_df.drop("_salts"), condition, how).drop(
        "_salt", *aliases.values()
    )
