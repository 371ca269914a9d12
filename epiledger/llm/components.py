"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from epiledger.llm.joins import join_lookup
from epiledger.storage import write_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for edges ``(a, b)``.

    Root nodes have no output row. Every edge points to a smaller node. Each iteration redirects
    the edge to a node's smallest parent to its grandparent (pointer jumping) and moves its other
    edges up to the parents, so path lengths halve and the edge count never grows. Each iteration
    is materialised to shared storage.
    """
    edges = write_table(_normalize_edges(pairs.withColumn("moved", lit(True))), "edges")
    while True:
        num_edges, changed = edges.agg(count("*"), bool_or("moved")).first()
        if not changed:
            return edges.select("node", col("parent").alias("root"))
        edges = write_table(
            _normalize_edges(_shortcut_edges(edges.drop("moved"), num_edges)), "edges"
        )


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(col("a") != col("b"))
        .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .agg(bool_or("moved").alias("moved"))
    )


def _shortcut_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    edges = join_lookup(edges, min_parents, "node", "parent", num_edges)
    edges = join_lookup(
        edges, min_parents.toDF("parent", "grandparent"), "parent", "node", num_edges
    )
    is_min_parent = col("parent") == col("lowest")
    return edges.select(
        when(is_min_parent, col("node")).otherwise(col("lowest")).alias("a"),
        coalesce("grandparent", "parent").alias("b"),
        (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
    )
