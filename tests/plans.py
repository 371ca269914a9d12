"""Helpers for inspecting Spark query plans and execution metrics."""

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_count(df: DataFrame) -> int:
    return physical_plan(df).count("Exchange hashpartitioning")


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows scanned. The query must not contain a shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
