"""Union, align and reshape DataFrames with differing schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit, struct


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_labelled(label_col: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union named batches by column name, adding the batch name as the first column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in batches.items()
    )


def align_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast to the given schema, dropping extra columns and filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def structs_to_rows(
    df: DataFrame, keys: Sequence[str], label_col: str, structs: Mapping[object, Column]
) -> DataFrame:
    """Aggregate once, then explode each labelled struct of aggregates into its own row.

    Equivalent to unpivoting and then grouping, but without multiplying the input rows.
    """
    labelled_structs = [
        struct(lit(name).alias(label_col), aggregates.alias("figures"))
        for name, aggregates in structs.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*labelled_structs).alias("labelled"))
        .select(*keys, inline_outer("labelled"))
        .select(*keys, label_col, "figures.*")
    )
