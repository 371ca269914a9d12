"""Test salted joins and connected components."""

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from epiledger.llm.components import connected_components
from epiledger.llm.joins import content_key, join_lookup, with_group_aggregates
from tests.comparing import collect_column, collect_sorted
from tests.tables import make_df


def test_null_and_empty_values_have_different_keys(spark):
    df = make_df(
        spark, "a string, b string", [(None, ""), ("", None), ("", ""), (None, None)]
    )
    assert df.select(content_key("a", "b")).distinct().count() == 4


def test_adds_group_aggregates_to_rows_including_null_keys(spark):
    df = make_df(
        spark,
        "key string, id int",
        [("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)],
    )
    result_df = with_group_aggregates(
        df, ["key"], "id", col("n") > 1, n=count("*"), low=F.min("id")
    )
    assert collect_sorted(result_df) == [
        (None, 3, 2, 3),
        (None, 4, 2, 3),
        ("a", 1, 2, 1),
        ("a", 2, 2, 1),
    ]


def test_skewed_key_is_distributed_across_partitions(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).withColumn("key", least("id", lit(1)))
    lookup_df = spark.range(1, 2).selectExpr("id AS key", "7 AS value")
    enriched_df = join_lookup(skewed_df, lookup_df, "key", "id", table_rows=1)
    assert collect_sorted(enriched_df.groupBy("value").count()) == [
        (None, 1),
        (7, 2999),
    ]
    for joined_df in (
        enriched_df,
        with_group_aggregates(skewed_df, ["key"], "id", value=count("*")),
    ):
        partition_sizes = joined_df.groupBy(spark_partition_id()).agg(
            count("value").alias("rows")
        )
        assert max(collect_column(partition_sizes, "rows")) < 1200


def test_component_root_is_smallest_node_for_chains_stars_and_cycles(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99))]
    edges += [(101, 102), (102, 103), (103, 101), (102, 101), (200, 200)]
    roots = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(51, 100), 50)
    assert roots == expected | {102: 101, 103: 101}
