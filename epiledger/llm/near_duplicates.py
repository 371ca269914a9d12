"""Cluster near-duplicates using BagMinHash LSH and exact multiset overlap.

1. Exact duplicates collapse into one node, regardless of the number of copies.
2. Nodes whose signatures match on a band share a bucket.
3. Every member of a bucket is verified against one pivot, which resolves most buckets.
4. In buckets that still span several clusters, members with too many unshared shingles to reach
   the threshold are pruned, and the rest are verified against the member with the fewest. This
   resolves texts generated from one template in linear time, except those at the threshold.
5. Remaining members outside a bucket's largest cluster are verified against all other members.

Bucket sizes are not capped, so two similar texts that share a band always end up in one cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from epiledger.llm.arrays import list_array
from epiledger.llm.bag_minhash import band_keys, compute_signatures
from epiledger.llm.components import connected_components
from epiledger.llm.joins import (
    content_key,
    join_findings,
    row_key,
    with_group_aggregates,
)
from epiledger.llm.overlap import (
    SimilarityConfig,
    count_shared_shingles,
    verified_links,
)
from epiledger.llm.words import map_texts, sanitize_utf8
from epiledger.storage import write_table

# Blocks compared only with a pivot can be small, since only the pivot is replicated to each.
_ROWS_PER_PIVOT = 64
_ROWS_PER_BLOCK = 512


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near-duplicate clusters in documents with ``doc_id`` and ``text`` columns.

    Text is lowercased and split on whitespace. Null and blank texts form one cluster, and a text
    of fewer than five words only matches the same word sequence. With the default bands, LSH
    misses 1 in 20,000 pairs at the threshold, and almost none at a similarity of 0.9.
    ``block_bytes`` sets the size of the text blocks a task compares and does not affect results.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """

    likeness: SimilarityConfig = SimilarityConfig()
    bands: int = 25
    band_rows: int = 5
    block_bytes: int = 1 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

        ``class_id`` is the smallest id in the cluster, with nulls ordered last. Exactly one row
        with that id is marked as kept, even if the row is duplicated.
        """
        return self._classified(docs).select("doc_id", "class_id", "class_size", "kept")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, preserving all columns."""
        duplicates = write_table(
            self._classified(docs)
            .filter("class_size > 1")
            .groupBy("row_key")
            .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
            .filter("NOT all_stay"),
            "surplus",
        )
        deduplicated = join_findings(
            docs, duplicates.select("row_key"), row_key(), "left_anti"
        )
        repeated_keys = duplicates.filter("one_stays").select("row_key")
        if repeated_keys.isEmpty():
            return deduplicated
        exact_duplicates = join_findings(docs, repeated_keys, row_key(), "left_semi")
        return deduplicated.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))

    def _classified(self, docs: DataFrame) -> DataFrame:
        sketches = write_table(
            docs.select(
                "doc_id",
                row_key().alias("row_key"),
                content_key(sanitize_utf8("text")).alias("text_key"),
                _lsh_buckets(self.likeness, self.bands, self.band_rows).alias(
                    "buckets"
                ),
            ).withColumn("row", monotonically_increasing_id()),
            "sketches",
        )
        rows = sketches.drop("buckets")
        rows = with_group_aggregates(rows, ["text_key"], "row", node=F.min("row")).drop(
            "text_key"
        )
        rows = write_table(rows, "rows")
        nodes = rows.filter("row = node")
        buckets = sketches.join(nodes, "row").select(
            "node", explode("buckets").alias("bucket")
        )
        members = write_table(_shared_buckets(buckets), "members")
        texts = write_table(_candidate_texts(docs, nodes, members), "candidates")

        representative = F.min(
            struct(col("doc_id").isNull(), "doc_id", "row_key", "row")
        )
        rows = _with_root(rows, self._roots(members, texts))
        rows = with_group_aggregates(
            rows, ["root"], "row", first=representative, class_size=count("*")
        )
        return rows.withColumns(
            {"class_id": col("first.doc_id"), "kept": col("row") == col("first.row")}
        )

    def _roots(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        def find_edges(
            groups: DataFrame, block_rows: int = _ROWS_PER_PIVOT
        ) -> DataFrame:
            block_limits = self.block_bytes, block_rows
            return verified_links(
                groups.distinct(), texts, self.likeness, *block_limits
            )

        singletons = members.withColumn("root", col("node"))
        roots = connected_components(find_edges(_build_pivot_groups(singletons)))
        candidates = self._hopeful(_unresolved_members(members, roots), texts)
        if candidates.isEmpty():
            return roots
        roots = connected_components(
            find_edges(_build_pivot_groups(candidates)).union(roots)
        )
        unresolved = _unresolved_members(candidates, roots)
        if unresolved.isEmpty():
            return roots
        final_edges = find_edges(_around_largest_classes(unresolved), _ROWS_PER_BLOCK)
        return connected_components(final_edges.union(roots))

    def _hopeful(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter to members that could match another cluster, and assign a new ``pivot``.

        Uses an upper bound on similarity: the intersection of two texts from different clusters
        is at most the ``shared`` count, and their union also includes both ``own`` counts.
        """

        def can_reach_threshold(other_unshared: Column | int) -> Column:
            union_size = col("shared") + col("own") + other_unshared
            return col("shared") / union_size >= self.likeness.threshold

        unresolved_texts = texts.join(members.select("node", "root").distinct(), "node")
        counts = members.join(
            count_shared_shingles(unresolved_texts, self.likeness).filter(
                can_reach_threshold(0)
            ),
            "node",
        )
        min_unshared = F.min(struct("own", "node"))
        with_pivot = _filter_mixed_buckets(
            write_table(counts, "counted"),
            least_own=min_unshared["own"],
            pivot=min_unshared["node"],
        )
        is_candidate = can_reach_threshold(col("least_own")) | (
            col("node") == col("pivot")
        )
        return write_table(with_pivot.filter(is_candidate), "hopeful")


def _lsh_buckets(config: SimilarityConfig, bands: int, band_rows: int) -> Column:
    def compute_bucket_keys(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(config.bags(texts), bands * band_rows)
        return list_array(
            np.arange(len(texts) + 1) * bands, band_keys(signatures, bands).ravel()
        )

    return map_texts(compute_bucket_keys, "text", "array<long>")


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    return with_group_aggregates(
        buckets,
        ["bucket"],
        "node",
        col("size") > 1,
        pivot=F.min("node"),
        size=count("*"),
    ).drop("size")


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    candidate_keys = nodes.join(members, "node", "left_semi").select("row_key", "node")
    candidate_keys = write_table(candidate_keys, "wanted")
    candidate_docs = join_findings(
        docs.select("doc_id", "text"), candidate_keys, row_key(), "inner"
    )
    texts = candidate_docs.select(
        "node", sanitize_utf8("text").alias("text")
    ).dropDuplicates(["node"])
    return texts.withColumn("n_bytes", octet_length("text"))


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Drop the pivots, then drop buckets whose remaining members all belong to one cluster."""
    non_pivots = members.filter("node != pivot").select("bucket", "node")
    return write_table(
        _filter_mixed_buckets(_with_root(non_pivots, roots)), "unsettled"
    )


def _filter_mixed_buckets(members: DataFrame, **aggregates: Column) -> DataFrame:
    is_mixed = F.min("root") != F.max("root")
    return with_group_aggregates(
        members, ["bucket"], "node", col("is_mixed"), is_mixed=is_mixed, **aggregates
    ).drop("is_mixed")


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    is_probe = col("node") == col("pivot")
    return members.select(
        col("pivot").alias("group"), "node", "root", is_probe.alias("is_probe")
    )


def _around_largest_classes(members: DataFrame) -> DataFrame:
    """Group buckets by their largest cluster, skipping comparisons within that cluster."""
    weighted = with_group_aggregates(members, ["root"], "node", weight=count("*"))
    grouped = _filter_mixed_buckets(
        weighted, group=F.max(struct("weight", "root"))["root"]
    )
    is_probe = col("root") != col("group")
    return grouped.select("group", "node", "root", is_probe.alias("is_probe"))
