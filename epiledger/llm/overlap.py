"""Exact multiset overlap of word shingles, for groups of candidate texts of any size."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from epiledger.llm.arrays import list_array, sizes_to_offsets, row_sums, struct_array
from epiledger.llm.joins import with_group_aggregates
from epiledger.llm.words import Bags, iter_chunks, map_texts, hash_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum weighted Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def bags(self, texts: pa.Array) -> Bags:
        """Count each text's shingles. Texts below the shingle size are padded to one shingle."""
        return (
            hash_words(texts)
            .padded(self.shingle_words)
            .ngrams(self.shingle_words)
            .bags()
        )


def verified_links(
    groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    block_bytes: int,
    block_rows: int,
) -> DataFrame:
    """Compare each group's probes with all its members, and link the clusters of similar texts.

    ``groups`` has ``group``, ``node``, ``root`` (the node's cluster) and ``is_probe``; ``texts``
    has ``node``, ``n_bytes`` and ``text``. Each group is hash-partitioned into blocks of up to
    ``block_bytes`` and, except in very large groups, about ``block_rows`` rows. A task holds one
    tile (a pair of blocks) at a time, and returns the edges ``(a, b)`` of a spanning forest
    rather than every matching pair.
    """

    def count_blocks(condition: Column) -> Column:
        n_rows = count_if(condition)
        n_bytes = F.sum(when(condition, col("n_bytes")))
        # Probes are replicated to every block, so cap the row-based block count at sqrt(n_rows).
        blocks_by_rows = least(n_rows / block_rows, sqrt(n_rows))
        return least(n_rows, ceil(greatest(n_bytes / block_bytes, blocks_by_rows)))

    with_block_counts = with_group_aggregates(
        groups.join(texts.select("node", "n_bytes"), "node"),
        ["group"],
        "node",
        probe_blocks=count_blocks(col("is_probe")),
        other_blocks=count_blocks(~col("is_probe")),
    )
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(col("is_probe"), pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(node_hash, other_blocks)
    )
    partner_blocks = when(col("is_probe"), probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    tile_members = with_block_counts.withColumns(
        {"block": block, "partner": explode(sequence(lit(0), partner_blocks - 1))}
    ).select(
        "node",
        "root",
        "group",
        (greatest("block", "partner") * probe_blocks + least("block", "partner")).alias(
            "tile"
        ),
        (col("block") <= col("partner")).alias("asks"),
        (col("block") >= col("partner")).alias("answers"),
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            _iter_tile_members(batches, config), key=lambda member: member.tile
        ):
            roots, merged_roots = _merge_clusters(list(tile), config.threshold)
            if (changed := roots != merged_roots).any():
                yield pa.record_batch({"a": roots[changed], "b": merged_roots[changed]})

    return (
        tile_members.join(texts.select("node", "text"), "node")
        .drop("node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(find_tile_edges, "a long, b long")
    )


def count_shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each node's shingles that are ``shared`` with another cluster, and the rest as ``own``.

    Nodes with no shared shingles are omitted.
    """

    def extract_shingles(chunk: pa.Array) -> pa.Array:
        bags = config.bags(chunk)
        sizes = np.repeat(row_sums(bags.counts, bags.offsets), np.diff(bags.offsets))
        entries = struct_array(
            shingle=bags.hashes.view(np.int64), times=bags.counts, size=sizes
        )
        return list_array(bags.offsets, entries)

    bag = map_texts(
        extract_shingles,
        "text",
        "array<struct<shingle: long, times: long, size: long>>",
    )
    shingles = texts.select("node", "root", inline_outer(bag))
    shared = with_group_aggregates(
        shingles,
        ["shingle"],
        "node",
        col("is_mixed"),
        is_mixed=F.min("root") != F.max("root"),
    )
    n_shared = F.sum("times")
    return shared.groupBy("node").agg(
        n_shared.alias("shared"), (F.max("size") - n_shared).alias("own")
    )


class _TileMember(NamedTuple):
    tile: tuple[int, int]
    root: int
    asks: bool
    answers: bool
    shingles: np.ndarray
    counts: np.ndarray


def _iter_tile_members(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[_TileMember]:
    for batch in batches:
        rows = iter(batch.drop_columns(["text"]).to_pylist())
        for bags in map(config.bags, iter_chunks(batch["text"], 1 << 18)):
            for start, end, row in zip(bags.offsets, bags.offsets[1:], rows):
                tile_key = row.pop("group"), row.pop("tile")
                span = slice(start, end)
                yield _TileMember(
                    tile_key,
                    **row,
                    shingles=bags.hashes[span],
                    counts=bags.counts[span],
                )


def _merge_clusters(
    tile: list[_TileMember], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's cluster roots and the smallest root that each is connected to."""
    queries = [member for member in tile if member.asks]
    candidates = [member for member in tile if member.answers]
    roots = np.unique([member.root for member in tile])
    merged_roots = roots.copy()
    if not queries or not candidates:
        return roots, merged_roots

    vocabulary = np.sort(np.concatenate([member.shingles for member in queries]))
    shingles = np.concatenate([member.shingles for member in candidates])
    counts = np.concatenate([member.counts for member in candidates], dtype=np.int32)
    offsets = sizes_to_offsets([len(member.counts) for member in candidates])
    sizes = row_sums(counts, offsets)
    vocab_indices = np.searchsorted(vocabulary[:-1], shingles)
    in_vocab = np.flatnonzero(vocabulary[vocab_indices] == shingles)
    vocab_indices = vocab_indices[in_vocab]
    counts = counts[in_vocab]
    offsets = np.searchsorted(in_vocab, offsets)
    root_indices = np.searchsorted(roots, [member.root for member in candidates])

    weights = np.zeros(len(vocabulary), np.int32)
    for member in queries:
        query_indices = np.searchsorted(vocabulary, member.shingles)
        weights[query_indices] = member.counts
        intersection = row_sums(
            np.minimum(weights[vocab_indices], counts), offsets, np.int32
        )
        weights[query_indices] = 0
        is_similar = (
            intersection / (sizes + member.counts.sum() - intersection) >= threshold
        )
        linked_roots = merged_roots[
            np.append(root_indices[is_similar], np.searchsorted(roots, member.root))
        ]
        if linked_roots.min() < linked_roots.max():
            merged_roots[np.isin(merged_roots, linked_roots)] = linked_roots.min()
    return roots, merged_roots
