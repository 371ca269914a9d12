"""Test BagMinHash against exact similarity and duplicate clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from epiledger.llm import near_duplicates
from epiledger.llm.arrays import mix64, sizes_to_offsets
from epiledger.llm.bag_minhash import compute_signatures
from epiledger.llm.near_duplicates import NearDuplicateDetector
from epiledger.llm.overlap import SimilarityConfig, count_shared_shingles
from epiledger.llm.words import Bags
from tests.comparing import collect_column, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def as_bags(*counters: Counter) -> Bags:
    elements = np.array([element for bag in counters for element in bag], np.uint64)
    counts = np.array([count for bag in counters for count in bag.values()])
    return Bags(
        mix64(elements + 1), counts, sizes_to_offsets([len(bag) for bag in counters])
    )


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags = [
        Counter(zip(*(text.lower().split()[i:] for i in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 10}),
        ({1: 5, 2: 3}, {1: 7, 2: 3}),
        ({1: 1_000_000, 2: 3}, {1: 600_001, 3: 200_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    signatures = compute_signatures(as_bags(one, other), slots=20_000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity(one, other), abs=0.012
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = Counter({1: 3, 2: 1})
    large_bag = Counter(range(5000))
    assert np.array_equal(
        compute_signatures(as_bags(bag), 64)[0],
        compute_signatures(as_bags(large_bag, bag), 64)[1],
    )


def test_clusters_match_brute_force_with_small_blocks(spark, without_broadcasts):
    rng = Random(0)
    variants = [
        replace_words(generate_text(1, 150), *rng.sample(range(150), n % 4 + 1))
        for n in range(90)
    ]
    chain = [
        replace_words(generate_text(2, 200), *range(10, 30 * step, 10))
        for step in range(7)
    ]
    shared_prefix = [
        f"{generate_text(3, 100)} {generate_text(100 + n, 16 + n)}" for n in range(40)
    ]
    at_threshold = [
        generate_text(4, 44),
        generate_text(4, 54),
        generate_text(5, 43),
        generate_text(5, 54),
    ]
    repetitive = ["ho " * 104, "ho " * 84, "ho " * 30]
    texts = [
        *variants,
        *chain,
        *shared_prefix,
        *at_threshold,
        *repetitive,
        *[generate_text(6).upper()] * 70,
    ]
    texts += [generate_text(6), generate_text(7)]
    rng.shuffle(texts)

    actual = collect_sorted(
        NearDuplicateDetector(block_bytes=9000).classes(documents(spark, texts))
    )
    expected = brute_force_clusters(texts)
    assert actual == [
        (n, cluster_id, expected.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(expected)
    ]


def test_shingles_count_as_shared_only_across_clusters(spark):
    texts = [
        f"{generate_text(3, 100)} {generate_text(seed, suffix_length)}"
        for seed, suffix_length in [(4, 5), (5, 24), (5, 60)]
    ]
    nodes = documents(spark, [*texts, generate_text(6)])
    nodes = nodes.withColumns({"node": col("doc_id"), "root": col("doc_id") > 0})
    assert collect_sorted(count_shared_shingles(nodes, SimilarityConfig())) == [
        (0, 96, 5),
        (1, 96, 24),
        (2, 96, 60),
    ]


@pytest.mark.parametrize("fewest_own", [1, 13])
def test_clusters_templated_texts_without_pairwise_comparison(
    spark, monkeypatch, fewest_own
):
    monkeypatch.delattr(near_duplicates, "_around_largest_classes")
    sizes = Random(0).choices(range(fewest_own, 28), k=150)
    suffixes = (
        " ".join(f"w{n}x{i}" for i in range(size)) for n, size in enumerate(sizes)
    )
    texts = [f"{generate_text(3, 100)} {suffix}" for suffix in suffixes]
    clusters_df = (
        NearDuplicateDetector().classes(documents(spark, texts)).orderBy("doc_id")
    )
    assert collect_column(clusters_df, "class_id") == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    long_near_duplicate = replace_words(EDGE_CASE_TEXTS[-1], 29_999)
    texts = [
        *EDGE_CASE_TEXTS,
        long_near_duplicate,
        "ONE",
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(2),
        generate_text(3),
        "two",
    ]
    ids = [*range(10), 20, 20, None, 21, None, 21]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = NearDuplicateDetector().drop(docs)
    rows = docs.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        rows[i] for i in (0, 4, 5, 6, 7, 10, 13, 14, 15)
    )
