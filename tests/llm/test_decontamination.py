"""Test SimHash windows and Hamming search against brute force, and benchmark leak detection."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epiledger.llm.decontamination import Decontaminator, ItemIndex
from epiledger.llm.overlap import SimilarityConfig
from epiledger.llm.simhash import HammingIndex, window_fingerprints
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df


def best_similarity(text: str, item: str) -> float:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(zip(*(words[i:] for i in range(5))))

    words = re.findall(r"\w+", text.lower())
    item_words = item.split()
    starts = range(max(len(words) - len(item_words), 0) + 1)
    item_shingles = count_shingles(item_words)
    windows = (count_shingles(words[i : i + len(item_words)]) for i in starts)
    return max(
        (item_shingles & window).total() / (item_shingles | window).total()
        for window in windows
    )


@pytest.mark.parametrize("size", [1, 7, 255, 301])
def test_fingerprint_is_bitwise_majority_of_window(size):
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    hashes[300:700] = 2**64 - 1
    bit_positions = np.arange(64, dtype=np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes[:, None] >> bit_positions & 1, size, axis=0
    )
    expected = (
        (2 * windows.sum(axis=2) > size).astype(np.uint64) << bit_positions
    ).sum(axis=1)
    assert np.array_equal(dict(window_fingerprints(hashes, [size]))[size], expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def test_index_matches_brute_force_for_full_truncated_and_edited_items():
    rng = Random(0)
    items = [generate_text(1000 + size, size) for size in [*range(5, 100, 2), 400]]
    index = ItemIndex(list(enumerate(items)), SimilarityConfig(), radius=7)
    for item_id, item in enumerate(items):
        words = item.split()
        variants = [
            item.upper().replace(" ", ",\n"),
            replace_words(item, rng.randrange(len(words))),
        ]
        variants += [" ".join(words[len(words) // divisor :]) for divisor in (12, 7, 3)]
        texts = [
            *variants,
            *(
                f"{generate_text(1, 30)} {variant} {generate_text(2, 30)}"
                for variant in variants
            ),
        ]
        for text, matches in zip(texts, index.passages(pa.array(texts)).to_pylist()):
            max_similarity = best_similarity(text, item)
            expected = [(item_id, max_similarity)] if max_similarity >= 0.8 else []
            assert [
                (match["item_id"], match["similarity"]) for match in matches
            ] == expected


@pytest.mark.parametrize("size", [100, 150, 200, 400])
def test_detects_long_items_edited_up_to_similarity_threshold(size):
    edit_budget = (size - 4) // 9
    for seed in range(40):
        item = generate_text(seed, size)
        words, middle = item.split(), size // 2
        rewritten = replace_words(item, *range(middle, middle + edit_budget - 4))
        scattered = replace_words(
            item, *np.linspace(0, size, edit_budget // 5 + 2, dtype=int)[1:-1]
        )
        swapped = " ".join(words[middle:] + words[:middle])
        rotated = " ".join(words[edit_budget:] + words[:edit_budget])
        variants = [rewritten, scattered, swapped, rotated]
        texts = [
            f"{generate_text(98, 9)} {variant} {generate_text(99, 9)}"
            for variant in variants
        ]
        index = ItemIndex([(0, item)], SimilarityConfig(), radius=7)
        for text, matches in zip(texts, index.passages(pa.array(texts)).to_pylist()):
            assert [match["similarity"] for match in matches] == [
                best_similarity(text, item)
            ]


def test_matches_do_not_span_document_boundaries():
    words = generate_text(1, 40).split()
    index = ItemIndex([(0, generate_text(1, 40))], SimilarityConfig(), radius=7)
    halves = pa.array([" ".join(words[:20]), "", " ".join(words[20:])])
    assert index.passages(halves).to_pylist() == [[], [], []]


@pytest.fixture
def benchmark(spark):
    items = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (None, generate_text(3, 20)),
    ]
    return make_df(spark, BENCHMARK_SCHEMA, [*items, (4, None), (5, ""), (6, "one")])


def test_locates_passages_in_long_texts_with_sharded_benchmark(spark, benchmark):
    docs = documents(
        spark,
        [
            f"{generate_text(9, 8180)} {generate_text(1, 30)} {generate_text(8, 9000)} {generate_text(1, 30)}"
        ],
    )
    passages_df = Decontaminator(shard_bytes=300).passages(docs, benchmark)
    assert collect_sorted(passages_df) == [(0, 1, 1, 8180, 8210), (0, 2, 1, 8180, 8210)]


def test_reports_edge_cases_and_drops_only_contaminated_rows(
    spark, benchmark, without_broadcasts
):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(3, 20),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, 0, *[1] * len(EDGE_CASE_TEXTS)])
    )
    assert collect_sorted(
        Decontaminator().report(docs, with_conflicting_columns(benchmark))
    ) == [
        *[(None, True, [1, 2], 1)] * 2,
        (0, True, [], 1),
        *[(1, False, [], None)] * len(EDGE_CASE_TEXTS),
    ]
    assert Counter(Decontaminator().drop(docs, benchmark).collect()) == Counter(
        docs.collect()[3:]
    )
    assert Decontaminator(shard_bytes=200).drop(docs, benchmark).count() == len(
        EDGE_CASE_TEXTS
    )
    assert Decontaminator().drop(docs, benchmark.limit(0)).count() == len(texts)
    assert Decontaminator().report(docs.limit(0), benchmark).isEmpty()
