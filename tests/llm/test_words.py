"""Tests for word and n-gram hashing, using Python tokenization as the reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, lit

from epiledger.llm.words import (
    hash_alphanumeric_words,
    iter_chunks,
    map_texts,
    hash_words,
)
from tests.comparing import collect_column

TEXTS = st.lists(st.text("abé🙂\x00 \n", max_size=40), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall("[^ \n]+", text) for text in texts]
    actual = hash_words(pa.array(["skipped", *texts])[1:])
    all_words = [word for words in expected for word in words]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_bags_count_ngrams_per_text(texts):
    bags = hash_words(pa.array(texts, pa.string())).ngrams(2).bags()
    for text, counts in zip(texts, np.split(bags.counts, bags.offsets[1:])):
        words = re.findall("[^ \n]+", text)
        assert sorted(counts) == sorted(Counter(zip(words, words[1:])).values())


def test_alphanumeric_word_hashes_ignore_case_and_punctuation():
    hashes = hash_alphanumeric_words(
        pa.array(["“L’été, c’est—BEAU!”", "l été c est beau"])
    ).hashes
    assert hashes[:5].tolist() == hashes[5:].tolist()


def test_chunking_keeps_texts_intact_and_isolates_oversized_text():
    chunks = iter_chunks(pa.array(["aa", "bb", "c" * 9, "", "d"]), max_bytes=4)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "d"],
    ]


def test_map_texts_handles_null_and_invalid_utf8(spark):
    texts = array(lit(None), lit(b"a \xff b").cast("string"))
    counts = map_texts(lambda chunk: pa.array(hash_words(chunk).sizes), "col", "long")
    assert collect_column(
        spark.range(1).select(explode(texts)).select(counts.alias("n")), "n"
    ) == [0, 3]
