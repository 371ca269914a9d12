"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from epiledger.llm.arrays import offsets_to_row_indices
from epiledger.llm.training import (
    TrainingSample,
    score_report,
    sigmoid,
    training_labels,
)
from epiledger.llm.words import (
    SPLIT_PUNCTUATION_CLASSES,
    iter_chunks,
    map_texts,
    hash_words,
)

_SLOT_BITS = 20
_NGRAM_ORDERS = (1, 2)
_REPEAT_ORDER = 3
_BIAS_SLOT = 1 << _SLOT_BITS
_REPEAT_SLOT = _BIAS_SLOT + 1
_NUM_SLOTS = _REPEAT_SLOT + 1

SparseVector = tuple[np.ndarray, np.ndarray]


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in COO format: row indices, feature slots and values.

    Runs of punctuation count as words. Each value is the square root of the n-gram's relative
    frequency, which normalises for text length. Repetition is independent of vocabulary, so a
    single slot holds the fraction of repeated trigrams.
    """
    tokens = hash_words(texts, SPLIT_PUNCTUATION_CLASSES)
    all_rows = np.arange(len(texts))
    trigrams = tokens.ngrams(_REPEAT_ORDER)
    repeat_ratio = (trigrams.sizes - np.diff(trigrams.bags().offsets)) / np.maximum(
        trigrams.sizes, 1
    )
    features = [
        (all_rows, np.full(len(texts), _BIAS_SLOT), np.ones(len(texts))),
        (all_rows, np.full(len(texts), _REPEAT_SLOT), repeat_ratio),
    ]
    for order in _NGRAM_ORDERS:
        ngrams = tokens.ngrams(order)
        bags = ngrams.bags()
        row_indices = offsets_to_row_indices(bags.offsets)
        slots = (bags.hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        features.append(
            (row_indices, slots, np.sqrt(bags.counts / ngrams.sizes[row_indices]))
        )
    return tuple(map(np.concatenate, zip(*features)))


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal with per-coordinate learning rates ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[SparseVector], labels: np.ndarray, num_slots: int
    ) -> np.ndarray:
        """Run online FTRL updates over the examples and return the final weights."""
        z = np.zeros(num_slots)
        grad_sq_sums = np.zeros(num_slots)
        for _ in range(self.epochs):
            for (slots, values), label in zip(examples, labels):
                old_sums = grad_sq_sums[slots]
                weights = self._weights(z[slots], old_sums)
                gradient = (sigmoid(weights @ values) - label) * values
                new_sums = old_sums + gradient**2
                z[slots] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
                grad_sq_sums[slots] = new_sums
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each row's ``text`` from 0 to 1; rows below ``threshold`` are rejected.

    Null and empty texts are scored on the bias term only. With no labels, all texts score 0.5.
    Rows are scored independently, so null or duplicate IDs and duplicate rows have no effect.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """

    weights: np.ndarray
    threshold: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
        optimiser: FtrlOptimiser = FtrlOptimiser(),
        shard_rows: int = 2500,
    ) -> "QualityClassifier":
        """Train on ``labels.quality`` using a bounded sample that excludes held-out documents.

        Each task trains on a random shard of about ``shard_rows`` rows; the weights are averaged.
        """
        train_df = sample.draw(docs, training_labels(labels, "quality"))
        num_shards = max(math.ceil(train_df.count() / shard_rows), 1)
        avg_weights = (
            train_df.groupBy(pmod("rank", lit(num_shards)))
            .applyInArrow(
                lambda shard: _train_shard(optimiser, shard), "slot long, weight double"
            )
            .groupBy("slot")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(_NUM_SLOTS, np.float32)
        weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()
        return cls(weights)

    def score(self, text: Column | str) -> Column:
        return map_texts(partial(_scores, self.weights), text, "double")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row."""
        return score_report(docs, self.score("text"), self.threshold)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Filter out rows scoring below ``threshold``, preserving all columns."""
        return docs.filter(self.score("text") >= self.threshold)


def _scores(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    row_indices, slots, values = ngram_features(texts)
    return pa.array(sigmoid(np.bincount(row_indices, weights[slots] * values)))


def _train_shard(optimiser: FtrlOptimiser, shard: pa.Table) -> pa.Table:
    shuffled = shard.sort_by("rank")
    examples = _sparse_vectors(shuffled["text"].combine_chunks())
    weights = optimiser.fit(examples, shuffled["label"].to_numpy(), _NUM_SLOTS)
    return pa.table({"slot": np.flatnonzero(weights), "weight": weights[weights != 0]})


def _sparse_vectors(texts: pa.Array) -> list[SparseVector]:
    """Return a sparse feature vector per text, summing values on hash collisions."""
    vectors = []
    for chunk in iter_chunks(texts, 1 << 18):
        row_indices, slots, values = ngram_features(chunk)
        flat_indices, inverse = np.unique(
            row_indices * _NUM_SLOTS + slots, return_inverse=True
        )
        row_splits = np.searchsorted(
            flat_indices, np.arange(1, len(chunk)) * _NUM_SLOTS
        )
        vectors += zip(
            np.split((flat_indices % _NUM_SLOTS).astype(np.int32), row_splits),
            np.split(np.bincount(inverse, values).astype(np.float32), row_splits),
        )
    return vectors
