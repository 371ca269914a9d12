"""Toxicity classification with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of toxic and clean text, with the toxic fraction given by the class
prior. The negative-class risk is therefore the risk on unlabelled text minus the prior times the
risk on toxic text. The non-negative estimator (Kiryo et al., 2017) keeps this difference from going
below zero, which would otherwise let a flexible model overfit its positive examples.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from epiledger.llm.arrays import list_array, sizes_to_offsets, offsets_to_row_indices
from epiledger.llm.training import (
    TrainingSample,
    is_held_out,
    score_report,
    sigmoid,
    training_labels,
)
from epiledger.llm.words import map_texts, hash_words_and_stems
from epiledger.storage import write_table

# Added to each probability to bound the logistic loss. With an unbounded loss, a word that is
# overrepresented in the positive examples by chance would lower the estimated risk indefinitely.
LOSS_FLOOR = 5e-4

_PREFILTER_BITS = 20


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each logit.

    If the estimated negative-class risk is below zero, return only that term's negated gradient,
    so that gradient descent increases it.
    """
    weights = np.where(is_positive, prior / is_positive.sum(), 1 / (~is_positive).sum())
    signed_weights = np.where(is_positive, -weights, weights)
    p_toxic = sigmoid(logits)
    p_clean = sigmoid(-logits)
    clean_gradient = signed_weights * p_toxic * p_clean / (p_clean + LOSS_FLOOR)
    if signed_weights @ np.log((1 + LOSS_FLOOR) / (p_clean + LOSS_FLOOR)) < 0:
        return -clean_gradient
    return clean_gradient - is_positive * weights * p_toxic * p_clean / (
        p_toxic + LOSS_FLOOR
    )


class Vocabulary:
    """Word and stem features, indexed in ascending hash order."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self._hashes = np.sort(hashes)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_top_bits(hashes)] = True

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row and feature indices for the distinct vocabulary features in each text."""
        features = hash_words_and_stems(texts)
        candidates = np.flatnonzero(self._sieve[_top_bits(features.hashes)])
        feature_indices = np.searchsorted(
            self._hashes[:-1], features.hashes[candidates]
        )
        row_indices = np.searchsorted(features.offsets, candidates, "right") - 1
        is_known = self._hashes[feature_indices] == features.hashes[candidates]
        return np.divmod(
            np.unique((row_indices * self.size + feature_indices)[is_known]), self.size
        )

    def listed(self, texts: pa.Array) -> pa.Array:
        row_indices, feature_indices = self.occurrences(texts)
        return list_array(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)), feature_indices
        )


@dataclass(frozen=True)
class PuLearner:
    """Fits non-negative weights to binary word and stem features using Adam.

    Non-negative weights prevent benign text from offsetting toxic content. A feature is used only
    if it is more frequent in toxic than in unlabelled texts, with a log-likelihood ratio of at
    least ``min_evidence``. The L1 and L2 penalties are weighted like the loss on one toxic text.
    """

    min_evidence: float = 5.0
    l1: float = 0.1
    l2: float = 0.05
    learning_rate: float = 0.1
    steps: int = 400

    def fit(
        self,
        row_indices: np.ndarray,
        feature_indices: np.ndarray,
        n_features: int,
        is_positive: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Fit on a sparse binary matrix and return ``n_features`` weights followed by the bias."""
        if is_positive.all() or not is_positive.any():
            return np.append(np.zeros(n_features), -np.inf)
        weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
        first_moment = np.zeros(n_features + 1)
        second_moment = np.zeros(n_features + 1)
        for step in range(1, self.steps + 1):
            logits = (
                np.bincount(row_indices, weights[feature_indices], len(is_positive))
                + weights[-1]
            )
            logit_grad = risk_gradient(logits, is_positive, prior)
            penalty = (self.l1 + self.l2 * weights[:-1]) * prior / is_positive.sum()
            gradient = np.append(
                np.bincount(feature_indices, logit_grad[row_indices], n_features)
                + penalty,
                logit_grad.sum(),
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
            weights -= self.learning_rate * first_moment / (1 - 0.9**step) / scale
            np.maximum(weights[:-1], 0, out=weights[:-1])
        return weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores each row's ``text`` for toxicity from 0 to 1 using word and stem features.

    Null and empty texts get the lowest score. If trained without positive examples, all scores are
    0. Rows are scored independently, so null ids, duplicate ids and duplicate rows have no effect.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior: float | None = None,
        sampler: TrainingSample = TrainingSample(),
        learner: PuLearner = PuLearner(),
    ) -> "ToxicityClassifier":
        """Fit on the training split, with ``labels.toxic`` 1 as positive and all rows as unlabelled.

        Weights are fitted on a bounded sample, with half the row limit allotted to each group.
        Feature selection uses word frequencies from the entire training split. Labels of 0 are
        only used to estimate ``prior``, the toxic fraction of the corpus, when it is not given.
        """
        train_labels = training_labels(labels, "toxic")
        if prior is None:
            n_toxic, n_total = train_labels.agg(
                count_if(col("label") == 1), count("*")
            ).first()
            prior = (n_toxic + 0.5) / (n_total + 1)
        unlabelled = docs.select("doc_id", "text", lit(0).alias("label")).filter(
            ~is_held_out()
        )
        sample = sampler.draw(
            docs, train_labels.filter("label = 1"), unlabelled.drop("text").distinct()
        )
        vocabulary_docs = (
            sample.filter("label = 1")
            .drop("rank")
            .unionByName(unlabelled.drop("doc_id"))
        )
        vocabulary = Vocabulary(_select_features(vocabulary_docs, learner.min_evidence))
        features_col = map_texts(vocabulary.listed, "text", "array<long>").alias(
            "slots"
        )
        examples = (
            sample.select("rank", "label", features_col).toArrow().sort_by("rank")
        )
        features = examples["slots"].combine_chunks()
        row_indices = offsets_to_row_indices(sizes_to_offsets(features.value_lengths()))
        feature_indices = features.flatten().to_numpy()
        is_positive = examples["label"].to_numpy() == 1
        weights = learner.fit(
            row_indices, feature_indices, vocabulary.size, is_positive, prior
        )
        return cls(vocabulary, weights[:-1], weights[-1])

    def score(self, text: Column | str) -> Column:
        return map_texts(
            partial(_scores, self.vocabulary, self.weights, self.bias), text, "double"
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row."""
        return score_report(docs, self.score("text"), self.threshold)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return docs.filter(self.score("text") < self.threshold)


def _scores(
    vocabulary: Vocabulary, weights: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    row_indices, feature_indices = vocabulary.occurrences(texts)
    return pa.array(
        sigmoid(np.bincount(row_indices, weights[feature_indices], len(texts)) + bias)
    )


def _select_features(examples: DataFrame, min_llr: float) -> np.ndarray:
    """Select features overrepresented in texts with ``label`` 1, by log-likelihood ratio (LLR)."""
    features = explode_outer(map_texts(_distinct_features, "text", "array<long>"))
    counts = (
        examples.select("label", features.alias("feature"))
        .dropna()
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
    )
    counts = write_table(counts, "feature_counts")
    base_rate = lit(counts.agg(F.sum("toxic") / F.sum("texts")).first()[0] or 0.0)
    n_toxic, n_texts = col("toxic"), col("texts")
    llr = _log_likelihood_term(n_toxic, n_texts * base_rate) + _log_likelihood_term(
        n_texts - n_toxic, n_texts * (1 - base_rate)
    )
    selected = counts.filter((n_toxic > n_texts * base_rate) & (llr >= min_llr))
    return selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)


def _distinct_features(texts: pa.Array) -> pa.Array:
    features = hash_words_and_stems(texts)
    rows = np.split(features.hashes.view(np.int64), features.offsets[1:-1])
    return pa.array(list(map(np.unique, rows)), pa.list_(pa.int64()))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return zeroifnull(observed * log(try_divide(observed, expected)))


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
