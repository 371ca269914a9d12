"""Shared classifier utilities: holdout split, bounded training sample and score report."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from epiledger.llm.words import sanitize_utf8
from epiledger.storage import write_table


def is_held_out() -> Column:
    """Flag 20% of ids as held out for evaluation. A null id is in neither split and gives null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label``, excluding held-out, null and conflicting labels."""
    return (
        labels.filter(~is_held_out() & col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .withColumn("label", col("label").cast("int"))
    )


@dataclass(frozen=True)
class TrainingSample:
    """A hash-based sample of up to ``max_rows`` untruncated texts totalling at most ``max_bytes``.

    Only this sample is collected to the driver, regardless of the size of the corpus and labels.
    """

    max_rows: int = 10_000
    max_bytes: int = 1 << 25

    def draw(self, docs: DataFrame, *strata: DataFrame) -> DataFrame:
        """Return ``text``, ``label`` and a pseudorandom ``rank``, with equal quotas per stratum."""
        rank = xxhash64("doc_id", "label")
        sampled_ids = strata[0].limit(0)
        for stratum in strata:
            matched_ids = stratum.join(
                docs.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            sampled_ids = sampled_ids.union(
                matched_ids.orderBy(rank).limit(self.max_rows // len(strata))
            )
        candidates = (
            docs.select("doc_id", sanitize_utf8("text").alias("text"))
            .join(broadcast(sampled_ids), "doc_id")
            .select(xxhash64("text", rank).alias("rank"), "text", "label")
            .withColumn("n_bytes", octet_length("text"))
            .filter(col("n_bytes") <= self.max_bytes)
        )
        candidates = write_table(candidates.dropDuplicates(["rank"]), "training_sample")
        sizes = (
            candidates.select("rank", "n_bytes")
            .orderBy("rank")
            .limit(self.max_rows)
            .toArrow()
        )
        sampled_ranks = sizes["rank"].filter(
            np.cumsum(sizes["n_bytes"]) <= self.max_bytes
        )
        is_sampled = (
            col("rank") <= sampled_ranks[-1].as_py()
            if len(sampled_ranks)
            else lit(False)
        )
        return candidates.filter(is_sampled).drop("n_bytes")


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def score_report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row."""
    scored = docs.select(
        "doc_id",
        coalesce(is_held_out(), lit(False)).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
