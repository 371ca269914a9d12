"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, mask and encode.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
benchmark tables. All stages except the last preserve their input columns, including extra ones.
Every stage processes long texts without truncation, treats a null ID like any other ID, ignores
nulls in other columns, and returns empty output for empty input. Duplicate rows are handled
identically, except that deduplication keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epiledger.llm.decontamination import Decontaminator
from epiledger.llm.near_duplicates import NearDuplicateDetector
from epiledger.llm.piece_model import PieceModel
from epiledger.llm.quality_classifier import QualityClassifier
from epiledger.llm.queries import read_table
from epiledger.llm.secret_scan import mask_secrets
from epiledger.llm.tokenizer import Tokenizer
from epiledger.session import build_session
from epiledger.storage import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster, including blank texts."""
    return NearDuplicateDetector().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``. Null text yields no tokens."""
    return Tokenizer(PieceModel.load()).tokenize(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``output/<stage>``, or to scratch space in the shared
    directory if ``output`` is not set.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name, output)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for each stage's table")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
