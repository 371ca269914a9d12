"""Jobs that run each operator over its full input table in a corpus directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

from epiledger.llm.decontamination import Decontaminator
from epiledger.llm.license_scan import scan_licenses
from epiledger.llm.near_duplicates import NearDuplicateDetector
from epiledger.llm.piece_model import PieceModel
from epiledger.llm.quality_classifier import QualityClassifier
from epiledger.llm.quality_rules import QualityRules
from epiledger.llm.secret_scan import BASE_RULES, find_secrets
from epiledger.llm.style_tree import MainTextExtractor
from epiledger.llm.tokenizer import Tokenizer
from epiledger.llm.toxicity import ToxicityClassifier
from epiledger.llm.warc import archived_pages, read_warc, write_warc
from epiledger.storage import create_scratch_folder

# DuckDB reference query for the expected output of archive_pages.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(read_table(spark, corpus, "documents"))


def quality_outliers(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents whose text statistics are outliers for their language and source."""
    return QualityRules().report(read_table(spark, corpus, "documents"))


def main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of every web page."""
    return MainTextExtractor().extract(read_table(spark, corpus, "pages"))


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a toxicity classifier on positive and unlabelled examples and score every document."""
    docs = read_table(spark, corpus, "documents")
    return ToxicityClassifier.fit(docs, read_table(spark, corpus, "labels")).report(
        docs
    )


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """List the known licence texts and notices found in each document."""
    return scan_licenses(read_table(spark, corpus, "documents"))


def token_round_trips(
    spark: SparkSession, corpus: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report whether the text round-trips."""
    tokenizer = Tokenizer(PieceModel.load(model_file))
    return tokenizer.round_trips(read_table(spark, corpus, "documents"))


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Count and list the secrets in each document, with a digest of the ``BASE_RULES`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    docs = read_table(spark, corpus, "documents")
    return QualityClassifier.fit(docs, read_table(spark, corpus, "labels")).report(docs)


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_table(spark, corpus, "documents")
    return Decontaminator().report(docs, read_table(spark, corpus, "benchmark"))


def archive_pages(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Archive every page as WARC, then read the archives back, verify them and list their pages."""
    output_dir = output or create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, corpus, "pages"), output_dir)
    return archived_pages(read_warc(spark, output_dir)).drop("url")


JOBS = (
    main_texts,
    archive_pages,
    quality_outliers,
    quality_scores,
    toxicity_scores,
    license_findings,
    secret_findings,
    near_duplicate_classes,
    benchmark_leaks,
    token_round_trips,
)
