"""Test the pipeline stages in sequence on documents with known defects. The credential is fake."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from epiledger.llm.piece_model import PieceModel
from epiledger.llm.tokenizer import Tokenizer
from epiledger.storage import write_table
from tests.comparing import collect_column
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df

CLEAN_DOCS = {n: generate_text(n) for n in range(1, 60)} | {
    60: EDGE_CASE_TEXTS[-1],
    61: None,
    None: generate_text(62),
}
LOW_QUALITY_DOCS = {n: generate_text(n).replace(" ", " ### ") for n in range(100, 130)}
DUPLICATE_DOCS = {
    200: generate_text(1),
    201: replace_words(generate_text(2), 40),
    202: "",
}
CONTAMINATED_DOCS = {300: f"{generate_text(300)} {generate_text(999, 30)}"}
DOCS_WITH_SECRETS = {400: f"{generate_text(400)} password: hunter2hunter2"}


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels = [(n, 1, 0) for n in range(1, 50)] + [(n, 0, 0) for n in range(100, 120)]
    write_table(make_df(spark, LABELS_SCHEMA, labels), "labels.parquet", str(tmp_path))
    write_table(
        make_df(spark, BENCHMARK_SCHEMA, [(0, generate_text(999, 30))]),
        "benchmark.parquet",
        str(tmp_path),
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_defect(spark, corpus):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    )
    docs = with_conflicting_columns(
        documents(spark, [*texts.values(), generate_text(5)], [*texts, 5])
    )
    docs = docs.withColumns(dict.fromkeys(("lang", "source"), lit(None).cast("string")))
    expected_dtypes = docs.dtypes
    expected_ids = set(texts)
    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
    ):
        docs = write_table(stage(spark, docs, corpus), name)
        expected_ids -= set(dropped_docs)
        assert (
            set(collect_column(docs, "doc_id")) == expected_ids
            and docs.dtypes == expected_dtypes
        )
    assert docs.count() == len(expected_ids)
    assert docs.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()

    encoded = corpus_pipeline.encode_tokens(spark, docs, corpus)
    decoded = encoded.select("doc_id", Tokenizer(PieceModel.load()).decode("ids"))
    assert dict(decoded.collect()) == CLEAN_DOCS | {
        61: "",
        400: f"{generate_text(400)} [SECRET]",
    }


def test_pipeline_handles_empty_corpus(spark, corpus):
    write_table(documents(spark, []), "documents.parquet", corpus)
    encoded = corpus_pipeline.run(spark, corpus)
    assert encoded.columns == ["doc_id", "ids", "n_tokens"] and encoded.isEmpty()
