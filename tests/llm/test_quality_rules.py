"""Test text statistics against a Python reference, and robust outlier removal on synthetic data."""

import re
from collections import Counter

import numpy as np
import pytest

from epiledger.llm.quality_rules import QualityRules
from epiledger.llm.queries import quality_outliers, read_table
from epiledger.llm.robust_covariance import chi_square_quantile, mcd_inliers
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df


def base_figures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    ngrams = list(zip(*(words[i:] for i in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_statistics_match_python_reference(spark):
    repeated_text = f"{generate_text(1, 15)} x {generate_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(2, 20),
        "a\n \na\na\r\n \n#|",
        "ho " * 9,
    ]
    texts += [
        f"{repeated_text} {generate_text(3, 69)}",
        f"{repeated_text} {generate_text(3, 68)}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(1, len(texts))])
    )
    report = collect_sorted(QualityRules().report(docs))
    assert [row[1:7] for row in report] == list(map(base_figures, texts))
    assert all(row.kept != row.base_failed and row.distance is None for row in report)
    expected = [doc for doc, row in zip(docs.collect(), report) if row.kept]
    assert Counter(QualityRules().drop(docs).collect()) == Counter(expected)


def test_sample_documents_match_reference_statistics_and_labels(spark, medium_dir):
    rows = (
        quality_outliers(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id", "full")
        .join(read_table(spark, medium_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(row[1:7] == base_figures(row.text) for row in rows)
    eval_rows = [row for row in rows if row.quality is not None and not row.base_failed]
    assert all(row.kept for row in eval_rows if row.quality)
    assert np.mean([row.kept for row in eval_rows if not row.quality]) < 0.1


def test_mcd_is_robust_to_40_percent_outliers():
    rng = np.random.default_rng(0)
    clean = rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 600)
    outliers = rng.normal([1.5, -1.5], 0.3, (400, 2))
    points = np.vstack([clean, outliers])
    inliers = mcd_inliers(points, np.full(2, 1e-3))
    assert len(inliers) > 570 and np.abs(inliers[:, 0] - inliers[:, 1]).max() < 1.6
    assert np.array_equal(mcd_inliers(points[::-1], np.full(2, 1e-3)), inliers)


def test_chi_square_quantiles_approximate_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.005)
    assert chi_square_quantile(0.9999, 7) == pytest.approx(29.878, rel=0.02)


def test_outlier_baseline_is_per_source_and_ignores_duplicates(
    spark, without_broadcasts
):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 40 + seed % 90).replace(" ", " | ")

    cases = [(generate_text(n, 40 + n % 90), "web", True) for n in range(400)]
    cases += [(make_table_text(n), "web", False) for n in range(40)] + [
        (make_table_text(99), "web", False)
    ] * 600
    cases += [(make_table_text(n), None, True) for n in range(100, 170)] + [
        (generate_text(1), None, False)
    ]
    cases += [(generate_text(2), "tiny", True), (make_table_text(2), "tiny", False)]
    rows = [(n, text, None, source, None) for n, (text, source, _) in enumerate(cases)]
    report = collect_sorted(
        QualityRules(block_rows=150).report(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert [row.kept for row in report] == [should_keep for *_, should_keep in cases]


def test_empty_input_returns_empty_report(spark):
    assert QualityRules().report(documents(spark, [])).isEmpty()
