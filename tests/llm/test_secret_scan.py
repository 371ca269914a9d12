"""Test the trigram-indexed secret scan against a full regex scan. All credentials are fake."""

import hashlib
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiledger.llm.queries import secret_findings
from epiledger.llm.secret_scan import (
    RULES,
    Rule,
    candidates,
    find_secrets,
    mask_secrets,
)
from epiledger.llm.trigram_query import MATCH_ALL, Query, trigram_query
from tests.comparing import collect_column, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import physical_plan

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12
ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
)
PRIVATE_KEY = (
    f"-----BEGIN EC PRIVATE KEY-----\n{'Q' * 64}\nQQ==\n-----END EC PRIVATE KEY-----"
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
OTHER_SECRETS = {
    "private_key": PRIVATE_KEY,
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 24,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_login": "://user:XXXXXX@",
}


def base_findings(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (serialized.count(kind) for kind in BASE_RULES)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def passes(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(passes(part, text) for part in query.parts)


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?ai)api_?key|tok(en)+",
        r"ab[c-e]{2,}(fgh|i)jk",
        r"(abc)?d(efg)*hij",
        r"[ab][cd][ef][gh][ij][kl]m",
        r"\bx(?!z)y.z[^a]abé(c|dd)ef",
    ],
)
@settings(database=None, deadline=None, max_examples=40, derandomize=True)
@given(data=st.data())
def test_trigram_query_accepts_every_regex_match(pattern, data):
    query = trigram_query(pattern)
    match = data.draw(st.from_regex(pattern, fullmatch=True))
    assert passes(query, match) and not passes(query, "nothing")


def test_trigram_extraction_ignores_lookarounds():
    assert trigram_query("x(?=y)y(?<=y)z").trigrams() == {"xyz"}


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|de", r"\p{Lu}bcd", "[a&&[b]]cde"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_candidates_require_all_trigrams_of_one_alternative(spark):
    docs = documents(spark, [generate_text(1), "tok ken", "TOKE ken", "akia"])
    candidates_df = candidates(
        docs, {n: trigram_query(RULES[n].pattern) for n in (0, 1)}
    )
    assert sorted(collect_column(candidates_df, "passes")) == [[0], [1]]


def test_findings_match_full_scan_without_python_udfs(
    spark, tmp_path, without_broadcasts
):
    rng = Random(0)
    parts = [
        "Token",
        "API_KEY",
        "secret",
        "paſſwd",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "🙂",
        "İ",
        "abcdefg",
    ]
    parts += [HEX, HEX[1:], ACCESS, ACCESS[:-1]]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghij",
        f"é token={HEX} " * 3000,
        HEX,
        HEX,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = secret_findings(spark, str(tmp_path))
    assert [row[1:] for row in collect_sorted(findings_df)] == list(
        map(base_findings, texts)
    )
    assert "Python" not in physical_plan(findings_df)


def test_detects_full_span_of_additional_secret_types(spark):
    docs = documents(
        spark,
        [f"é {secret} end" for secret in OTHER_SECRETS.values()],
        [None] * len(OTHER_SECRETS),
    )
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in OTHER_SECRETS.items()]
    assert collect_column(find_secrets(docs), "spans") == expected


def test_handles_rules_without_trigrams_and_empty_input(spark):
    digit_rules = [Rule("digits", r"\d+", min_length=2)]
    assert collect_column(
        find_secrets(documents(spark, ["1 22"]), digit_rules), "spans"
    ) == [[("digits", 2, 4)]]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        f"{bom}🙂 token = '{HEX}xyz' and {ACCESS}{bom}é": f"{bom}🙂 #' and #{bom}é",
        f"{HEX}\n{HEX}": "#\n#",
        f"secret=short {HEX} " * 2000: "secret=short # " * 2000,
    }
    docs = with_conflicting_columns(
        documents(spark, list(cases) * 2, [1] * 2 * len(cases))
    )
    masked = mask_secrets(docs, marker="#")
    assert masked.columns == docs.columns
    assert collect_column(masked, "text") == list(cases.values()) * 2
    assert masked.drop("text").collect() == docs.drop("text").collect()
