"""Test license detection across formatting variants. The copyright holders are fictional."""

import textwrap

from epiledger.llm.license_scan import known_licenses, scan_licenses
from epiledger.llm.license_texts import LICENSE_TEXTS
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import physical_plan
from tests.tables import make_df

MIT = dict(LICENSE_TEXTS)["MIT"]
BSD = dict(LICENSE_TEXTS)["BSD-3-Clause"]


def test_matching_ignores_layout_case_copyright_and_spelling_but_not_wording(spark):
    commented = textwrap.indent(textwrap.fill(MIT, 19, break_long_words=False), " * ")
    bsd_variant = (
        BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright © 2020 Example Ltd\r\n{MIT.upper()}": "MIT",
        f"/* (c) 1999 Example\n{commented}\n */": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"Copyright (c) 2001, Example\nAll rights reserved.\n{bsd_variant}": "BSD-3-Clause",
        "\r" * 300_000 + MIT: "MIT",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT}\nNot for commercial use.": None,
        **{text: identifier for identifier, text in LICENSE_TEXTS},
    }
    findings = collect_sorted(scan_licenses(documents(spark, list(cases))))
    assert [row.license for row in findings] == list(cases.values())


def test_notices_match_as_whole_lines_or_paragraphs_anywhere_in_text(spark):
    header = textwrap.indent(dict(LICENSE_TEXTS)["MPL-2.0"], "// ")
    cases = {
        f"{EDGE_CASE_TEXTS[-1]}\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        f"package main\n//{header}//\nfunc main() {{}}": ["MPL-2.0"],
        "Released under the MIT License.\n# SPDX-License-Identifier: GPL-3.0": [
            "GPL-3.0",
            "MIT",
        ],
        f"{generate_text(1)}\nThis is not released under the MIT License.": [],
    }
    findings = collect_sorted(scan_licenses(documents(spark, list(cases))))
    assert [row[1:] for row in findings] == [
        (None, expected) for expected in cases.values()
    ]


def test_handles_custom_licenses_and_edge_cases_without_python_udfs(
    spark, without_broadcasts
):
    custom_licenses = [
        ("Own-B", "Do as you like."),
        ("Own-A", "do as you like"),
        ("Dots", ".."),
        (None, None),
    ]
    licenses_df = known_licenses(spark).union(
        make_df(spark, "license string, text string", custom_licenses)
    )
    texts = ["DO AS YOU LIKE!"] * 2 + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, *[1] * len(EDGE_CASE_TEXTS)])
    )
    findings_df = scan_licenses(docs, licenses_df)
    assert collect_sorted(findings_df) == [(None, "Own-A", ["Own-A"])] * 2 + [
        (1, None, [])
    ] * len(EDGE_CASE_TEXTS)
    assert "Python" not in physical_plan(findings_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
