"""Test main text extraction on synthetic pages with known article content."""

import html
import math
import re

import pytest

from epiledger.llm.page_layout import Layout
from epiledger.llm.page_outline import candidate_blocks, build_outline, pruned_branches
from epiledger.llm.queries import main_texts, read_table
from epiledger.llm.style_tree import MainTextExtractor, style_tree
from tests.comparing import collect_sorted
from tests.llm.corpora import PAGES_SCHEMA, generate_text, with_conflicting_columns
from tests.tables import make_df


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(pages)]
    )
    extracted = collect_sorted(
        MainTextExtractor().extract(with_conflicting_columns(pages_df))
    )
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in extracted]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;b &#x1F642;\n\t<B>c</b>d<br>e<P>f", ["a&b 🙂 cd e", "f"]),
        (
            "<script>'</p>x'</script><!-- <p>x --><style>x</style><title>x</title>a",
            ["a"],
        ),
        ('<p title="a>b">1 < 2 &lt;p&gt;</div></p>', ["1 < 2 <p>"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><tr><td>d<td>e", ["a", "b", "c", "d", "e"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_parses_malformed_html_into_blocks(page, blocks):
    assert [text for _, text in Layout(page).blocks] == blocks


def test_node_importance_measures_style_entropy_and_content_diversity(spark):
    schema = """fingerprint long, branches array<struct<node: long, style: long,
        blocks: array<struct<block: long, length: long>>>>"""
    pages = [
        (n, [(1, 0, [(7, 5)]), (2, n, [(n, 5)]), (3, n % 2, [(n // 3, 5)])])
        for n in range(4)
    ]
    tree = collect_sorted(style_tree(spark.createDataFrame([*pages, pages[0]], schema)))
    assert [tuple(node) for node in tree] == [
        pytest.approx((1, 4, 1, 0, 0)),
        pytest.approx((2, 4, 4, 1, 1)),
        pytest.approx((3, 4, 2, 0.5, 1 - 0.75 * math.log(3, 4))),
    ]


def test_learns_template_per_host_without_semantic_markup(spark, without_broadcasts):
    def make_page(n: int) -> str:
        return f"""<div id=w><div class=x1>Welcome, visitor {n}</div>
            <div class=x2><h1>{generate_text(n, 4)}</h1><p>{generate_text(n + 50, 20)}<p>The end.</div>
            <div class=x3><div>{generate_text(98, 60)}</div><div>{generate_text(n + 70, 1)}</div></div></div>"""

    pages = [
        (f"https://user@Shop.invalid:{80 + n}/{n}", make_page(n)) for n in range(12)
    ]
    *same_host_texts, other_host_text = extract_texts(
        spark, [*pages, ("https://other.invalid/", make_page(0))]
    )
    assert same_host_texts == [
        f"{generate_text(n, 4)}\n{generate_text(n + 50, 20)}\nThe end."
        for n in range(12)
    ]
    assert other_host_text.startswith("Welcome")


@pytest.mark.parametrize("pages", [100, 1_000_000])
@pytest.mark.parametrize(
    "layout",
    [
        "<article>{}{}{}{}</article>",
        "<article>{}{}<div>{}{}</div></article>",
        "<div>{}{}{}{}</div>",
    ],
    ids=["marked", "boxed_with_template", "unmarked"],
)
def test_keeps_all_article_sections_regardless_of_host_size(pages, layout):
    title = generate_text(1, 4)
    first = generate_text(2, 60)
    second = generate_text(3, 40)
    boilerplate = generate_text(4, 900)
    sections = [
        f"<section class=s><p>{text}</section>" for text in (first, second, boilerplate)
    ]
    page = layout.format(f"<h1>{title}</h1>", *sections)
    content_stats = {
        "pages": pages,
        "styles": 68,
        "presentation": 3.12 / math.log(pages),
        "content": 1,
    }
    boilerplate_stats = {"pages": pages, "styles": 1, "presentation": 0, "content": 0}
    branches = [
        branch._asdict()
        | (boilerplate_stats if branch.chars > len(boilerplate) / 2 else content_stats)
        for branch in build_outline("news.invalid", page)[1]
    ]
    pruned = pruned_branches(
        branches, MainTextExtractor.threshold, MainTextExtractor.min_pages
    )
    assert [text for i, text in candidate_blocks(page) if not pruned[i]] == [
        title,
        first,
        second,
    ]


def test_prunes_varying_text_outside_headline_branch(spark):
    def make_page(n: int) -> str:
        return f"""<div class=q>{generate_text(n + 10, 9)}</div><div class=w>
            <div class=k><h1>{generate_text(n, 4)}</h1><div class=t>{generate_text(n + 20, 60)}</div>
            <div class=shareButtons>{generate_text(n + 30, 5)}</div></div>
            <div class=k>{generate_text(n + 40, 9)}</div>
            <div class=z><div>{generate_text(n + 50, 20)}</div><div>{generate_text(n + 60, 20)}</div></div></div>"""

    actual = extract_texts(
        spark, [(f"https://news.invalid/{n}", make_page(n)) for n in range(6)]
    )
    assert actual == [
        f"{generate_text(n, 4)}\n{generate_text(n + 20, 60)}\n{generate_text(n + 40, 9)}"
        for n in range(6)
    ]


def test_prunes_varying_boilerplate_by_markup_and_handles_edge_cases(spark):
    def make_page(n: int) -> str:
        noise = generate_text(n, 30)
        return f"""<form><div class="has-sidebar"><header>{noise}</header><nav>{noise}</nav>
            <div id=cookie-notice>{noise}</div><main><div>{noise}</div><article>
            <header><h1>Title</h1></header><p>{generate_text(9, 400)}<div class="ad">{noise}</div>
            <p hidden>{noise}<p>See <a href=/>this</a>.<form><p>{noise}</form></article>
            <section class=comments><article>{noise}</article></section></main>
            <aside>{noise}</aside><footer>{noise}</footer></div></form>"""

    article = f"Title\n{generate_text(9, 400)}\nSee this."
    pages = [(f"http://blog.invalid/{n}", make_page(n % 7)) for n in range(9)] + [
        (None, make_page(1))
    ]
    edge_cases = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "<div><a>link</a></div>plain": "plain",
    }
    edge_cases["<p>word" * 30_000] = "\n".join(["word"] * 30_000)
    pages += [("not a url", page) for page in edge_cases]
    assert extract_texts(spark, pages) == [article] * 10 + list(edge_cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "http://a.invalid", "<p>same")] * 2 + [
        (None, "http://a.invalid", "<p>other")
    ]
    extracted_df = MainTextExtractor().extract(make_df(spark, PAGES_SCHEMA, rows))
    assert [row.text for row in collect_sorted(extracted_df)] == [
        "other",
        "same",
        "same",
    ]
    assert MainTextExtractor().extract(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    pages_df = read_table(spark, medium_dir, "pages")
    for row in (
        main_texts(spark, medium_dir).join(pages_df, "page_id", "full").collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines))
