"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The layouts of a host's pages are merged into a tree whose nodes are element paths. A node with
many presentation styles, or whose content varies across pages, is important; one that never
varies is template boilerplate. The tree is a table built by aggregation, so it scales to any
number of pages per host.

Entropy alone would misclassify rotating ads and reader comments as content, and gives no signal
for single-page hosts. It is therefore multiplied by a prior derived from each page's markup.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from epiledger.llm.joins import content_key, join_lookup
from epiledger.llm.page_outline import candidate_blocks, build_outline, pruned_branches
from epiledger.llm.words import sanitize_utf8
from epiledger.storage import write_table

_OUTLINE_SPARK_TYPE = """struct<fingerprint: long, branches: array<struct<
    node: long, parent: int, style: long, blocks: array<struct<block: long, length: long>>,
    chars: long, prior: double, closeness: int, is_article: boolean, in_article: boolean>>>"""
_HOST_PATTERN = r"^(?:[^:/?#]+://|//)?(?:[^/?#@]*@)?([^:/?#]*)"
_SINGLETON_NODE_STATS = {"pages": 1, "styles": 1, "presentation": 1.0, "content": 1.0}


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from pages with ``page_id``, ``url`` and ``html``.

    Branches with importance below ``threshold`` are pruned. Inside article markup, a branch counts
    as boilerplate only if it appears on at least ``min_pages`` distinct pages.
    """

    threshold: float = 0.3
    min_pages: int = 5

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row.

        The text has one line per block, and is empty for null or empty HTML. Duplicate pages count
        once in the tree, and a page without a host is treated as its own site. Long pages are not
        truncated. Duplicate rows and null IDs are processed normally, other columns are ignored,
        and empty input gives empty output.
        """
        pages = pages.select("page_id", "url", "html")
        row_key = content_key("page_id", "url", "html")
        host = lower(regexp_extract("url", _HOST_PATTERN, 1))
        site = when(host != "", sanitize_utf8(host)).otherwise(F.hex(row_key))
        outlines = pages.withColumns(
            {"row_key": row_key, "page": _outline_column(site, sanitize_utf8("html"))}
        )
        outlines = write_table(outlines.select("row_key", "page.*"), "outlines")
        tree = write_table(style_tree(outlines), "style_tree")
        prune_masks = write_table(self._verdicts(outlines, tree), "pruned_branches")
        # The per-page masks are too large to broadcast, so shuffle only the candidate text blocks.
        blocks = arrow_udf(_extract_blocks, "array<struct<branch: int, text: string>>")(
            sanitize_utf8("html")
        )
        page_blocks = pages.select(
            "page_id", "url", row_key.alias("row_key"), blocks.alias("blocks")
        )
        content_blocks = F.filter(
            "blocks", lambda block: ~get("pruned", block["branch"])
        )
        return (
            page_blocks.join(prune_masks.hint("merge"), "row_key", "left")
            .select(
                "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
            )
            .withColumn("n_chars", length("text").cast("long"))
        )

    def _verdicts(self, outlines: DataFrame, tree: DataFrame) -> DataFrame:
        threshold = self.threshold
        min_pages = self.min_pages

        @arrow_udf("array<boolean>")
        def prune(pages: pa.Array) -> pa.Array:
            masks = [
                pruned_branches(page.as_py(), threshold, min_pages) for page in pages
            ]
            return pa.array(masks, pa.list_(pa.bool_()))

        branch_cols = [
            "parent",
            "chars",
            "prior",
            "closeness",
            "is_article",
            "in_article",
        ]
        branches = outlines.select("row_key", posexplode("branches")).select(
            "row_key", "pos", "col.node", *(f"col.{name}" for name in branch_cols)
        )
        scored_branches = join_lookup(
            branches, tree, "node", "row_key", tree.count()
        ).fillna(_SINGLETON_NODE_STATS)
        sorted_branches = sort_array(
            collect_set(struct("pos", *branch_cols, *_SINGLETON_NODE_STATS))
        )
        pages = scored_branches.groupBy("row_key").agg(
            sorted_branches.alias("branches")
        )
        return pages.select("row_key", prune("branches").alias("pruned"))


def style_tree(outlines: DataFrame) -> DataFrame:
    """Return each node's ``pages``, ``styles``, and ``presentation`` and ``content`` importance.

    Entropies use the node's page count as the log base. Presentation importance is the entropy of
    its styles. Content importance is one minus the length-weighted mean entropy of its blocks
    across pages; blocks that differ only in numbers are treated as identical.
    """
    branches = outlines.dropDuplicates(["fingerprint"]).select(inline("branches"))
    count = col("count")
    style_counts = branches.groupBy("node", "style").count()
    presentation_stats = style_counts.groupBy("node").agg(
        F.sum(count).alias("pages"),
        F.count("*").alias("styles"),
        _weighted_mean_log(count, count).alias("style_sameness"),
    )
    blocks = branches.select("node", inline("blocks")).groupBy("node", "block")
    blocks = blocks.agg(F.count("*").alias("count"), F.sum("length").alias("chars"))
    content_stats = blocks.groupBy("node").agg(
        _weighted_mean_log(count, col("chars")).alias("block_sameness")
    )

    def compute_importance(similarity_col: str) -> Column:
        similarity = coalesce(try_divide(similarity_col, log("pages")), lit(0))
        return greatest(1 - similarity, lit(0))

    return presentation_stats.join(content_stats, "node", "left").select(
        "node",
        "pages",
        "styles",
        compute_importance("style_sameness").alias("presentation"),
        compute_importance("block_sameness").alias("content"),
    )


def _weighted_mean_log(count: Column, weight: Column) -> Column:
    return F.sum(weight * log(count)) / F.sum(weight)


def _outline_column(site: Column, html: Column) -> Column:
    spark_type = DataType.fromDDL(_OUTLINE_SPARK_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def build_outlines(sites: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_outline(site_key.as_py(), page.as_py())
                for site_key, page in zip(sites, pages)
            ],
            arrow_type,
        )

    return arrow_udf(build_outlines, spark_type)(site, html)


def _extract_blocks(pages: pa.Array) -> pa.Array:
    block_type = pa.struct({"branch": pa.int32(), "text": pa.string()})
    return pa.array(
        [candidate_blocks(html.as_py()) for html in pages], pa.list_(block_type)
    )
