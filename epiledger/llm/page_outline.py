"""Map a page onto its site style tree, and use the tree's statistics to prune boilerplate."""

import re
from collections import Counter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from epiledger.llm.page_layout import LayoutNode, Layout

_DIGITS = re.compile(r"\d+")
# Matching siblings beyond this limit are treated as list items and share a node.
_MAX_SIBLING_POSITIONS = 8
# Weight of content in a node's importance, applied once per distinct presentation style.
_ATTENUATION = 0.9


class OutlineNode(NamedTuple):
    """A branch mapped to a ``node`` of the style tree, with hashes of its style and its blocks.

    ``prior`` is a content score based on markup alone: 0 for boilerplate and anything outside a
    tagged article, and otherwise the fraction of non-link text. ``closeness`` counts the
    enclosing branches that also contain the headline.
    """

    node: int
    parent: int
    style: int
    blocks: list[tuple[int, int]]
    chars: int
    prior: float
    closeness: int
    is_article: bool
    in_article: bool


def build_outline(host: str, html: str) -> tuple[int, list[OutlineNode]]:
    """Return a fingerprint of the page's candidate content, and an outline node per branch."""
    branches = Layout(html).branches
    priors = _compute_priors(branches)
    sibling_counts, outline = Counter(), []
    for branch, prior, closeness in zip(branches, priors, _closeness(branches)):
        path = (
            outline[branch.parent].node if outline else host,
            branch.tag,
            branch.names,
        )
        sibling_counts[path] = min(sibling_counts[path] + 1, _MAX_SIBLING_POSITIONS)
        blocks = {_hash(_DIGITS.sub("0", text)): len(text) for text in branch.blocks}
        outline.append(
            OutlineNode(
                _hash(repr((path, sibling_counts[path]))),
                branch.parent,
                _hash(" ".join(branch.style)),
                list(blocks.items()),
                branch.chars,
                prior,
                closeness,
                branch.tag in ("article", "main"),
                branch.in_article,
            )
        )
    content = [
        text
        for branch, prior in zip(branches, priors)
        if prior
        for text in branch.blocks
    ]
    return _hash("\n".join([host, *content])), outline


def candidate_blocks(html: str) -> list[tuple[int, str]]:
    """Return (branch index, text) for each block whose markup-based prior is non-zero."""
    layout = Layout(html)
    priors = _compute_priors(layout.branches)
    return [
        (branch_idx, text) for branch_idx, text in layout.blocks if priors[branch_idx]
    ]


def pruned_branches(
    branches: list[dict], threshold: float, min_pages: int
) -> list[bool]:
    """Return whether to prune each branch's text, given the statistics of its style tree node.

    Composite importance combines a branch's presentation importance with the length-weighted
    importance of its direct content and its children. A branch below the threshold is mostly
    boilerplate and is pruned with its subtree. Within a tagged article, however, text is pruned
    only if its own importance is too low. The anchor (the branch with the most important text)
    and the path to it are always retained. The smallest branch containing both the anchor and the
    headline is treated as the article, so branches with lower ``closeness`` are also pruned.
    """
    content_scores = [
        branch["prior"] * _content_importance(branch, min_pages) for branch in branches
    ]
    chars = [branch["chars"] if branch["prior"] else 0 for branch in branches]
    weighted_scores = [
        length * importance for length, importance in zip(chars, content_scores)
    ]
    uncertainty = [
        branch["prior"] * branch["chars"] / branch["pages"] for branch in branches
    ]
    anchor = max(
        range(len(branches)), key=lambda i: weighted_scores[i] + uncertainty[i]
    )

    anchor_path = {anchor} if uncertainty[anchor] else set()
    is_noise = [False] * len(branches)
    for i in range(len(branches) - 1, 0, -1):
        parent = branches[i]["parent"]
        composite = (
            _combined_importance(branches[i], weighted_scores[i] / chars[i])
            if chars[i]
            else 0
        )
        is_noise[i] = composite < threshold and i not in anchor_path
        chars[parent] += chars[i]
        weighted_scores[parent] += chars[i] * composite
        if i in anchor_path:
            anchor_path.add(parent)

    pruned = []
    for i, branch in enumerate(branches):
        is_noise[i] |= i > 0 and is_noise[branch["parent"]]
        prior = branch["prior"] * (branch["closeness"] >= branches[anchor]["closeness"])
        is_below_threshold = (
            prior * _combined_importance(branch, _content_importance(branch, min_pages))
            < threshold
        )
        is_non_article_noise = is_noise[i] and not (
            branch["is_article"] or branch["in_article"]
        )
        pruned.append(
            bool(is_non_article_noise or is_below_threshold)
            and not (i == anchor and anchor_path)
        )
    return pruned


def _content_importance(branch: dict, min_pages: int) -> float:
    """Return the content score, or 1 for an article and its parts seen on under ``min_pages``."""
    is_trusted = branch["is_article"] or (
        branch["in_article"] and branch["pages"] < min_pages
    )
    return 1.0 if is_trusted else branch["content"]


def _combined_importance(branch: dict, content_score: float) -> float:
    """Combine presentation and content importance.

    Presentation can only raise the score, since the same mix of styles scores lower on a larger
    host.
    """
    weight = _ATTENUATION ** branch["styles"]
    return max(
        content_score, (1 - weight) * branch["presentation"] + weight * content_score
    )


def _compute_priors(branches: list[LayoutNode]) -> list[float]:
    chars = [branch.chars for branch in branches]
    non_link_chars = [
        max(length - branch.link_chars, 0) for branch, length in zip(branches, chars)
    ]
    subtree_chars = _subtree_sums(branches, non_link_chars)
    content_markers = _subtree_sums(
        branches, [node.has_headline or node.tag == "main" for node in branches]
    )
    # A wrapper around the headline and most of the text is not boilerplate, regardless of its name.
    is_boilerplate = _propagate_flags_down(
        branches,
        [
            branch.is_chrome and not (n_markers and 2 * size > subtree_chars[0])
            for branch, size, n_markers in zip(branches, subtree_chars, content_markers)
        ],
    )
    is_candidate = [not flag for flag in is_boilerplate]
    for tag in ("main", "article"):
        in_tag = _propagate_flags_down(
            branches, [branch.tag == tag for branch in branches]
        )
        in_region = [flags == (True, True) for flags in zip(is_candidate, in_tag)]
        if _is_main_content(branches, non_link_chars, in_region, is_candidate):
            is_candidate = in_region
    return [
        float(selected)
        * (1.0 if branch.in_article else non_link_length / max(length, 1))
        for branch, selected, non_link_length, length in zip(
            branches, is_candidate, non_link_chars, chars
        )
    ]


def _closeness(branches: list[LayoutNode]) -> list[int]:
    """For each branch, count the enclosing branches that contain a headline.

    Siblings with the same tag and names count as one branch, as does an entire ``<article>``.
    """
    headline_counts = _subtree_sums(
        branches, [branch.has_headline for branch in branches]
    )
    in_article = _propagate_flags_down(
        branches, [branch.tag == "article" for branch in branches]
    )
    sibling_keys = [(branch.parent, branch.tag, branch.names) for branch in branches]
    headline_keys = {key for key, count in zip(sibling_keys, headline_counts) if count}
    closeness = [0]
    for branch, key in zip(branches[1:], sibling_keys[1:]):
        is_closer = key in headline_keys and not in_article[branch.parent]
        closeness.append(closeness[branch.parent] + is_closer)
    return closeness


def _is_main_content(
    branches: list[LayoutNode],
    non_link_chars: list[int],
    in_region: list[bool],
    is_candidate: list[bool],
) -> bool:
    """Return whether a region is the main article rather than a teaser.

    It must contain the headline or at least a quarter of the candidates' non-link text.
    """
    if any(
        branch.has_headline for branch, selected in zip(branches, in_region) if selected
    ):
        return True
    region_chars, total_chars = (
        sum(size for size, flag in zip(non_link_chars, mask) if flag)
        for mask in (in_region, is_candidate)
    )
    return any(in_region) and 4 * region_chars >= total_chars


def _subtree_sums(branches: list[LayoutNode], values: list[int]) -> list[int]:
    totals = list(values)
    for i in range(len(branches) - 1, 0, -1):
        totals[branches[i].parent] += totals[i]
    return totals


def _propagate_flags_down(
    branches: list[LayoutNode], initial_flags: list[bool]
) -> list[bool]:
    flags = list(initial_flags)
    for i in range(1, len(branches)):
        flags[i] |= flags[branches[i].parent]
    return flags


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
