"""Detect and mask credentials with a trigram index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The postings for those trigrams are
intersected per document, and the regex runs only on documents that match the query.
A rule with no required trigram runs on every document.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epiledger.llm.joins import join_findings, unique_column_name
from epiledger.llm.trigram_query import MATCH_ALL, Query, trigram_query
from epiledger.llm.words import sanitize_utf8
from epiledger.storage import write_table

_SPANS_SPARK_TYPE = "array<struct<start: long, rule: int, end: long, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost-first and non-overlapping. Those whose capture group ``value_group`` has
    fewer than ``min_length`` characters are then dropped. A span covers the whole match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:\s+[A-Za-z0-9+/=]{16,})*+(?:[A-Za-z0-9+/=\s]{0,20}-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,100}:[^\s:/@]{3,200}@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``(kind, start, end)`` for every input row.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by rule.
    Spans from different rules may overlap. Null and empty texts have no spans. Rows are scanned
    independently, so null or duplicate IDs and duplicate rows have no effect. Long texts are not
    truncated, other columns are ignored, and empty input gives empty output.
    """
    scanned_df, spans = _scan(docs.select("doc_id", "text"), rules)
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned_df.select("doc_id", output_spans.alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping spans in ``text`` with ``marker``; leave the rest unchanged."""
    scanned_df, spans = _scan(docs, rules)
    text = col("text")
    masked_text = _let(
        spans,
        lambda matches: when(size(matches) > 0, _mask_spans(matches, marker)).otherwise(
            text
        ),
    )
    return scanned_df.withColumn("text", masked_text).drop(scanned_df.columns[-1])


def trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Return a ``(trigram, row_key)`` posting per occurrence of ``trigrams`` in lowercased text."""
    # Cast to binary for constant-time slicing; a string is scanned from its start on every slice.
    lower_bytes = lower(sanitize_utf8("text")).cast("binary")
    df = docs.select(_posting_key().alias("row_key"), lower_bytes.alias("folded"))
    df = df.withColumn("at", explode(sequence(lit(1), length("folded") + 1)))
    trigram = substring("folded", col("at"), lit(3)).cast("string")
    postings = df.select(trigram.alias("trigram"), "row_key")
    return postings.filter(col("trigram").isin(sorted(trigrams)))


def candidates(docs: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return ``row_key`` and the matching query IDs (``passes``) for rows that match any query."""
    postings = trigram_postings(
        docs, set().union(*map(Query.trigrams, queries.values()))
    )
    doc_trigrams = postings.groupBy("row_key").agg(
        collect_set("trigram").alias("trigrams")
    )
    match_exprs = [
        when(_trigram_predicate(query), query_id) for query_id, query in queries.items()
    ]
    matched_ids = array_compact(F.array(*match_exprs).cast("array<int>"))
    return doc_trigrams.select("row_key", matched_ids.alias("passes")).filter(
        size("passes") > 0
    )


def _posting_key() -> Column:
    """Return the row's hash key. Collisions merge trigram sets, which can only add candidates."""
    return xxhash64("doc_id", "text")


def _trigram_predicate(query: Query | str) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    return reduce(
        and_ if query.needs_all else or_, map(_trigram_predicate, query.parts)
    )


def _scan(docs: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, Column]:
    """Return ``docs`` with candidate rule IDs as the last column, and the regex-verified spans."""
    queries = dict(enumerate(trigram_query(rule.pattern) for rule in rules))
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rule_ids_col = unique_column_name(docs, "passes")
    candidates_df = write_table(
        candidates(docs, indexed_queries).toDF("row_key", rule_ids_col), "candidates"
    )
    empty_spans = F.array().cast(_SPANS_SPARK_TYPE)
    spans_by_rule = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            array_contains(rule_ids_col, rule_id)
            if rule_id in indexed_queries
            else lit(True)
        )
        spans_by_rule.append(
            coalesce(when(is_candidate, _find_spans(rule, rule_id)), empty_spans)
        )
    joined_df = join_findings(docs, candidates_df, _posting_key(), "left")
    return joined_df, sort_array(concat(empty_spans, *spans_by_rule))


def _find_spans(rule: Rule, rule_id: int) -> Column:
    """Compute a rule's match spans from a prefix sum of match lengths and the gaps between them."""
    text = sanitize_utf8("text")
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        return struct(end - length(match), lit(rule_id), end, lit(rule.kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_scan(lengths, add), build_span)
        values = regexp_extract_all(text, pattern, rule.value_group)
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(
            size(matches) > 0, array_compact(valid_spans).cast(_SPANS_SPARK_TYPE)
        )

    return _let(regexp_extract_all(text, pattern, 0), locate_matches)


def _mask_spans(spans: Column, marker: str) -> Column:
    """Join the gaps between spans with ``marker``, slicing the text as fixed-width UTF-32."""
    text = sanitize_utf8("text")
    gap_starts = array_prepend(
        _prefix_scan(spans["end"], greatest), lit(0).cast("long")
    )
    gap_ends = array_append(spans["start"], length(text).cast("long"))
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    bom = lit("\ufeff".encode("utf-32-be"))

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return when(start <= end, decode(concat(bom, segment), "UTF-32"))

        return zip_with(gap_starts, gap_ends, decode_slice)

    return array_join(_let(encode(text, "UTF-32"), extract_gaps), marker)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of a non-empty array.

    Uses stride doubling (Hillis-Steele), since each append would copy the whole array.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        )

    return _let(values, scan)
