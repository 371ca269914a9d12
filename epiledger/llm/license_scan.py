"""Detect licences by hashing their normalized text, using only built-in Spark functions."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from epiledger.llm.joins import broadcast_if_small, row_key
from epiledger.llm.license_texts import known_texts
from epiledger.llm.words import sanitize_utf8
from epiledger.storage import write_table

# Spellings that the SPDX matching guidelines treat as the same word, by stem.
_EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Matches a full copyright line or a clause number, after any comment markers. A copyright line
# must have a symbol or a year, since lines in the licence body may begin with "copyright notice".
_LINE_PREFIX_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\v©(]*+(?:"
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)[ \t]*(?:\d{4}|copyright)).*"
    r"|\(?(?:\d{1,2}|[a-h])[.)](?=[ \t]))"
)


def normalize_license_text(text: Column | str) -> Column:
    """Normalize text for licence matching, keeping only letters, digits and line breaks."""
    text = regexp_replace(lower(sanitize_utf8(text)), _LINE_PREFIX_PATTERN, "")
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license`` and ``text`` reference rows, which callers can extend."""
    licenses_json = json.dumps(
        [{"license": name, "text": text} for name, text in known_texts()]
    )
    rows = from_json(lit(licenses_json), "array<struct<license: string, text: string>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def scan_licenses(docs: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``licenses`` for every input row.

    ``license`` is set if the full text matches a reference text. ``licenses`` is the sorted list
    of licences matching the full text, a full paragraph or a full line, which covers notices
    embedded in prose. Matching is exact after normalization, and null or empty texts never match.
    If reference texts share a digest, the smallest identifier is used. Duplicate rows and null
    ids are preserved. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    reference = known_licenses(docs.sparkSession) if reference is None else reference
    digests = reference.select(
        "license", _digest(normalize_license_text("text")).alias("digest")
    ).dropna()
    digests = digests.groupBy("digest").agg(F.min("license").alias("license"))

    lines = col("lines")
    segments = array_union(split(lines, r"\n\n+"), split(lines, "\n"))
    segment_digests = (
        docs.select(
            row_key().alias("row_key"), normalize_license_text("text").alias("lines")
        )
        .select("row_key", posexplode_outer(array_union(array(lines), segments)))
        .select(
            "row_key",
            (col("pos") == 0).alias("is_entire"),
            _digest("col").alias("digest"),
        )
    )
    matches = (
        segment_digests.join(
            broadcast_if_small(write_table(digests, "license_digests")), "digest"
        )
        .groupBy("row_key")
        .agg(
            F.min(when(col("is_entire"), col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    rows = docs.select("doc_id", row_key().alias("row_key")).join(
        matches, "row_key", "left"
    )
    empty_array = array().cast("array<string>")
    return rows.select(
        "doc_id", "license", coalesce("licenses", empty_array).alias("licenses")
    )


def _digest(lines: Column | str) -> Column:
    """Return the SHA-256 of normalized text without line breaks, or null if that is empty."""
    return sha2(nullif(replace(lines, lit("\n")), lit("")), 256)
