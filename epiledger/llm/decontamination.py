"""Finding benchmark items in documents by SimHash windows, verified on exact shingle counts.

Every window of every document is fingerprinted at the window sizes of the items. An item's
window is the stretch of it that must stay unbroken in a quotation which reaches the threshold,
rounded down to a geometric ladder so that few sizes serve all items. All such stretches of an
item are indexed, so an edited quotation too meets one at distance 0. The radius is a margin for
edits that cost fewer shingles than usual, because they fall where an item repeats its own words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from epiledger.llm.joins import row_key
from epiledger.llm.overlap import Likeness
from epiledger.llm.simhash import HammingIndex, window_fingerprints
from epiledger.llm.words import Sequences, bare_words, map_texts, readable
from epiledger.storage import write_table

_LADDER_RATIO = 1.2
_STRIP_WORDS = 1 << 13
_PASSAGE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_PASSAGES = (
    "array<struct<item_id: long, similarity: double, start_word: long, end_word: long>>"
)


@dataclass(frozen=True)
class Decontamination:
    """Searches documents (``doc_id``, ``text``) for benchmark items (``item_id``, ``text``).

    A passage as long as an item, or a whole shorter document, holds the item if the two are
    alike. Case and punctuation are ignored. Null, empty and other texts too short for a shingle
    match nothing, on either side. The benchmark is indexed in shards of about ``shard_bytes``,
    each of which is sent to the executors for one pass over the documents. Repeated rows and null
    ids each get their result; an item with a null id contaminates without being listed. Long texts
    are searched whole, other columns play no part, and an empty table gives no findings.
    """

    likeness: Likeness = Likeness()
    radius: int = 7
    shard_bytes: int = 1 << 21

    def passages(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and ``end_word``.

        Each row of documents gives its best passage for each item, the first of equals.
        """
        return self._search(docs, benchmark).drop("row_key")

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``similarity`` for every row."""
        leaks = (
            self._search(docs, benchmark)
            .groupBy("row_key")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.max("similarity").alias("similarity"),
            )
        )
        rows = docs.select("doc_id", row_key().alias("row_key")).join(
            leaks, "row_key", "left"
        )
        return rows.select(
            "doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
            "similarity",
        )

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Keep the rows that hold no item, with all their columns. No document is shuffled."""
        for shard, held in enumerate(self._held_by_shard(benchmark)):
            docs = (write_table(docs, "searched") if shard else docs).filter(
                F.size(held) == 0
            )
        return docs

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        found = []
        for held in self._held_by_shard(benchmark):
            rows = docs.select("doc_id", "text", held.alias("held"))
            rows = rows.select("*", inline_outer("held"))
            rows = rows.filter(col("similarity").isNotNull()).withColumn(
                "row_key", row_key()
            )
            found.append(write_table(rows.drop("text", "held"), "passages"))
        return reduce(DataFrame.union, found)

    def _held_by_shard(self, benchmark: DataFrame) -> Iterator[Column]:
        """Index one shard after another, and yield the passages that ``text`` holds of it."""
        items = benchmark.select(
            col("item_id").cast("long"), readable("text").alias("text")
        )
        items = items.distinct()
        total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
        shards = math.ceil(total_bytes / self.shard_bytes)
        for shard in range(shards):
            chosen = items.filter(
                pmod(xxhash64("item_id", "text"), lit(shards)) == shard
            )
            index = ItemIndex(chosen.collect(), self.likeness, self.radius)
            yield map_texts(index.passages, "text", _PASSAGES)


class ItemIndex:
    """The window fingerprints and shingle counts of some ``(item_id, text)`` items."""

    def __init__(self, items: list[tuple[int, str]], likeness: Likeness, radius: int):
        self._likeness = likeness
        self._ids = [item_id for item_id, _ in items]
        words = bare_words(pa.array([text for _, text in items], pa.string()))
        shingles = words.ngrams(likeness.shingle_words)
        self._lengths = words.sizes
        self._bags = [np.unique(own, return_counts=True) for own in _rows(shingles)]

        windows = defaultdict(list)
        for item, (own, shingle_count) in enumerate(zip(_rows(words), shingles.sizes)):
            if shingle_count:
                size = _ladder_size(_unbroken_words(shingle_count, likeness))
                _, prints = next(window_fingerprints(own, [size]))
                windows[size].append(
                    (prints, np.full(len(prints), item), np.arange(len(prints)))
                )
        self._windows = {}
        for size, parts in windows.items():
            prints, owners, shifts = map(np.concatenate, zip(*parts))
            self._windows[size] = HammingIndex(prints, radius), owners, shifts

    def passages(self, texts: pa.Array) -> pa.Array:
        """List, for each text, its best passage for every item that it holds."""
        words = bare_words(texts)
        shingles = words.ngrams(self._likeness.shingle_words)
        best = [{} for _ in range(len(texts))]
        for text, item, first, last, span in self._candidates(words):
            count = max(span - self._likeness.shingle_words + 1, 0)
            own = shingles.hashes[shingles.offsets[text] : shingles.offsets[text + 1]]
            similarity, step = self._most_alike(item, own[first : last + count], count)
            if similarity >= self._likeness.threshold:
                passage = similarity, -(first + step), first + step + span
                best[text][item] = max(best[text].get(item, ()), passage)
        listed = [
            [
                (self._ids[item], score, -back, end)
                for item, (score, back, end) in found.items()
            ]
            for found in best
        ]
        return pa.array(listed, pa.list_(_PASSAGE))

    def _candidates(self, words: Sequences) -> Iterator[list[int]]:
        """Yield text, item, first and last start, and length of the passages at a close window.

        Added, missing and moved words shift the best passage from where the window aligns the
        item, so every passage that covers the window is among them.
        """
        sizes, lengths = list(self._windows), words.sizes
        for base in range(0, len(words.hashes) if sizes else 0, _STRIP_WORDS):
            strip = words.hashes[base : base + _STRIP_WORDS + max(sizes) - 1]
            for size, prints in window_fingerprints(strip, sizes):
                index, owners, shifts = self._windows[size]
                places, stored = index.search(prints[:_STRIP_WORDS])
                if len(places):
                    text = np.searchsorted(words.offsets, base + places, "right") - 1
                    item = owners[stored]
                    span = np.minimum(self._lengths[item], lengths[text])
                    start = base + places - words.offsets[text] - shifts[stored]
                    reach = self._lengths[item] - size
                    first, last = np.clip(
                        [start - reach, start + reach], 0, lengths[text] - span
                    )
                    aligned = np.column_stack([text, item, first, last, span])
                    yield from set(map(tuple, aligned.tolist()))

    def _most_alike(
        self, item: int, stretch: np.ndarray, count: int
    ) -> tuple[float, int]:
        """Return the best similarity of any ``count`` shingles in a row, and their first place."""
        shingles, counts = self._bags[item]
        slots = np.searchsorted(shingles[:-1], stretch)
        places = np.flatnonzero(shingles[slots] == stretch)
        if not len(places):
            return 0.0, 0
        places = places[np.argsort(slots[places], kind="stable")]
        slots = slots[places]
        # A shingle counts for the starts from which earlier copies have not used up the item's.
        earlier = np.arange(len(places)) - counts[slots]
        spent = np.where(
            earlier >= np.searchsorted(slots, slots), places[earlier.clip(0)], -1
        )
        opens = np.bincount(
            np.maximum(spent, places - count) + 1, minlength=len(stretch) + 1
        )
        closes = np.bincount(places + 1, minlength=len(stretch) + 1)
        by_start = np.cumsum(opens - closes)[: len(stretch) - count + 1]
        common = int(by_start.max())
        return common / (int(counts.sum()) + count - common), int(by_start.argmax())


def _unbroken_words(shingle_count: int, likeness: Likeness) -> int:
    """Return how many of an item's words in a row a passage keeps if it reaches the threshold.

    Each edit inside the passage adds the foreign shingles that span it. That bounds the number of
    edits, and the shingles in common lie in the runs between them.
    """
    seam = likeness.shingle_words - 1
    run = shingle_count
    for edits in range(shingle_count):
        common = math.ceil(likeness.threshold * (shingle_count + edits * seam) - 1e-9)
        if common + edits * seam > shingle_count:
            break
        run = min(run, math.ceil(common / (edits + 1)))
    return run + seam


def _rows(sequences: Sequences) -> list[np.ndarray]:
    return np.split(sequences.hashes, sequences.offsets[1:])[:-1]


def _ladder_size(at_most: int) -> int:
    """Return the largest rung up to a size. Rungs are odd, so that no vote is tied."""
    size = 1
    while (larger := max(size + 2, int(size * _LADDER_RATIO) | 1)) <= at_most:
        size = larger
    return size
