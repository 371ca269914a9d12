"""Vectorised 64-bit hashing of words, lines and n-grams over batches of texts, using NumPy."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from epiledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)

WHITE_SPACE = " \t\n\v\f\r"

# Sequences.bags packs a text's row index within its chunk and a hash into one integer sort key.
_HASH_BITS = np.uint64(50)
_ROW_INDEX_BITS = np.uint64(14)
_CHUNK_ROWS = 1 << int(_ROW_INDEX_BITS)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of whole texts up to ``max_bytes``. An oversized text gets its own chunk."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        count = int(np.clip(rows_within_limit, 1, _CHUNK_ROWS))
        yield texts.slice(start, count)
        start += count


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = 1 << 18,
) -> Column:
    """Apply a vectorised function to a text column in chunks, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_bytes))

    return map_chunks(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their byte offsets."""
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]


def byte_classes(*char_groups: str, default: int) -> bytes:
    """Build a translation table that maps the ASCII characters of the n-th group to class n."""
    table = bytearray([default] * 256)
    for class_id, characters in enumerate(char_groups):
        for byte in characters.encode("ascii"):
            table[byte] = class_id
    return bytes(table)


# A word is a run of bytes with the same nonzero class; class 0 marks delimiters.
WHITESPACE_SPLIT_CLASSES = byte_classes(WHITE_SPACE, default=1)
DROP_PUNCTUATION_CLASSES = byte_classes(WHITE_SPACE + string.punctuation, default=1)
SPLIT_PUNCTUATION_CLASSES = byte_classes(WHITE_SPACE, string.punctuation, default=2)
LINE_SPLIT_CLASSES = byte_classes("\n", default=1)


@dataclass(frozen=True)
class Bags:
    """A bag of words per text: distinct hashes in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Sequences:
    """The word or n-gram hashes of each text, in order of occurrence."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, n: int) -> "Sequences":
        """Hash every n-gram. Sequences shorter than ``n`` produce none."""
        count = max(len(self.hashes) - n + 1, 0)
        ngram_hashes = self.hashes[:count].copy()
        for step in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += self.hashes[step : step + count]
        sizes = np.maximum(self.sizes - n + 1, 0)
        return Sequences(
            mix64(ngram_hashes[concat_ranges(self.offsets[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )

    def padded(self, min_length: int) -> "Sequences":
        """Right-pad sequences shorter than ``min_length`` with zeros."""
        pad_sizes = np.maximum(min_length - self.sizes, 0)
        hashes = np.insert(self.hashes, np.repeat(self.offsets[1:], pad_sizes), 0)
        return Sequences(hashes, sizes_to_offsets(self.sizes + pad_sizes))

    def bags(self) -> Bags:
        row_indices = offsets_to_row_indices(self.offsets).astype(np.uint64)
        keys = np.sort(row_indices << _HASH_BITS | self.hashes >> _ROW_INDEX_BITS)
        first_indices = run_starts(keys)
        return Bags(
            keys[first_indices] << _ROW_INDEX_BITS,
            np.diff(first_indices, append=len(keys)),
            np.searchsorted(first_indices, self.offsets),
        )


class TextBytes:
    """A byte buffer for a chunk of texts, each newline-terminated so no word spans two texts."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.offsets = utf8_bytes(terminated)

    def classify(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def runs(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of same-class bytes, excluding class 0."""
        class_ids = self.classify(class_table)
        boundaries = run_starts(class_ids)
        nonzero_runs = np.flatnonzero(class_ids[boundaries])
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> Sequences:
        """Hash non-empty spans in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(1, n_tail_blocks)
        positions = np.repeat(starts[long_spans], n_tail_blocks) + 8 * block_indices
        tail_blocks = (
            blocks[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], n_tail_blocks) - positions, 8)
            ]
        )
        tail_blocks = mix64(tail_blocks + block_indices.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += row_sums(
            tail_blocks, sizes_to_offsets(n_tail_blocks), np.uint64
        )
        return Sequences(mix64(hashes), np.searchsorted(starts, self.offsets))


def hash_words(
    texts: pa.Array, class_table: bytes = WHITESPACE_SPLIT_CLASSES
) -> Sequences:
    """Lowercase each text and hash its words."""
    text_bytes = TextBytes(pc.utf8_lower(texts))
    return text_bytes.hashed(*text_bytes.runs(class_table))


def hash_alphanumeric_words(texts: pa.Array) -> Sequences:
    """Lowercase each text and hash its runs of letters and digits."""
    return hash_words(_normalize_separators(texts), DROP_PUNCTUATION_CLASSES)


def hash_words_and_stems(
    texts: pa.Array, min_stem_bytes: int = 4, max_stem_bytes: int = 12
) -> Sequences:
    """Hash each alphanumeric word and, separately, its prefixes in the given byte length range.

    The prefixes serve as stems, since a word's inflections and compounds share them.
    """
    text_bytes = TextBytes(pc.utf8_lower(_normalize_separators(texts)))
    starts, ends = text_bytes.runs(DROP_PUNCTUATION_CLASSES)
    counts = (
        np.clip(ends - starts, min_stem_bytes - 1, max_stem_bytes) - min_stem_bytes + 2
    )
    lengths = concat_ranges(min_stem_bytes - 1, counts)
    starts = np.repeat(starts, counts)
    is_word = lengths < min_stem_bytes
    spans = text_bytes.hashed(
        starts, np.where(is_word, np.repeat(ends, counts), starts + lengths)
    )
    return Sequences(spans.hashes + is_word, spans.offsets)


def _normalize_separators(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
