"""Word, line and character statistics for text. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from epiledger.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    struct_array,
)
from epiledger.llm.words import (
    WHITESPACE_SPLIT_CLASSES,
    LINE_SPLIT_CLASSES,
    WHITE_SPACE,
    Sequences,
    TextBytes,
    byte_classes,
    map_texts,
)

_REPEAT_WINDOW = 8
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_CLASSES = byte_classes(WHITE_SPACE, *_CHARACTER_COUNTS.values(), default=255)
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``STATISTICS``, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any
    8-gram that occurs more than once in the text, including its first occurrence.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return map_texts(_compute_statistics, text, f"struct<{fields}>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text_bytes = TextBytes(texts)
    class_ids = text_bytes.classify(_CLASSES)
    word_starts, word_ends = text_bytes.runs(WHITESPACE_SPLIT_CLASSES)
    words = text_bytes.hashed(word_starts, word_ends)
    line_starts, line_ends = text_bytes.runs(LINE_SPLIT_CLASSES)
    has_word = np.searchsorted(word_starts, line_ends) > np.searchsorted(
        word_starts, line_starts
    )
    lines = text_bytes.hashed(line_starts[has_word], line_ends[has_word])
    whitespace_counts = row_sums(class_ids == 0, text_bytes.offsets) - 1
    counts = {
        "n_words": words.sizes,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_lines": lines.sizes,
        "n_dup_lines": lines.sizes - _count_distinct(lines),
        "n_repeat_words": _count_in_repeated_windows(words),
    }
    for class_id, name in enumerate(_CHARACTER_COUNTS, start=1):
        counts[name] = row_sums(class_ids == class_id, text_bytes.offsets)
    return struct_array(**{name: counts[name] for name in STATISTICS})


def _keys_by_text(sequences: Sequences) -> np.ndarray:
    return (
        sequences.hashes
        + offsets_to_row_indices(sequences.offsets).view(np.uint64) * GOLDEN_GAMMA
    )


def _count_distinct(sequences: Sequences) -> np.ndarray:
    _, first_indices = np.unique(_keys_by_text(sequences), return_index=True)
    return np.diff(np.searchsorted(np.sort(first_indices), sequences.offsets))


def _count_in_repeated_windows(words: Sequences) -> np.ndarray:
    ngrams = words.ngrams(_REPEAT_WINDOW)
    keys = _keys_by_text(ngrams)
    order = np.argsort(keys)
    counts = np.diff(run_starts(keys[order]), append=len(keys))
    repeated = np.sort(order[np.repeat(counts > 1, counts)])
    row_indices = offsets_to_row_indices(ngrams.offsets)[repeated]
    ngram_starts = repeated - ngrams.offsets[row_indices] + words.offsets[row_indices]
    newly_covered = np.minimum(
        np.diff(ngram_starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return row_sums(newly_covered, np.searchsorted(repeated, ngrams.offsets))
