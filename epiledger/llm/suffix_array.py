"""Multi-pattern search for short patterns using a suffix array."""

import numpy as np

from epiledger.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges


def occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text position and pattern index of every match.

    Symbols must be positive, and ``patterns`` has one zero-padded pattern per row. Suffixes are
    sorted a few symbols at a time, packed into one integer key. Each pattern narrows its suffix
    range by binary search, and only ranges still needed by a longer pattern are sorted further.
    """
    lengths = np.count_nonzero(patterns, axis=1)
    bits = max(int(text.max(initial=1)), int(patterns.max(initial=1))).bit_length()
    padded = np.append(text, np.zeros(patterns.shape[1], text.dtype))
    suffixes = np.arange(len(text), dtype=np.int32)
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(text))
    active, depth = np.arange(len(patterns)), 0
    while len(active):
        starts, first_indices, range_ids = np.unique(
            low[active], return_index=True, return_inverse=True
        )
        sizes = high[active[first_indices]] - starts
        offsets = sizes_to_offsets(sizes)
        indices = concat_ranges(starts, sizes)
        unsorted = suffixes[indices]
        next_depth = min(
            depth + (63 - len(starts).bit_length()) // bits, patterns.shape[1]
        )

        keys = offsets_to_row_indices(offsets)
        min_keys = range_ids
        max_keys = range_ids
        for position in range(depth, next_depth):
            symbols = patterns[active, position]
            keys = keys << bits | padded[position:][unsorted]
            min_keys = min_keys << bits | symbols
            max_keys = max_keys << bits | np.where(symbols, symbols, (1 << bits) - 1)
        order = np.argsort(keys)
        suffixes[indices], keys = unsorted[order], keys[order]

        shift = (starts - offsets[:-1])[range_ids]
        low[active] = shift + np.searchsorted(keys, min_keys)
        high[active] = shift + np.searchsorted(keys, max_keys, "right")
        depth = next_depth
        active = active[(lengths[active] > depth) & (low[active] < high[active])]
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(patterns)), high - low
    )
