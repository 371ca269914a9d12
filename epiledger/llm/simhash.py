"""SimHash fingerprints of sliding windows, and multi-index search by Hamming distance."""

from collections.abc import Iterator, Sequence

import numpy as np

from epiledger.llm.arrays import sizes_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits, with the SimHash (bitwise majority) of every window.

    The 64 per-bit counters are packed into narrow lanes of uint64 prefix sums. Overflow carries
    into neighbouring lanes, but cancels out when the sums at a window's two ends are subtracted.
    """
    lane_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.unpackbits(hashes.view(np.uint8)).astype(lane_dtype, copy=False)
    packed_lanes = bits.view(np.uint64).reshape(len(hashes), 8 * lane_dtype.itemsize)
    prefix_sums = np.zeros((len(hashes) + 1, packed_lanes.shape[1]), np.uint64)
    np.cumsum(packed_lanes, axis=0, out=prefix_sums[1:])
    for size in window_sizes:
        if size <= len(hashes):
            bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(lane_dtype)
            yield size, np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query (Norouzi et al., 2012).

    Any matching pair differs by at most ``radius // 4`` bits in at least one of its four 16-bit
    blocks. Each block's table indexes a fingerprint under every value within that distance, so a
    query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            entries = (np.argsort(neighbours, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored indices of pairs within ``radius``; may contain duplicates."""
        matches = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            buckets = block[query_idx].astype(np.intp)
            starts = offsets[buckets]
            counts = offsets[buckets + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            stored_idx = entries[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[stored_idx])
                <= self.radius
            )
            matches.append((query_idx[is_match], stored_idx[is_match]))
        query_idx, stored_idx = zip(*matches)
        return np.concatenate(query_idx), np.concatenate(stored_idx)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
