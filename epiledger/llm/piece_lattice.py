"""Segment text by dynamic programming over the lattice of all matching subword pieces."""

import sys

import numpy as np

from epiledger.llm.arrays import sizes_to_offsets, run_starts
from epiledger.llm.piece_merges import MergeHistories, CachedPairChecker
from epiledger.llm.piece_model import PieceModel
from epiledger.llm.suffix_array import occurrences

BOUNDARY = sys.maxunicode + 1
NO_PIECE = -1


class Segmenter:
    """Selects the last piece of the best segmentation ending at each position.

    For a unigram model, this is the edge with the highest cumulative score (Viterbi). For BPE, it
    is the unique edge whose piece does not merge with the preceding piece. The lattice splits
    into independent spans at positions that no edge crosses, and edge relaxation is vectorized
    across all spans, one position at a time.
    """

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        self._lengths = np.append(model.lengths, 1).astype(np.int32)
        self._usable = np.arange(len(model.pieces), dtype=np.int32)
        self._stay_apart = None
        if model.is_bpe:
            histories = MergeHistories(model.pieces, model.scores)
            self._usable = self._usable[histories.can_form]
            self._stay_apart = CachedPairChecker(histories)
        self._alphabet = np.unique(model.code_points[model.lengths == 1, 0])
        valid_mask = np.arange(model.code_points.shape[1]) < model.lengths[:, None]
        self._patterns = (self._symbols(model.code_points) * valid_mask)[self._usable]

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and the id of each piece, in order.

        Each out-of-vocabulary character, such as ``BOUNDARY``, yields a separate ``NO_PIECE``.
        """
        starts, pieces = occurrences(self._symbols(code_points), self._patterns)
        pieces = self._usable[pieces]
        ends = starts + self._lengths[pieces]
        cut_points = _find_cut_points(starts, ends, len(code_points))
        last_pieces = self._relax(
            *_sorted_by_depth(ends, pieces, cut_points), len(code_points)
        )

        is_end = np.zeros(len(last_pieces), bool)
        span_starts = cut_points[:-1]
        positions = cut_points[1:]
        while len(positions):
            is_end[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
            span_starts, positions = (
                span_starts[positions > span_starts],
                positions[positions > span_starts],
            )
        return np.flatnonzero(is_end) - 1, last_pieces[is_end]

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        symbol_ids = np.zeros(BOUNDARY + 1, np.int32)
        symbol_ids[self._alphabet] = np.arange(1, len(self._alphabet) + 1)
        return symbol_ids[code_points]

    def _relax(
        self,
        all_ends: np.ndarray,
        all_pieces: np.ndarray,
        depth_offsets: np.ndarray,
        size: int,
    ) -> np.ndarray:
        last_pieces = np.full(size + 1, NO_PIECE, np.int32)
        best_scores = np.zeros(size + 1)
        for depth in range(1, len(depth_offsets) - 1):
            depth_slice = slice(depth_offsets[depth], depth_offsets[depth + 1])
            ends = all_ends[depth_slice]
            pieces = all_pieces[depth_slice]
            lengths = self._lengths[pieces]
            starts = ends - lengths
            has_predecessor = lengths < depth
            if self._stay_apart:
                selected = ~has_predecessor
                selected[has_predecessor] = self._stay_apart(
                    last_pieces[starts[has_predecessor]], pieces[has_predecessor]
                )
            else:
                scores = best_scores[starts] * has_predecessor + self._scores[pieces]
                selected = np.lexsort((starts, -scores, ends))[run_starts(ends)]
                best_scores[ends[selected]] = scores[selected]
            last_pieces[ends[selected]] = pieces[selected]
        return last_pieces


def _find_cut_points(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the positions from 0 to ``size`` that no edge crosses."""
    max_ends = np.zeros(size + 1, ends.dtype)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(size + 1))


def _sorted_by_depth(
    ends: np.ndarray, pieces: np.ndarray, cut_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edges sorted by depth (end position within the span), and each depth's offset."""
    depths = np.append(
        0,
        np.arange(1, cut_points[-1] + 1)
        - np.repeat(cut_points[:-1], np.diff(cut_points)),
    )
    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    ranks = np.empty_like(depth_order)
    ranks[depth_order] = np.arange(len(depth_order)) << 32
    sort_keys = ranks[ends]
    sort_keys |= pieces
    sort_keys.sort()
    depth_offsets = np.searchsorted(
        sort_keys, sizes_to_offsets(np.bincount(depths)) << 32
    )
    return depth_order[sort_keys >> 32], sort_keys.astype(np.int32), depth_offsets
