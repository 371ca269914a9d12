"""Check which adjacent piece pairs byte-pair encoding (BPE) leaves unmerged.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). This reduces merging to selecting lattice edges.
"""

import numpy as np

from epiledger.llm.arrays import GOLDEN_GAMMA

_CACHE_BITS = 20


class MergeHistories:
    """Each piece's merge sequence: the cost of every merge and the first and last symbols before it."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        piece_to_idx = {piece: idx for idx, piece in enumerate(pieces)}
        piece_costs = dict(zip(pieces, (-scores).tolist()))
        shape = len(pieces), max(map(len, pieces))
        self.costs = np.full(shape, np.inf, np.float32)
        self.heads = np.zeros(shape, np.int32)
        self.tails = np.zeros(shape, np.int32)
        self.can_form = np.ones(len(pieces), bool)
        for idx, piece in enumerate(pieces):
            symbols = list(piece)
            for step in range(len(piece)):
                self.heads[idx, step] = piece_to_idx[symbols[0]]
                self.tails[idx, step] = piece_to_idx[symbols[-1]]
                costs = [
                    piece_costs.get(left + right, np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (min_cost := min(costs, default=np.inf)) == np.inf:
                    self.can_form[idx] = len(symbols) == 1
                    break
                pos = costs.index(min_cost)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
                self.costs[idx, step] = min_cost

        merges = sorted(
            (
                piece_to_idx[piece[:split]] << 32 | piece_to_idx[piece[split:]],
                piece_costs[piece],
            )
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in piece_to_idx and piece[split:] in piece_to_idx
        )
        pair_keys, costs = zip(*merges, (np.iinfo(np.int64).max, np.inf))
        self._pairs = np.array(pair_keys)
        self._pair_costs = np.array(costs, np.float32)

    def stay_apart(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs for which no merge crosses the piece boundary.

        Replays both pieces' merges, lowest cost first and leftmost on ties.
        """
        is_unmerged = np.zeros(len(lefts), bool)
        left_steps, right_steps = np.zeros((2, len(lefts)), np.intp)
        active = np.arange(len(lefts))
        while len(active):
            left = (lefts[active], left_steps[active])
            right = (rights[active], right_steps[active])
            pair_keys = self.tails[left].astype(np.int64) << 32 | self.heads[right]
            idx = np.searchsorted(self._pairs, pair_keys)
            boundary_costs = np.where(
                self._pairs[idx] == pair_keys, self._pair_costs[idx], np.inf
            )
            costs = np.stack([self.costs[left], boundary_costs, self.costs[right]])
            is_done = costs.min(axis=0) == np.inf
            next_merge = costs.argmin(axis=0)
            is_unmerged[active] = is_done
            left_steps[active] += next_merge == 0
            right_steps[active] += next_merge == 2
            active = active[~is_done & (next_merge != 1)]
        return is_unmerged


class CachedPairChecker:
    """Wraps ``stay_apart`` in a fixed-size cache, since a few pairs dominate typical text."""

    def __init__(self, histories: MergeHistories):
        self._histories = histories
        self._memo = np.full(1 << _CACHE_BITS, -1)

    def __call__(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        pair_keys = lefts.astype(np.int64) << 32 | rights
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            missing_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_unmerged = self._histories.stay_apart(
                missing_keys >> 32, missing_keys & 0xFFFFFFFF
            )
            self._memo[slots[misses]] = entries[misses] = (
                missing_keys << 1 | is_unmerged
            )[inverse]
        return (entries & 1).astype(bool)
