"""BagMinHash signatures (Ertl, 2018), vectorised over a batch of bags.

Weights are integer levels 1, 2, 3, ... Each element has a unit-rate Poisson process at each level,
and each point is assigned to a random signature slot. A slot keeps its earliest point among the
levels up to each element's weight, so two bags match on a slot with a probability equal to
their weighted Jaccard similarity.

The processes form a hierarchy. An element's levels are grouped into the intervals (0, 1], (1, 2],
(2, 4], ..., each a single process with a rate equal to its width. A point's level is chosen by
bisecting its interval, one random bit at a time. Intervals above the weight are skipped, and a
process stops once it passes the signature's latest point. A weight of w thus needs log w processes.
"""

import numpy as np

from epiledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)
from epiledger.llm.words import Bags

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(bags: Bags, slots: int) -> np.ndarray:
    """Return one signature per bag, with a 32-bit tag identifying each slot's earliest point."""
    # Points pack the time into the high bits and the tag into the low bits, so they sort by time.
    min_points = np.full((len(bags.offsets) - 1, slots), _EMPTY_SLOT, np.uint64)
    bag_idx, seed, width, residual_weight = _init_weight_levels(bags)
    elapsed = np.zeros(len(seed), np.float32)
    num_draws = 0
    while len(seed):
        steps = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        num_draws += len(steps)
        time_hash = mix64(seed + steps[:, None] * GOLDEN_GAMMA)
        slot_hash = mix64(time_hash)
        times = elapsed + np.cumsum(
            _sample_exponential(time_hash >> _HALF_BITS) / width.astype(np.float32),
            axis=0,
        )
        points = (
            times.view(np.uint32).astype(np.uint64) << _HALF_BITS
            | time_hash & _LOW_HALF_MASK
        )
        last_points, elapsed = points[-1].copy(), times[-1]
        points[(slot_hash & (width - np.uint64(1))) >= residual_weight] = _EMPTY_SLOT
        slot = ((slot_hash >> _HALF_BITS) * np.uint64(slots) >> _HALF_BITS).view(
            np.int64
        )
        np.minimum.at(
            min_points.ravel(), (bag_idx * slots + slot).ravel(), points.ravel()
        )

        active = np.flatnonzero(last_points < min_points.max(axis=1)[bag_idx])
        bag_idx, seed, width, residual_weight, elapsed = (
            state[active] for state in (bag_idx, seed, width, residual_weight, elapsed)
        )
    return min_points.astype(np.uint32)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into equal LSH bands and hash each band with its index to a bucket key."""
    bands = signatures.reshape(len(signatures), num_bands, -1).astype(np.uint64)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _init_weight_levels(bags: Bags) -> tuple[np.ndarray, ...]:
    """Return each process's bag index, seed, interval width and weight above its lower bound."""
    interval_counts = np.frexp(bags.counts - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(interval_counts)), interval_counts)
    interval_idx = concat_ranges(0, interval_counts).view(np.uint64)
    lower_bound = (np.uint64(1) << interval_idx) >> np.uint64(1)
    return (
        offsets_to_row_indices(bags.offsets)[element_idx],
        mix64(bags.hashes[element_idx] + interval_idx),
        np.maximum(lower_bound, np.uint64(1)),
        bags.counts[element_idx].astype(np.uint64) - lower_bound,
    )


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    uniform = (random_bits.view(np.int64) + 0.5) * 2.0**-32
    return -np.log(uniform).astype(np.float32)
