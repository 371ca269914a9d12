"""Minimum covariance determinant (MCD) of a block of points (Rousseeuw and Van Driessen, 1999)."""

from statistics import NormalDist

import numpy as np

_NUM_STARTS = 20
_NUM_BEST_CANDIDATES = 3
INLIER_QUANTILE = 0.975


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_dist(dof).inv_cdf(probability) ** 3


def consistency_factor(fraction: float, num_features: int) -> float:
    """Return the covariance correction for a Gaussian truncated to its central ``fraction``."""
    cutoff = chi_square_quantile(fraction, num_features)
    return fraction / _wilson_hilferty_dist(num_features + 2).cdf(
        (cutoff / (num_features + 2)) ** (1 / 3)
    )


def whitening(covariance: np.ndarray, min_spreads: np.ndarray) -> np.ndarray:
    """Return the lower triangular whitening matrix that makes Mahalanobis distances Euclidean.

    ``min_spreads`` are per-feature standard deviations that regularise the diagonal. They keep the
    matrix finite when a feature is nearly constant, such as a count that is usually 0.
    """
    return np.linalg.inv(np.linalg.cholesky(covariance + np.diag(min_spreads**2)))


def mcd_inliers(points: np.ndarray, min_spreads: np.ndarray) -> np.ndarray:
    """Fit the half of the points with the smallest covariance determinant and return all inliers.

    Small random subsets each get two concentration steps (C-steps), and the best candidates are
    iterated to convergence. The result does not depend on the order of the points.
    """
    points = points[np.lexsort(points.T)]
    num_points, num_features = points.shape
    support_size = min((num_points + num_features + 1) // 2, num_points)

    def squared_distances(subset: np.ndarray, factor: float = 1.0) -> np.ndarray:
        matrix = whitening(factor * np.cov(subset.T, bias=True), min_spreads)
        return np.square((points - subset.mean(axis=0)) @ matrix.T).sum(axis=1)

    def c_step(subset: np.ndarray) -> np.ndarray:
        return points[
            np.argpartition(squared_distances(subset), support_size - 1)[:support_size]
        ]

    def log_volume(subset: np.ndarray) -> float:
        return -np.log(
            whitening(np.cov(subset.T, bias=True), min_spreads).diagonal()
        ).sum()

    def run_to_convergence(subset: np.ndarray) -> np.ndarray:
        while log_volume(next_subset := c_step(subset)) < log_volume(subset) - 1e-6:
            subset = next_subset
        return subset

    initial_indices = np.random.default_rng(0).integers(
        num_points, size=(_NUM_STARTS, num_features + 1)
    )
    candidates = sorted(
        (c_step(c_step(points[idx])) for idx in initial_indices), key=log_volume
    )
    best_subset = min(
        map(run_to_convergence, candidates[:_NUM_BEST_CANDIDATES]), key=log_volume
    )
    factor = consistency_factor(
        min(support_size / num_points, INLIER_QUANTILE), num_features
    )
    return points[
        squared_distances(best_subset, factor)
        <= chi_square_quantile(INLIER_QUANTILE, num_features)
    ]


def _wilson_hilferty_dist(dof: int) -> NormalDist:
    """Return the normal approximation to ``(X / dof) ** (1 / 3)`` for a chi-square variable X."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)
