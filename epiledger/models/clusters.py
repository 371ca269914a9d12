"""K-means clustering of locations by case curve shape.

MLlib's k-means is seeded per partition, so its clusters depend on how the input is partitioned.
Here initialization depends only on the data. Multiple runs are trained together: each centroid
selection and each iteration is a single aggregation over all curves, shared by all runs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    log,
    min_by,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)

from epiledger.feeds import CODE
from epiledger.models.curves import case_curves, curve_matrix
from epiledger.operators.shaping import align_to_schema
from epiledger.session import register_module_by_value
from epiledger.warehouse.store import open_store

register_module_by_value(__name__)

_OUTPUT_SCHEMA = {
    CODE: "string",
    "cluster_id": "int",
    "cluster_size": "bigint",
    "distance": "double",
}


def curve_clusters(spark: SparkSession, store: str, clusters: int = 5) -> DataFrame:
    """Cluster locations by the shape of their case curves to reveal regional wave patterns."""
    return cluster_curves(case_curves(open_store(spark, store).cases()), clusters)


def cluster_curves(
    curves: DataFrame,
    num_clusters: int,
    min_stable_fraction: float = 0.99,
    num_runs: int = 10,
) -> DataFrame:
    """Return each curve's cluster ID, cluster size and distance to the cluster mean.

    Iterates until at least ``min_stable_fraction`` of the curves keep their assignment in the run
    with the lowest inertia, which k-means is guaranteed to reach. Returns fewer than
    ``num_clusters`` clusters only if there are fewer distinct curves.
    """
    centroids = _init_centroids(curves, num_clusters, num_runs)
    if not centroids.size:
        return align_to_schema(curves, _OUTPUT_SCHEMA)
    means, sizes, _ = _kmeans_step(curves, centroids, centroids)
    while True:
        next_means, next_sizes, stable_counts = _kmeans_step(curves, means, centroids)
        # Maximizing the between-cluster sum of squares minimizes the within-cluster one (inertia).
        between_ss = np.sum(sizes[..., None] * means**2, axis=(1, 2)) * sizes.all(
            axis=1
        )
        best = np.argmax(between_ss >= between_ss.max() * (1 - 1e-12))
        if stable_counts[best] >= min_stable_fraction * sizes[best].sum():
            break
        centroids, means, sizes = means, next_means, next_sizes

    @arrow_udf("cluster_id bigint, cluster_size bigint, distance double")
    def assign_clusters(batch: pa.Array) -> pa.Array:
        vectors = curve_matrix(batch)
        labels = _squared_distances(vectors, centroids[best]).argmin(axis=1)
        arrays = [
            labels,
            sizes[best, labels],
            np.linalg.norm(vectors - means[best, labels], axis=1),
        ]
        return pa.StructArray.from_arrays(arrays, list(_OUTPUT_SCHEMA)[1:])

    return align_to_schema(
        curves.withColumn("found", assign_clusters("curve")).select(CODE, "found.*"),
        _OUTPUT_SCHEMA,
    )


def _init_centroids(curves: DataFrame, num_clusters: int, num_runs: int) -> np.ndarray:
    """Return k-means++ initial centroids as an array of shape (runs, clusters, weeks).

    Uses deterministic weighted sampling: each curve gets a hash-based exponential key, divided by
    its squared distance to the nearest chosen centroid. The smallest key gives the next centroid.
    """
    centroids = []
    while len(centroids) < num_clusters:

        @arrow_udf("array<double>")
        def sampling_weights(batch: pa.Array) -> pa.Array:
            vectors = curve_matrix(batch)
            distances = [_squared_distances(vectors, seeds) for seeds in centroids]
            min_distances = np.min(
                distances or [np.ones((len(batch), num_runs))], axis=0
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_runs
            return pa.ListArray.from_arrays(offsets, min_distances.ravel())

        uniform = (
            pmod(xxhash64(CODE, "attempt", lit(len(centroids))), lit(2**52)) + 0.5
        ) / 2**52
        sampled = (
            curves.select(
                "*",
                posexplode_outer(sampling_weights("curve")).alias("attempt", "weight"),
            )
            .filter("weight > 0")
            .groupBy("attempt")
            .agg(min_by("curve", struct(-log(uniform) / col("weight"), CODE)))
            .collect()
        )
        if not sampled:
            break
        centroids.append(np.array([curve for _, curve in sorted(sampled)]))
    return np.stack(centroids, axis=1) if centroids else np.empty(0)


def _kmeans_step(
    curves: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one iteration; return each run's cluster means, sizes and unchanged assignment count."""
    num_runs, num_clusters, num_weeks = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_runs, num_clusters, num_weeks + 2))
        for batch in batches:
            vectors = curve_matrix(batch["curve"])
            for run_sums, current, previous in zip(sums, centroids, previous_centroids):
                labels = _squared_distances(vectors, current).argmin(axis=1)
                is_stable = labels == _squared_distances(vectors, previous).argmin(
                    axis=1
                )
                stats = np.column_stack([vectors, np.ones(len(vectors)), is_stable])
                run_sums += (labels == np.arange(num_clusters)[:, None]) @ stats
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    cell_sums = (
        curves.mapInArrow(compute_partial_sums, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
    )
    totals = np.reshape(
        [total for _, total in sorted(cell_sums.collect())],
        (num_runs, num_clusters, -1),
    )
    sizes = totals[..., -2:-1]
    means = np.divide(totals[..., :-2], sizes, out=centroids.copy(), where=sizes > 0)
    return means, sizes[..., 0].astype(np.int64), totals[..., -1].sum(axis=1)


def _squared_distances(curves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.sum((curves - centroid) ** 2, axis=1) for centroid in centroids]
    )
