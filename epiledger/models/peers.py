"""Approximate nearest neighbour search on case curves, without an all-pairs comparison.

Curves are sorted by several random-hyperplane locality-sensitive hashes (LSH), so similar curves
end up close together. Each ordering is split into buckets by row count: the number of buckets
scales with the data, and duplicate curves cannot cause skew. Searching within buckets gives each
curve a candidate list. Curves on the same list are likely to be neighbours of each other too, so
the lists become the buckets of the next iteration, until few neighbours improve.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    bool_and,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from epiledger.feeds import CODE
from epiledger.models.curves import case_curves, curve_matrix
from epiledger.operators.ranking import top_per_group, with_position
from epiledger.session import register_module_by_value
from epiledger.storage import write_table
from epiledger.warehouse.store import open_store

register_module_by_value(__name__)
log = logging.getLogger(__name__)

_NUM_HYPERPLANES = 62
_CANDIDATE_FACTOR = 3


def approx_similar_curves(spark: SparkSession, store: str, count: int = 5) -> DataFrame:
    """Find each location's peers: its approximate nearest neighbours by case curve."""
    return nearest_peers(case_curves(open_store(spark, store).cases()), count)


def nearest_peers(
    curves: DataFrame,
    k: int,
    num_orderings: int = 8,
    bucket_size: int = 64,
    min_stable_fraction: float = 0.98,
) -> DataFrame:
    """Return ``k`` peers per curve, with their exact Euclidean distance and rank (``position``).

    Raising ``num_orderings`` or ``bucket_size`` improves initial recall at a proportional cost. The
    search stops once an iteration leaves at least ``min_stable_fraction`` of all peers unchanged.
    """
    num_candidates = _CANDIDATE_FACTOR * k
    buckets = _sorted_buckets(
        curves, num_orderings, max(bucket_size, num_candidates + 1)
    )
    candidates = _select_top_candidates(
        _nearest_in_buckets(buckets, curves, num_candidates), num_candidates
    )
    while True:
        members = array_append(collect_list("peer_code"), col(CODE))
        buckets = candidates.groupBy(CODE).agg(explode(members)).toDF("bucket", CODE)
        existing = candidates.drop("position").withColumn("is_new", lit(False))
        candidates = _select_top_candidates(
            existing.union(_nearest_in_buckets(buckets, curves, k)), num_candidates
        )
        peers = candidates.filter(col("position") <= k)
        new_fraction = peers.agg(avg(col("is_new").cast("int"))).first()[0] or 0.0
        log.info(
            "A pass over the shortlists improved %.1f%% of the peers.",
            100 * new_fraction,
        )
        if new_fraction <= 1 - min_stable_fraction:
            return peers.select(
                CODE, col("position").cast("bigint"), "peer_code", "distance"
            )


def _sorted_buckets(
    curves: DataFrame, num_orderings: int, bucket_size: int
) -> DataFrame:
    """Assign each curve to one ``bucket`` per LSH ordering, spreading remainder rows evenly."""
    week_stats = (
        curves.select(posexplode("curve")).groupBy("pos").agg(avg("col"), F.count("*"))
    )
    week_stats = sorted(week_stats.collect())
    mean = np.array([row[1] for row in week_stats])
    curve_count = week_stats[0][2] if week_stats else 1
    hyperplanes = np.random.default_rng(0).normal(
        size=(len(mean), num_orderings * _NUM_HYPERPLANES)
    )

    @arrow_udf("array<bigint>")
    def hash_curves(batch: pa.Array) -> pa.Array:
        is_above = ((curve_matrix(batch) - mean) @ hyperplanes > 0).reshape(
            -1, _NUM_HYPERPLANES
        )
        hashes = is_above @ (1 << np.arange(_NUM_HYPERPLANES))
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * num_orderings, hashes
        )

    hashed = curves.select(
        CODE, posexplode_outer(hash_curves("curve")).alias("ordering", "sides")
    )
    sort_keys = [col("ordering"), col("sides"), xxhash64("ordering", CODE), col(CODE)]
    buckets_per_ordering = max(curve_count // bucket_size, 1)
    bucket = expr(
        f"CAST(position AS decimal(19)) * {buckets_per_ordering} div {curve_count}"
    )
    return with_position(hashed, sort_keys, start=0).select(
        bucket.alias("bucket"), CODE
    )


def _nearest_in_buckets(buckets: DataFrame, curves: DataFrame, k: int) -> DataFrame:
    """Find each curve's ``k`` nearest neighbours within each of its buckets."""

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, vectors = batch["members"].flatten().flatten()
            sizes = batch["members"].value_lengths().to_numpy()
            for query_idx, peer_idx, distance in _nearest_rows(
                curve_matrix(vectors), sizes, k
            ):
                columns = {
                    CODE: codes.take(query_idx),
                    "peer_code": codes.take(peer_idx),
                    "distance": distance,
                }
                yield pa.record_batch(columns)

    return (
        buckets.join(curves, CODE)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct(CODE, "curve"))).alias("members"))
        .mapInArrow(search_buckets, f"{CODE} string, peer_code string, distance double")
        .withColumn("is_new", lit(True))
    )


def _nearest_rows(
    curves: np.ndarray, sizes: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, peer indices and distances, vectorized over buckets of equal size."""
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 1]):
        bucket_rows = offsets[sizes == size, None] + np.arange(size)
        for rows in np.array_split(
            bucket_rows, min(bucket_rows.size // 2048 + 1, len(bucket_rows))
        ):
            members = curves[rows] - curves[rows[:, :1]]
            distance_scores = np.sum(members**2, axis=2)[
                :, None
            ] / 2 - members @ members.swapaxes(1, 2)
            distance_scores[:, np.arange(size), np.arange(size)] = np.inf
            nearest = np.argsort(distance_scores, kind="stable")[
                ..., : min(k, size - 1)
            ]
            query_idx = np.repeat(rows, nearest.shape[2])
            peer_idx = (rows[:, :1, None] + nearest).ravel()
            yield query_idx, peer_idx, np.linalg.norm(
                curves[query_idx] - curves[peer_idx], axis=1
            )


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition(CODE)
        .groupBy(CODE, "peer_code")
        .agg(F.min("distance").alias("distance"), bool_and("is_new").alias("is_new"))
    )
    # Prefer existing candidates on ties, or duplicate curves would all pick the same few peers.
    top_k = top_per_group(
        deduplicated, [CODE], ["distance", "is_new", "peer_code"], k
    ).drop("place")
    ranked = top_per_group(top_k, [CODE], ["distance", "peer_code"], k)
    return write_table(ranked.withColumnRenamed("place", "position"), "shortlists")
