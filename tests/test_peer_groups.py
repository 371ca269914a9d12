"""Test nearest peers and clustering against exact pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from epiledger.models.clusters import cluster_curves, curve_clusters
from epiledger.models.peers import approx_similar_curves, nearest_peers
from tests.comparing import assert_tables_equal, run_sql
from tests.conftest import sample_data_dir


def exact_curves(data_dir) -> pd.DataFrame:
    query = """
        SELECT state_code, date_trunc('week', report_date) AS week, sum(new_cases) AS cases
        FROM stored_cases WHERE state_code != 'US' GROUP BY ALL
    """
    weekly_cases = (
        run_sql(data_dir, query).to_pandas().set_index(["state_code", "week"]).unstack()
    )
    weekly_cases = weekly_cases.fillna(0)[weekly_cases.sum(axis=1) > 0]
    return weekly_cases.div(weekly_cases.sum(axis=1), axis=0)


def curves_to_df(spark, curves: pd.DataFrame):
    rows = list(zip(curves.index, curves.to_numpy().tolist()))
    return spark.createDataFrame(rows, "state_code string, curve array<double>")


def check_peers_and_get_recall(peers, curves: pd.DataFrame) -> float:
    """Assert that peer counts, ranks and distances are correct, and return the recall."""
    peers = peers.toPandas().sort_values(["state_code", "distance", "peer_code"])
    k = min(5, len(curves) - 1)
    assert peers.position.tolist() == list(range(1, k + 1)) * len(curves)
    hits = 0
    for code, state_peers in peers.groupby("state_code"):
        distances = np.sqrt(((curves - curves.loc[code]) ** 2).sum(axis=1)).drop(code)
        assert state_peers.peer_code.is_unique
        assert state_peers.distance.tolist() == pytest.approx(
            distances[state_peers.peer_code].tolist()
        )
        hits += (state_peers.distance <= distances.nsmallest(k).max() + 1e-12).sum()
    return hits / len(peers)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_peers_within_one_bucket_are_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        check_peers_and_get_recall(
            approx_similar_curves(spark, data_dir), exact_curves(data_dir)
        )
        == 1
    )


def test_peer_recall_is_high_for_1000_locations(spark):
    data_dir = sample_data_dir("sf0.1")
    assert (
        check_peers_and_get_recall(
            approx_similar_curves(spark, data_dir), exact_curves(data_dir)
        )
        >= 0.95
    )


def test_peers_include_all_other_locations_when_fewer_than_k(spark):
    curves = pd.DataFrame([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]], index=["A", "B", "C"])
    assert (
        check_peers_and_get_recall(
            nearest_peers(curves_to_df(spark, curves), 5), curves
        )
        == 1
    )
    assert nearest_peers(curves_to_df(spark, curves[:1]), 5).isEmpty()


def test_peer_recall_is_high_across_buckets_with_duplicate_curves(spark):
    rng = np.random.default_rng(0)
    peaks = rng.uniform(0, 30, (900, 1))
    counts = rng.poisson(1 + 200 * np.exp(-(((np.arange(30) - peaks) / 3) ** 2)))
    counts[:300] = counts[0]
    curves = pd.DataFrame(counts / counts.sum(axis=1, keepdims=True)).rename(index=str)
    assert (
        check_peers_and_get_recall(
            nearest_peers(curves_to_df(spark, curves), 5), curves
        )
        >= 0.93
    )


def test_clusters_are_compact_and_converged_with_correct_metrics(spark, medium_dir):
    curves = exact_curves(medium_dir)
    assignments = (
        curve_clusters(spark, medium_dir)
        .toPandas()
        .set_index("state_code")
        .loc[curves.index]
    )
    centroids = curves.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        curves.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert assignments.cluster_size.equals(
        assignments.cluster_id.map(assignments.cluster_id.value_counts())
    )
    assert np.allclose(
        assignments.distance, np.choose(assignments.cluster_id, distances.T)
    )
    assert np.mean(distances.argmin(axis=1) == assignments.cluster_id) >= 0.99
    assert np.sum(assignments.distance**2) <= 0.6 * np.sum(
        (curves - curves.mean()).to_numpy() ** 2
    )


def test_clusters_are_independent_of_input_order_and_partitioning(spark):
    curves = pd.DataFrame(np.random.default_rng(0).dirichlet([0.2] * 5, 800)).rename(
        index=str
    )
    reordered_df = curves_to_df(spark, curves[::-1]).repartition(3)
    assert_tables_equal(
        cluster_curves(reordered_df, 5), cluster_curves(curves_to_df(spark, curves), 5)
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_each_distinct_curve_gets_its_own_cluster_up_to_k(spark, different):
    shares = [0.0] * 40 + [n / 1000 for n in range(different)]
    curves = pd.DataFrame([[share, 1 - share] for share in shares]).rename(index=str)
    assignments = cluster_curves(curves_to_df(spark, curves), 5).toPandas()
    assert set(assignments.cluster_id) == set(range(different))
    assert assignments.distance.max() == pytest.approx(0)


def test_single_outlier_seeds_its_own_cluster(spark):
    shares = [*np.random.default_rng(0).uniform(0, 1e-4, 5000), 1.0]
    curves = pd.DataFrame([[share, 1 - share] for share in shares]).rename(index=str)
    assert (
        cluster_curves(curves_to_df(spark, curves), 2).where("cluster_size = 1").count()
        == 1
    )
