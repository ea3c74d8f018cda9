import math
import os

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_stored_rows, table, add_conflicting_columns
from tests.support import Tables, collect_sorted_rows
from touchline.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_squared_distances,
    l2_normalize,
)
from touchline.llm.neighbours import VectorIndex, nearest_embeddings
from touchline.llm.vector_scan import top_k_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        for rank, row in enumerate(top_k, 1):
            yield ids[query], rank, ids[row], scores[row]


def compute_recall(actual, expected):
    assert len(actual) == len(expected)
    retrieved = {
        (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in actual
    }
    return np.mean(
        [
            (query_id, neighbour_id, score) in retrieved
            for query_id, _, neighbour_id, score in expected
        ]
    )


@pytest.fixture(scope="module")
def skewed():
    """Return clustered vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    vectors += rng.normal(size=(3000, 12)) / 3
    vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    return list(enumerate(vectors.tolist()))


def test_split_lists_and_query_blocks_are_exact_and_pruning_preserves_recall(
    spark, skewed
):
    vectors_df = table(spark, VECTORS_SCHEMA, skewed)
    index = VectorIndex(vectors_df, list_rows=32, sample_rows=1000, shard_rows=400)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = list(brute_force_knn(skewed, 10))
    assert index.layout[1].max() > 1
    assert index.postings.where("size(lists) > 1").count() > 0
    assert (
        collect_sorted_rows(index.search(queries_df, 10, ratio=1e12, block_rows=60))
        == expected
    )
    assert (
        compute_recall(collect_sorted_rows(index.search(queries_df, 10)), expected)
        >= 0.9
    )


@pytest.mark.parametrize("seed", range(30))
def test_score_threshold_pruning_is_exact_with_ties_duplicate_ids_and_overlapping_lists(
    seed,
):
    rng, k = np.random.default_rng(seed), 1 + seed % 7
    ids = rng.integers(10 + 10 * seed, size=300)
    vectors = rng.integers(-3, 4, (300, 3)) / 10
    batch = pa.record_batch({"vec_id": ids, "embedding": vectors.tolist()})
    # As in a real index, identical vectors belong to the same inverted lists.
    _, vector_codes = np.unique(vectors, axis=0, return_inverse=True)
    list_masks = [
        np.isin(vector_codes, rng.choice(vector_codes, rng.integers(40)))
        for _ in range(25)
    ]
    probes = [(rng.permutation(20)[:12], np.flatnonzero(mask)) for mask in list_masks]
    actual = top_k_neighbours(batch[:20], batch, probes, 3, k)["best"].to_pylist()
    for query, neighbours in enumerate(actual):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        candidates = {
            row
            for query_rows, list_rows in probes
            if query in query_rows
            for row in list_rows
        }
        expected = {}
        for loss, vec_id in sorted((-scores[row], ids[row]) for row in candidates):
            expected.setdefault(vec_id, loss)
        expected.pop(ids[query], None)
        assert [(hit["vec_id"], hit["loss"]) for hit in neighbours] == list(
            expected.items()
        )[:k]


@pytest.mark.parametrize("kind, most", [("clustered", 0.1), ("stored", 1.0)])
def test_index_scores_fewer_pairs_than_brute_force(spark, kind, most):
    if kind == "stored":
        tables = Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
        rows = read_stored_rows(tables, "embeddings", "vec_id", "embedding")
    else:
        rng = np.random.default_rng(13)
        points = rng.normal(size=(100, 32))[rng.integers(100, size=12_000)]
        rows = list(
            enumerate(l2_normalize(points + rng.normal(size=points.shape) / 3).tolist())
        )
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    expected = list(brute_force_knn(rows, 20))
    index = VectorIndex(vectors_df)
    assert (
        compute_recall(
            collect_sorted_rows(index.search(vectors_df.where("vec_id % 20 = 0"), 20)),
            expected,
        )
        >= 0.9
    )
    assert 0 < index.pairs_scored.value < most * len(expected) / 20 * len(rows)


def test_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (1, [0.5, 0.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0, 7.0]),
        (None, [9.0, 9.0]),
        (20, None),
        (40, []),
        (60, [0.0, -0.0]),
        (80, [9.0, None]),
        (100, [9.0, math.nan]),
        (120, [math.inf, 1.0]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "lists shard score query_id"
    )
    result_df = VectorIndex(vectors_df).search(vectors_df.where("vec_id % 20 = 0"), 20)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    single_vector_df = table(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])])
    assert VectorIndex(single_vector_df).search(single_vector_df, 5).isEmpty()
    assert VectorIndex(single_vector_df.limit(0)).search(single_vector_df, 5).isEmpty()
    assert VectorIndex(single_vector_df).search(single_vector_df.limit(0), 5).isEmpty()


def test_lists_are_balanced_and_graph_routes_to_nearest_centroid():
    rng = np.random.default_rng(12)
    points = l2_normalize(
        rng.normal(size=(8000, 8)) + 4 * (np.arange(8000) % 2)[:, None]
    )
    graph = CentroidGraph(fit_balanced_centroids(points, 200))
    nearest = pairwise_squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * 40
    routes = [graph.route(point, 1.0).tolist() for point in points[:200]]
    assert (
        np.mean([route == [centroid_id] for route, centroid_id in zip(routes, nearest)])
        > 0.97
    )


def test_recall_on_stored_tables(spark, medium):
    expected = list(
        brute_force_knn(
            read_stored_rows(medium, "embeddings", "vec_id", "embedding"), 20
        )
    )
    result_df = nearest_embeddings(spark, medium.folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(collect_sorted_rows(result_df), expected) >= 0.9
