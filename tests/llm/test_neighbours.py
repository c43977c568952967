"""Test nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from bidwright.llm import neighbours, queries, tiling
from bidwright.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from bidwright.llm.neighbours import NeighbourIndex, measure_recall
from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, get_sample_folder, read_sample_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(abs(matrix), 0.25)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(300, 10)))
    lsh = CrossPolytopeHash(10, 7, 2, seed=0)
    probes = lsh.buckets(vectors, 128)
    assert (probes[:, :, :1] == lsh.buckets(vectors)).all()
    assert (np.sort(probes.reshape(300, -1)) == np.arange(256)).all()
    perturbed = normalize_vectors(
        vectors + np.random.default_rng(1).normal(scale=0.05, size=vectors.shape)
    )
    assert (lsh.buckets(perturbed) == probes[:, :, :1]).mean() > 0.5


def test_query_meets_recall_target_with_exact_scores(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    matrix = normalize_vectors(np.array([row["embedding"] for row in rows]))
    cosines = {
        query_id: dict(zip(ids, matrix @ vector))
        for query_id, vector in zip(ids, matrix)
        if query_id % 50 == 0
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, scores in cosines.items()
        for vec_id in sorted(scores, key=scores.get)[-6:-1]
    }
    result = sorted(
        queries.nearest_embeddings(spark, get_sample_folder("sf0.1")).collect()
    )
    assert [row[:2] for row in result] == [
        (query_id, rank) for query_id in cosines for rank in range(1, 6)
    ]
    assert [row.score for row in result] == pytest.approx(
        [cosines[row[0]][row.vec_id] for row in result], abs=1e-14
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(ground_truth)


def test_meets_recall_target_with_unsampled_queries_and_dense_cluster(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(tiling, "TILE_ROWS", 300)
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[:1000] = vectors[0] + 0.05 * vectors[:1000]
    df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    index = NeighbourIndex(df, n_tables=6)
    queries_df = df.filter("vec_id % 5 = 0")
    assert (
        measure_recall(
            index.search(queries_df, sample_queries=100), index.exact_search(queries_df)
        )
        >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_insufficient_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 1)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *[
            (None, [1.0, 0.0]),
            (1, [-1e200, 0.0]),
            (1, [-1e200, 0.0]),
            (1, [5.0, 5.0]),
            (2, [1e-200]),
        ],
        *[(vec_id, [3.0, 4.0]) for vec_id in range(10, 30)],
    ]
    df = create_df(spark, rows, EMBEDDING_SCHEMA)
    queries_df = df.filter("vec_id IN (1, 2, 10, 29) OR vec_id >= 100")
    result = (
        NeighbourIndex(df, n_tables=1).search(queries_df, k=5, recall=0.1).collect()
    )
    expected = {
        1: (-0.6, range(10, 15)),
        2: (0.6, range(10, 15)),
        10: (1.0, range(11, 16)),
        29: (1.0, range(10, 15)),
    }
    assert_same_rows(
        result,
        [
            (query_id, *rank_and_id, score)
            for query_id, (score, vec_ids) in expected.items()
            for rank_and_id in enumerate(vec_ids, 1)
        ],
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(0, [1.0]), (1, [-2.0])], [(0, 1, 1, -1.0), (1, 1, 0, -1.0)])],
)
def test_index_with_fewer_than_k_vectors(spark, rows, expected):
    df = create_df(spark, rows, EMBEDDING_SCHEMA)
    assert_same_rows(NeighbourIndex(df, n_tables=1).search(df).collect(), expected)


def test_prunes_duplicate_vectors_consistently_with_and_without_broadcast(
    spark, either_size
):
    rows = [(vec_id, [1.0, float(vec_id % 2)]) for vec_id in range(100)]
    index = NeighbourIndex(
        create_df(spark, rows, "vec_id long, embedding array<float>"), n_tables=1
    )
    queries_df = create_df(
        spark, [(0, [2.0, 0.0]), (500, [3.0, 3.0])], EMBEDDING_SCHEMA
    )
    expected = [(0, 1, 2, 1.0), (0, 2, 4, 1.0), (500, 1, 1, 1.0), (500, 2, 3, 1.0)]
    assert_same_rows(index.search(queries_df, k=2).collect(), expected)


def test_empty_query_set_returns_no_rows(spark):
    index = NeighbourIndex(
        create_df(spark, [(0, [1.0]), (1, [-2.0])], EMBEDDING_SCHEMA), n_tables=1
    )
    assert index.search(create_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
