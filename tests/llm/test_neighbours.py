"""Tests for cross-polytope LSH and for nearest-neighbour search against a brute-force baseline."""

from functools import reduce

import numpy as np
import pytest

from tenderlake.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tenderlake.llm.neighbours import SearchSettings, nearest_neighbours
from tenderlake.llm.queries import nearest_embeddings
from tests.awkward_data import read_rows
from tests.comparing import assert_same_rows


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<double>, bucket string",
    )


def find_exact_neighbours(ids, vectors, query_stride, k):
    ids, unit_vectors = np.array(ids), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    neighbours = {}
    for query_index in np.flatnonzero(ids % query_stride == 0):
        scores = np.where(
            ids == ids[query_index],
            -2,
            (unit_vectors * unit_vectors[query_index]).sum(axis=1),
        )
        neighbours |= {
            (ids[query_index], ids[i]): scores[i]
            for i in np.lexsort((ids, -scores))[:k]
        }
    return neighbours


def assert_recall(neighbours_df, ground_truth):
    scores = {(row.query_id, row.vec_id): row.score for row in neighbours_df.collect()}
    hits = scores.keys() & ground_truth.keys()
    assert len(scores) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        scores[pair] == pytest.approx(ground_truth[pair], abs=1e-12) for pair in hits
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


def test_probes_start_at_query_bucket_and_cover_all_buckets_in_stable_order():
    tables = CrossPolytopeTables(width=8, n_tables=3, bits=6)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    all_probes = tables.probes(vectors, 1_000)
    assert (all_probes[:, :, 0] == tables.buckets(vectors)).all()
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(3 * 64)).all()
    assert (tables.probes(vectors, 9) == all_probes[:, :, :9]).all()


def test_recall_on_stored_embeddings(spark, large_data):
    rows = read_rows(large_data, "embeddings")
    ground_truth = find_exact_neighbours(
        [row["vec_id"] for row in rows],
        np.array([row["embedding"] for row in rows]),
        50,
        5,
    )
    assert_recall(nearest_embeddings(spark, large_data), ground_truth)


def test_recall_generalises_beyond_tuning_sample_with_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=3_000)] + rng.normal(
        0, 0.4, (3_000, 24)
    )
    vectors[::3] = vectors[0]
    vectors[1::10] = vectors[1] + rng.normal(0, 0.01, (300, 24))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(
        n_tables=4, bucket_rows=16, block_rows=50, tuning_queries=100
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 7 = 0"), 5, settings
    )
    assert_recall(neighbours_df, find_exact_neighbours(range(3_000), vectors, 7, 5))


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [3.0, 0.0]),
        (2, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (3, [-1e-200]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 0.6), (0, 2, 2, 0.6), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 5
        ).count()
        == 0
    )
