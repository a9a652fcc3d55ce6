"""Test multi-probe LSH search against brute-force nearest neighbours."""

import math

import numpy as np
import pytest

from tallymart.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    measure_recall,
    probing_order,
    search,
)
from tallymart.llm.queries import nearest_vectors
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def test_sample_search_has_high_recall_and_exact_scores(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    scores = cosine_similarities(np.array([row.embedding for row in rows]))
    queries = range(0, len(rows), 50)
    expected = {
        (query, neighbour)
        for query in queries
        for neighbour in np.argsort(-scores[query])[:5]
    }
    results = rows_of(nearest_vectors(spark, sample_dir))
    assert [row[:2] for row in results] == [
        (query, n + 1) for query in queries for n in range(5)
    ]
    assert all(
        abs(score - scores[query, neighbour]) < 1e-12
        for query, _, neighbour, score in results
    )
    assert len(
        expected & {(query, neighbour) for query, _, neighbour, _ in results}
    ) >= 0.9 * len(expected)


def test_sharded_search_of_clustered_vectors_has_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (2000, 32)
    )
    vectors = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    queries = vectors.filter("vec_id % 25 = 0")
    index = build_index(vectors)
    results = search(index, queries, shard_rows=700, block_queries=50)
    assert index.sample_recall >= 0.97
    assert measure_recall(results, find_exact_neighbours(vectors, queries)) >= 0.9

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    buckets = index.family.buckets(unit_vectors)
    candidate_masks = [
        np.isin(buckets, index.family.probed_buckets(u)).any(axis=1)
        for u in unit_vectors[::100]
    ]
    assert np.mean(candidate_masks) < 0.1


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    rows = [(0, [1.0, 0.0]), (4, [2.0, 2.0]), (2, [1e300, 1e300]), (2, [1e300, 1e300])]
    rows += [(3, [1.0, 1.0]), (5, [-1e-300]), (None, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)]),
        "buckets",
    )
    results = rows_of(
        search(build_index(vectors), vectors.filter("vec_id = 0 or vec_id > 9"))
    )
    assert [row[:2] for row in results] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert [row[2] for row in results if row[2] != 2] == [3, 4, 5]
    assert [row[3] for row in results] == pytest.approx([0.5**0.5] * 3 + [-1])


def test_empty_index_returns_no_results(spark):
    queries = make_df(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])])
    assert (
        search(build_index(make_df(spark, VECTORS_SCHEMA, [])), queries).collect() == []
    )


def test_probes_start_at_query_bucket_and_never_perturb_a_hash_in_both_directions():
    probes = probing_order(3, 100)
    assert [np.flatnonzero(probe).tolist() for probe in probes[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len({tuple(probe) for probe in probes}) == len(probes) == 3**3
    assert not (probes & probes[:, ::-1]).any()
