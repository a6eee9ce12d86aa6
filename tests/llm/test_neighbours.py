"""Tests comparing the Voronoi join with a brute-force top-k inner product search."""

import numpy as np
import pytest

from tests.support import assert_rows_equal
from wattledger.llm import neighbours

RNG = np.random.default_rng(8)
CENTRES = RNG.integers(-1000, 1000, (12, 4))
VECTORS = {
    "clusters": (
        CENTRES[RNG.integers(12, size=600)] + RNG.integers(-9, 9, (600, 4))
    ).tolist(),
    "unequal norms": (
        RNG.integers(-9, 9, (300, 2)) * RNG.integers(30, size=(300, 1))
    ).tolist(),
    "mostly copies": [[3, 4]] * 200 + RNG.integers(-5, 5, (100, 2)).tolist(),
    "few and ragged": [[1, 2, 3], [], [4], [-1, 0]],
    "beyond doubles": [[2**30 + i, 1] for i in range(12)],
    "alone": [[1]],
}


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize("vectors", VECTORS.values(), ids=VECTORS)
def test_top_inner_products_match_brute_force(spark, vectors):
    rows = list(enumerate(vectors))
    expected = []
    for query_id, left in rows[::7]:
        scores = [
            (-sum(map(int.__mul__, left, right)), n)
            for n, right in rows
            if n != query_id
        ]
        top_k = enumerate(sorted(scores)[:4], 1)
        expected += [(query_id, rank, n, -score) for rank, (score, n) in top_k]
    actual = neighbours.top_inner_products(
        create_vectors_df(spark, rows[::7] * 2),
        create_vectors_df(spark, rows + rows[:9]),
        k=4,
        queries_per_task=10,
        candidates_per_task=50,
    )
    assert_rows_equal(actual, expected)


def test_distance_bounds_prune_distant_clusters(spark, monkeypatch):
    original_plan = neighbours._plan
    unpruned_fractions = []

    def plan_spy(space, query_stats, candidate_stats, groups):
        group_ids, lower_bounds = original_plan(
            space, query_stats, candidate_stats, groups
        )
        unpruned_fractions.append((lower_bounds <= candidate_stats.radius).mean())
        return group_ids, lower_bounds

    monkeypatch.setattr(neighbours, "_plan", plan_spy)
    points = 1000 * np.eye(8, dtype=int)[np.arange(1600) % 8] + RNG.integers(
        -3, 3, (1600, 8)
    )
    rows = list(enumerate(points.tolist()))
    queries = create_vectors_df(spark, rows[:80])
    candidates = create_vectors_df(spark, rows)
    neighbours.top_inner_products(queries, candidates, 3, queries_per_task=10)
    assert unpruned_fractions[0] < 0.3
