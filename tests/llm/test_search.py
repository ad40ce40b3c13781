import numpy as np

from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import table
from tickmood.llm.search import CandidateBlock, PivotIndex, quantize


def test_top_k_is_exact_with_small_blocks_and_many_ties(spark, as_if_large):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.integers(-3, 4, (900, 3)) / 64).tolist() + [[0.04, 0.04, 0.04]] * 450
        )
    )
    vectors = quantize(table(spark, "embeddings", rows))
    actual_df = PivotIndex(vectors, pivots=5).top_k(
        vectors.filter("vec_id % 20 = 0"), k=7, block_rows=400
    )
    assert collect_sorted_tuples(actual_df) == brute_force.top_k(rows, k=7)


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (40, 16))
    vectors = centroids[rng.integers(40, size=8000)] + rng.integers(-9, 9, (8000, 16))
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2).astype(np.float32)
    block = CandidateBlock(np.arange(8000), vectors, distances)
    for query_id in range(50):
        ids, scores = block.best(query_id, vectors[query_id], distances[query_id], k=10)
        expected = sorted(
            (-score, row)
            for row, score in enumerate(vectors @ vectors[query_id])
            if row != query_id
        )
        assert list(zip(-scores, ids)) == expected[:10]
    assert block.scored < 0.1 * 50 * 8000


def test_handles_null_ids_duplicate_ids_and_extreme_values(spark):
    rows = [(None, [1.0]), (0, [1.0]), (0, [1.0]), (1, [3.0]), (1, [2.0]), (2, [1e30])]
    vectors = quantize(table(spark, "embeddings", rows))
    assert collect_sorted_tuples(PivotIndex(vectors).top_k(vectors)) == [
        (0, 1, 1, 64 * 128),
        (1, 1, 0, 64 * 128),
    ]
