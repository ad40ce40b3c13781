"""Exact top-k inner product search over integer vectors with pivot-based pruning.

Every vector's distances to a few well-separated pivots are precomputed. By the triangle inequality, the difference
between two vectors' distances to any pivot is a lower bound on the distance between them, and the largest such
difference gives an upper bound on their inner product. Candidates are scored in descending order of that bound until
no remaining candidate can enter the top k.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one pair at a time.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tickmood.llm.batches import list_array
from tickmood.llm.frames import materialize

_INITIAL_STEP_SIZE = 64
# Distances are stored as 32-bit floats, so bounds are relaxed by more than the possible rounding error.
_ROUNDING_TOLERANCE = 1e-6


def quantize(embeddings_df: DataFrame, scale: int = 64) -> DataFrame:
    """Convert (``vec_id``, ``embedding``) to (``vec_id``, ``vector``), quantizing each component to floor(scale * x).

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the norm is large enough
    that inner products could overflow 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = embeddings_df.filter(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


class PivotIndex:
    """A materialized table of vectors (``vec_id``, ``vector``) and their distances to the pivots.

    Shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the smallest vector in sort order.
    Pivots are selected from a sample of at most ``pivot_sample`` rows; they affect performance but not the results.
    """

    def __init__(
        self, vectors_df: DataFrame, pivots: int = 24, pivot_sample: int = 2048
    ):
        self.size, max_dim = vectors_df.agg(F.count("*"), F.max(size("vector"))).first()
        sample_hash = pmod(xxhash64("vec_id"), lit(max(self.size, 1)))
        sample_df = (
            vectors_df.filter(sample_hash < pivot_sample)
            .orderBy(sample_hash, "vec_id")
            .limit(pivot_sample)
            .select("vector")
        )
        self.pivots = _select_farthest_points(
            _to_padded_matrix(sample_df.toArrow()["vector"], max_dim or 0).astype(
                np.float64
            ),
            pivots,
        )
        self.table = materialize(self._with_distances(vectors_df))

    def top_k(
        self, queries_df: DataFrame, k: int = 20, block_rows: int = 16_384
    ) -> DataFrame:
        """Return each query's top ``k`` candidates: ``query_id``, one-based ``rank``, ``vec_id`` and integer ``score``.

        A query's own id is excluded. Ties go to the smaller id. With fewer than ``k`` candidates, all are returned.
        """
        probes_df = materialize(self._with_distances(queries_df))
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        n_candidate_blocks = max(math.ceil(self.size / block_rows), 1)
        n_query_blocks = max(
            math.ceil(probes_df.count() / block_rows),
            math.ceil(parallelism / n_candidate_blocks),
        )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_block_col: str,
            n_other_blocks: int,
        ):
            bucketed_df = df.withColumn(
                block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
            )
            replicated_df = bucketed_df.withColumn(
                other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
            )
            return replicated_df.groupBy("query_block", "candidate_block")

        def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return _search_tile(query_rows, candidate_rows, k)

        tile_results_df = (
            group_by_tile(
                probes_df,
                "query_block",
                n_query_blocks,
                "candidate_block",
                n_candidate_blocks,
            )
            .cogroup(
                group_by_tile(
                    self.table,
                    "candidate_block",
                    n_candidate_blocks,
                    "query_block",
                    n_query_blocks,
                )
            )
            .applyInArrow(search, "query_id long, vec_id long, score long")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return tile_results_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _with_distances(self, vectors_df: DataFrame) -> DataFrame:
        pivots = self.pivots

        def compute_distances(vectors: pa.Array) -> pa.Array:
            points = _to_padded_matrix(vectors, pivots.shape[1]).astype(np.float64)
            padded_pivots = np.pad(
                pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])]
            )
            distances = np.column_stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
            )
            return list_array(
                distances.astype(np.float32).ravel(),
                np.arange(len(vectors) + 1) * len(pivots),
            )

        deduplicated_df = vectors_df.groupBy("vec_id").agg(
            F.min("vector").alias("vector")
        )
        return deduplicated_df.withColumn(
            "distances", arrow_udf(compute_distances, "array<float>")("vector")
        )


class CandidateBlock:
    """A block of candidate vectors and their pivot distances. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._gaps = np.empty_like(self._by_pivot)
        self._farthest = float(distances.max())
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1) * (
            1 + _ROUNDING_TOLERANCE
        )

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates for a query, given its pivot ``distances``."""
        distance_diffs = np.abs(
            np.subtract(self._by_pivot, distances[:, None], out=self._gaps),
            out=self._gaps,
        )
        tolerance = _ROUNDING_TOLERANCE * (self._farthest + float(distances.max()))
        distance_lower_bounds = np.maximum(
            distance_diffs.max(axis=0).astype(np.float64) - tolerance, 0
        )
        query_squared_norm = np.square(query, dtype=np.float64).sum() * (
            1 + _ROUNDING_TOLERANCE
        )
        score_upper_bounds = (
            query_squared_norm + self._squares - distance_lower_bounds**2
        ) / 2
        order = np.argsort(-score_upper_bounds)

        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        step_size = max(_INITIAL_STEP_SIZE, k)
        min_score = np.iinfo(np.int64).min
        while (
            n_scored < len(order) and score_upper_bounds[order[n_scored]] >= min_score
        ):
            rows = order[n_scored : n_scored + step_size]
            batch_scores = (self.vectors.take(rows, axis=0) @ query).astype(np.int64)
            eligible = np.flatnonzero(batch_scores >= min_score)
            eligible = eligible[self.ids[rows[eligible]] != query_id]
            ids = np.concatenate([ids, self.ids[rows[eligible]]])
            scores = np.concatenate([scores, batch_scores[eligible]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                min_score = scores[-1]
            n_scored = n_scored + len(rows)
            step_size = min(4 * step_size, 2048)
        self.scored += n_scored
        return ids, scores


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        vectors = _to_padded_matrix(
            pa.chunked_array([*queries["vector"].chunks, *candidates["vector"].chunks])
        )
        vectors = vectors.astype(_select_exact_dtype(vectors))
        pivot_distances = _to_padded_matrix(candidates["distances"])
        block = CandidateBlock(
            candidates["vec_id"].to_numpy(), vectors[len(queries) :], pivot_distances
        )
        for query_id, query, distances in zip(
            queries["vec_id"].to_numpy(),
            vectors,
            _to_padded_matrix(queries["distances"]),
        ):
            ids, scores = block.best(query_id, query, distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of every inner product without rounding."""
    max_squared_norm = np.square(vectors, dtype=np.float64).sum(axis=1).max()
    return (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` points by greedy farthest-point sampling, starting with the origin."""
    selected = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(count - 1, len(points))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - selected[-1], axis=1)
        )
        selected.append(points[min_distances.argmax()])
    return np.array(selected)
