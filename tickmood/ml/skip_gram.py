"""Distributed skip-gram with negative sampling that keeps the word vectors in a DataFrame throughout training.

Posts are hash-partitioned into a fixed number of mini-batches, one per step, which together make one epoch. In each
step, every shard receives only the vectors it needs and returns their gradients, which are then summed per word.
No task holds the full vocabulary, and a frequent word costs one row per shard. Shards only compute partial sums, so
neither the shard count nor the partitioning affects the vectors beyond floating-point rounding.

Each word uses the same vector as a centre word and as a context word. Embeddings of different sizes train on the same
pairs, so they can be trained in one pass with each word's vectors concatenated.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickmood.session import materialize

# Pickle this module by value so executors can run the gradient code without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of context words on each side of the centre word.
CONTEXT_WINDOW = 5

STEPS = 6
NEGATIVE_SAMPLES = 512
WORDS_PER_SHARD = 500_000

# The learning rate scales each word's mean gradient. A pseudo-count of extra pairs damps the updates of rare words.
_LEARNING_RATE = 3.0
_DAMPING_PAIRS = 20
_WORD_BATCH_SIZE = 256

_GRADIENT_SCHEMA = "word string, slope array<double>, pairs long"
_GRADIENT_ARROW_SCHEMA = pa.schema(
    {"word": pa.string(), "slope": pa.list_(pa.float64()), "pairs": pa.int64()}
)


def initialize_vectors(words: DataFrame, size: int, seed: int) -> DataFrame:
    """Assign each ``word`` a small random ``vector`` determined only by the word and the seed."""
    return words.select("word", _random_vector([size], seed).alias("vector"))


def _random_vector(sizes: Sequence[int], seed: int) -> Column:
    scales = (
        (dim, 2.0**-64 / math.sqrt(size)) for size in sizes for dim in range(size)
    )
    components_sql = ", ".join(
        f"xxhash64({seed}L, {dim}, word) * {scale}D" for dim, scale in scales
    )
    return expr(f"array({components_sql})")


def train_vectors(
    posts: DataFrame, size: int | Sequence[int], min_count: int, seed: int
) -> DataFrame:
    """Train a ``vector`` for every ``word`` that occurs at least ``min_count`` times in ``posts`` (``id``, ``words``).

    Given several sizes, ``vector`` is the concatenation of the vectors that training each size separately would give.
    """
    sizes = list(size) if isinstance(size, Sequence) else [size]
    total_words = posts.agg(F.sum(F.size("words"))).first()[0] or 0
    num_shards = max(math.ceil(total_words / (STEPS * WORDS_PER_SHARD)), 1)
    shard_id = pmod(xxhash64(lit(seed), "id"), lit(STEPS * num_shards)).cast("int")
    sharded_posts = posts.select("id", "words", shard_id.alias("slot"))

    def compute_gradients(shard: pa.Table, shard_vocab: pa.Table) -> pa.Table:
        return compute_shard_gradients(shard, shard_vocab, sizes)

    gradient_sum = expr(
        "array("
        + ", ".join(f"sum(slope[{dim}])" for dim in range(sum(sizes)))
        + ") AS slope"
    )
    updated_vector = expr(
        f"zip_with(vector, slope, (x, dx) -> x + {_LEARNING_RATE}D * dx / (pairs + {_DAMPING_PAIRS}))"
    )
    vocab = _build_vocabulary(
        sharded_posts, STEPS * num_shards, min_count, seed
    ).withColumn("vector", _random_vector(sizes, seed))
    for step in range(STEPS):
        # Most words are rare, so only shuffle the ones used in this step.
        is_used = array_contains("steps", step)
        target_shards = F.filter("slots", lambda shard_id: shard_id % STEPS == step)
        shard_vectors = vocab.filter(is_used).select(
            "word", "vector", "noise", explode_outer(target_shards).alias("to")
        )
        batch = sharded_posts.filter(col("slot") % STEPS == step).select(
            "slot", "words"
        )
        gradients = (
            batch.groupBy("slot")
            .cogroup(shard_vectors.groupBy("to"))
            .applyInArrow(compute_gradients, _GRADIENT_SCHEMA)
        )
        gradient_totals = gradients.groupBy("word").agg(
            gradient_sum, F.sum("pairs").alias("pairs")
        )
        updated_vocab = (
            vocab.filter(is_used)
            .join(gradient_totals.hint("merge"), "word")
            .withColumn("vector", updated_vector)
        )
        vocab = vocab.filter(~is_used).unionByName(
            materialize(updated_vocab.select(vocab.columns))
        )
    return vocab.select("word", col("vector").cast("array<float>"))


def _build_vocabulary(
    sharded_posts: DataFrame, total_shards: int, min_count: int, seed: int
) -> DataFrame:
    """Return each ``word``, its negative sample count (``noise``), and the shards (``slots``) and ``steps`` needing it."""
    occurrences = sharded_posts.select("id", posexplode("words").alias("place", "word"))
    hashed_occurrences = occurrences.select(
        xxhash64(lit(seed), "id", "place").alias("draw"), "word"
    )
    negative_samples = hashed_occurrences.orderBy("draw", "word").limit(
        NEGATIVE_SAMPLES
    )
    word_counts = (
        sharded_posts.repartition("slot")
        .select("slot", explode("words").alias("word"))
        .groupBy("slot", "word")
        .count()
    )
    target_shards = when(
        col("noise") > 0, sequence(lit(0), lit(total_shards - 1))
    ).otherwise(col("slots"))
    return materialize(
        word_counts.unionByName(
            negative_samples.select("word"), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            expr("sum(count) uses"),
            expr("collect_list(slot) slots"),
            expr("count_if(slot IS NULL) noise"),
        )
        .filter(col("uses") >= min_count)
        .select("word", "noise", target_shards.alias("slots"))
        .withColumn(
            "steps",
            array_distinct(transform("slots", lambda shard_id: shard_id % STEPS)),
        )
    )


def compute_shard_gradients(
    posts: pa.Table, vocab: pa.Table, sizes: Sequence[int] | None = None
) -> pa.Table:
    """Compute each ``vocab`` word's pair count (``pairs``) and log-likelihood gradient (``slope``) over ``posts``.

    Each positive pair is contrasted with one negative term, averaged over all negative samples. ``sizes`` splits the
    vectors into independent embeddings.
    """
    if not len(vocab):
        return _GRADIENT_ARROW_SCHEMA.empty_table()
    vectors = pc.list_flatten(vocab["vector"]).to_numpy().reshape(len(vocab), -1)
    lower, upper, counts = _count_cooccurrences(posts["words"], vocab["word"])
    pairs_per_word = (
        np.bincount(lower, counts, len(vocab)) + np.bincount(upper, counts, len(vocab))
    ).astype(np.int64)
    noise_counts = vocab["noise"].to_numpy()

    def compute_gradients(embedding: np.ndarray) -> np.ndarray:
        components = np.ascontiguousarray(embedding.T)
        gradients = np.zeros(embedding.shape, order="F")
        errors = counts * _sigmoid(
            -sum(component[lower] * component[upper] for component in components)
        )
        for component, gradient in zip(components, gradients.T):
            for centres, contexts in ((lower, upper), (upper, lower)):
                gradient += np.bincount(
                    centres, errors * component[contexts], len(vocab)
                )
        noise_vectors = embedding[noise_counts > 0]
        weights = noise_counts[noise_counts > 0] / max(noise_counts.sum(), 1)
        for start in range(0, len(vocab), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            gradients[batch] -= pairs_per_word[batch, None] * (
                (_sigmoid(embedding[batch] @ noise_vectors.T) * weights) @ noise_vectors
            )
        return gradients

    embeddings = np.hsplit(vectors, np.cumsum(sizes)[:-1]) if sizes else [vectors]
    gradient_lists = pa.FixedSizeListArray.from_arrays(
        np.hstack([*map(compute_gradients, embeddings)]).ravel(), vectors.shape[1]
    )
    return pa.table(
        [vocab["word"], gradient_lists, pairs_per_word], schema=_GRADIENT_ARROW_SCHEMA
    )


def _count_cooccurrences(
    words: pa.ChunkedArray, vocab: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper ``vocab`` index and the count of each word pair that co-occurs in a context window."""
    word_indices = (
        pc.index_in(pc.list_flatten(words), value_set=vocab)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    post_indices = pc.list_parent_indices(words).to_numpy()[word_indices >= 0]
    word_indices = word_indices[word_indices >= 0]
    pair_keys = []
    for distance in range(1, CONTEXT_WINDOW + 1):
        is_same_post = post_indices[:-distance] == post_indices[distance:]
        left = word_indices[:-distance][is_same_post]
        right = word_indices[distance:][is_same_post]
        pair_keys.append(np.minimum(left, right) * len(vocab) + np.maximum(left, right))
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return *np.divmod(unique_keys, len(vocab)), counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
