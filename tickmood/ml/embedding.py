"""Train word embeddings and convert each post's words into a feature vector.

Without a minimum count, the vocabulary grows with the data because every URL counts as a word. Neither training nor
inference therefore assumes that the vocabulary fits on one machine.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tickmood.ml.skip_gram import train_vectors
from tickmood.operators.lookup import MAX_BROADCAST_BYTES
from tickmood.schemas import DOUBLE, INT, columns
from tickmood.session import materialize

# Pickle this module by value so executors can run the mean pooling code without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default skip-gram settings: embedding dimension and random seed.
VECTOR_SIZE = 3
EMBEDDING_SEED = 1

# Target number of word occurrences per shard of posts when the vector table is too large to broadcast.
WORDS_PER_SHARD = 1_000_000

# Memory overhead of one Python dictionary entry, excluding the word's characters.
_BYTES_PER_ENTRY = 120

_EMBEDDED_SCHEMA = columns(word_count=INT, known_count=INT, features=ArrayType(DOUBLE))


class Embedding:
    """A lookup table from ``word`` to a ``vector`` of ``size`` dimensions. ``vocabulary`` is the number of words."""

    def __init__(
        self,
        vectors: DataFrame,
        size: int = VECTOR_SIZE,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.vectors = vectors
        self.size = size
        self.vocabulary, word_bytes = vectors.agg(
            count("*"), F.sum(octet_length("word"))
        ).first()
        total_bytes = (word_bytes or 0) + self.vocabulary * (
            4 * size + _BYTES_PER_ENTRY
        )
        self._shared = self._broadcast() if total_bytes <= max_broadcast_bytes else None

    def embed(self, posts: DataFrame, stored: bool = False) -> DataFrame:
        """Add ``word_count``, ``known_count`` and ``features`` to posts that have ``words`` and a unique ``id``.

        The features are the mean of the word vectors, using zeros for out-of-vocabulary words and empty posts.
        A small vector table is broadcast to avoid shuffling the posts; a large one is joined. The join scans the
        posts several times, so they are materialized first unless ``stored`` indicates that they already are.
        """
        if self._shared is None:
            return self._embed_by_join(posts if stored else materialize(posts))
        return posts.withColumn("_embedded", self._look_up()).select(
            *posts.columns, "_embedded.*"
        )

    def _broadcast(self) -> Broadcast:
        """Broadcast the word-to-index mapping and the embedding matrix."""
        table = self.vectors.toArrow()
        word_to_index = {
            word: index for index, word in enumerate(table["word"].to_pylist())
        }
        return self.vectors.sparkSession.sparkContext.broadcast(
            (word_to_index, _build_embedding_matrix(table, self.size))
        )

    def _look_up(self) -> Column:
        """Compute all three outputs in one UDF, which Spark fuses with the stemmer so words never return to the JVM."""
        embedding_broadcast = self._shared

        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_to_index, matrix = embedding_broadcast.value
            for words in batches:
                encoded = words.flatten().dictionary_encode()
                vocab_indices = np.array(
                    [
                        word_to_index.get(word, -1)
                        for word in encoded.dictionary.to_pylist()
                    ],
                    np.int64,
                )
                word_indices = vocab_indices[encoded.indices.to_numpy()]
                yield pa.StructArray.from_arrays(
                    _mean_pool_vectors(words, word_indices, matrix),
                    _EMBEDDED_SCHEMA.names,
                )

        return arrow_udf(embed_batches, _EMBEDDED_SCHEMA)("words")

    def _embed_by_join(self, posts: DataFrame) -> DataFrame:
        """Hash-partition the posts into shards and cogroup each shard with the vectors of its distinct words."""
        size = self.size
        schema = StructType([*posts.schema, *_EMBEDDED_SCHEMA])
        arrow_schema = to_arrow_schema(schema)

        def embed_shard(shard: pa.Table, vocab: pa.Table) -> pa.Table:
            words = shard["words"].combine_chunks()
            word_indices = (
                pc.index_in(words.flatten(), value_set=vocab["word"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            output_columns = _mean_pool_vectors(
                words,
                word_indices.astype(np.int64),
                _build_embedding_matrix(vocab, size),
            )
            return pa.table(
                [*shard.drop_columns("_shard").columns, *output_columns],
                schema=arrow_schema,
            )

        total_words = (
            posts.agg(F.sum(greatest(F.size("words"), lit(1)))).first()[0] or 0
        )
        num_shards = max(
            math.ceil(total_words / WORDS_PER_SHARD),
            posts.sparkSession.sparkContext.defaultParallelism,
        )
        sharded_posts = posts.withColumn(
            "_shard", pmod(xxhash64("id"), lit(num_shards))
        ).repartition(num_shards, "_shard")
        shard_words = sharded_posts.select(
            col("_shard").alias("_to"), explode("words").alias("word")
        ).distinct()
        shard_vectors = shard_words.join(
            self.vectors.select("word", "vector").hint("merge"), "word"
        ).repartition(num_shards, "_to")
        cogrouped = sharded_posts.groupBy("_shard").cogroup(
            shard_vectors.groupBy("_to")
        )
        return cogrouped.applyInArrow(embed_shard, schema)


def _build_embedding_matrix(vectors: pa.Table, size: int) -> np.ndarray:
    """Build a matrix with one row per dimension and one column per word, plus a last zero column for unknown words."""
    values = vectors["vector"].combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(
        np.vstack([values.reshape(len(vectors), size), np.zeros(size, values.dtype)]).T
    )


def _mean_pool_vectors(
    words: pa.ListArray, word_indices: np.ndarray, matrix: np.ndarray
) -> list[pa.Array]:
    """Return each post's word count, in-vocabulary count and mean vector. A word index of -1 means unknown."""
    word_count = words.value_lengths()
    lengths = word_count.fill_null(0).to_numpy()
    post_indices = np.repeat(np.arange(len(words)), lengths)
    known_count = pa.array(
        np.bincount(post_indices[word_indices >= 0], minlength=len(words)), pa.int32()
    )
    sums = np.column_stack(
        [
            np.bincount(post_indices, component[word_indices], len(words))
            for component in matrix
        ]
    )
    means = sums / np.maximum(lengths, 1)[:, np.newaxis]
    features = pa.FixedSizeListArray.from_arrays(means.ravel(), means.shape[1]).cast(
        pa.list_(pa.float64())
    )
    return [word_count, known_count, features]


def count_words(posts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the ``words`` column."""
    return (
        posts.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def fit_embedding(
    posts: DataFrame,
    size: int = VECTOR_SIZE,
    min_count: int = 0,
    seed: int = EMBEDDING_SEED,
) -> Embedding:
    """Train a vector for every word that occurs at least ``min_count`` times in ``posts``, in one skip-gram epoch."""
    return Embedding(train_vectors(posts, size, min_count, seed), size)


def fit_embeddings(
    posts: DataFrame,
    sizes: Sequence[int],
    min_count: int = 0,
    seed: int = EMBEDDING_SEED,
) -> Embedding:
    """Train all ``sizes`` in one pass. Equivalent to concatenating the ``fit_embedding`` vectors for each size."""
    return Embedding(train_vectors(posts, list(sizes), min_count, seed), sum(sizes))
