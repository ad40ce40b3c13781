"""The direction model: clean a post's text, embed its words, and classify the result as up or down."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, greatest, lit, log1p

from tickmood.ml.cleaner import TextCleaner
from tickmood.ml.embedding import Embedding
from tickmood.schemas import MODEL_WEIGHTS_SCHEMA
from tickmood.session import create_local_df

# Pickle this module by value so executors can run the matrix code without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Iteration limit for the logistic regression solver.
MAX_ITERATIONS = 1000

# Variation below this is floating-point noise, which the solver would otherwise scale up into a feature.
_NOISE_TOLERANCE = 1e-13

# Row count, feature means and scatter matrix (the sum of outer products of deviations from the mean).
_Moments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression where the log odds of an upward move are ``intercept + dot(coefficients, features)``."""

    intercept: float
    coefficients: tuple[float, ...]

    def log_odds(self) -> Column:
        terms = (
            col("features")[dim] * weight
            for dim, weight in enumerate(self.coefficients)
        )
        return sum(terms, lit(self.intercept))

    def classify(self, embedded: DataFrame) -> DataFrame:
        """Add the ``probability`` of an upward move and a ``prediction`` that is true when it exceeds 0.5."""
        log_odds = self.log_odds()
        return embedded.withColumns(
            {"probability": 1 / (1 + exp(-log_odds)), "prediction": log_odds > 0}
        )

    def log_loss(self) -> Column:
        """Return the negative log likelihood of each post's ``label``, avoiding overflow for large log odds."""
        negative_margin = self.log_odds() * (1 - 2 * col("label"))
        return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [(self.intercept, list(self.coefficients))], MODEL_WEIGHTS_SCHEMA
        )


def fit_classifier(embedded: DataFrame, l2_penalty: float = 0.0) -> Classifier:
    """Fit logistic regression with an intercept to the ``features`` and ``label`` of cached or materialized posts.

    Mean word vectors are so strongly correlated that the solver can take hundreds of iterations and still fail to
    converge. An unregularized fit is invariant to a change of basis, so in that case the features are projected onto
    their principal axes, where the solver converges in about ten iterations.
    """

    def fit_regression(features: Column) -> tuple[float, np.ndarray]:
        estimator = LogisticRegression(
            family="binomial", maxIter=MAX_ITERATIONS, regParam=l2_penalty
        )
        model = estimator.fit(
            embedded.select(array_to_vector(features).alias("features"), "label")
        )
        return model.intercept, model.coefficients.toArray()

    if l2_penalty:
        intercept, coefficients = fit_regression(col("features"))
    else:
        axes = _compute_principal_axes(embedded)
        intercept, projected_coefficients = fit_regression(project_features(axes))
        coefficients = axes @ projected_coefficients
    return Classifier(intercept, tuple(coefficients.tolist()))


def _compute_principal_axes(embedded: DataFrame) -> np.ndarray:
    """Return the principal axes of the standardized features as matrix columns, zeroing any with negligible variance."""
    covariances = _compute_covariance_matrix(embedded)
    stddevs = np.sqrt(covariances.diagonal())
    scales = 1 / np.where(stddevs > _NOISE_TOLERANCE, stddevs, np.inf)
    variances, axes = np.linalg.eigh(covariances * np.outer(scales, scales))
    return axes * (variances > _NOISE_TOLERANCE) * scales[:, np.newaxis]


def _compute_covariance_matrix(embedded: DataFrame) -> np.ndarray:
    """Compute the feature covariance matrix by merging per-partition moments."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_moments := [
            _compute_moments(_to_feature_matrix(batch["features"]))
            for batch in batches
            if len(batch)
        ]:
            count, mean, scatter = reduce(_merge_moments, batch_moments)
            yield pa.record_batch(
                {
                    "posts": [count],
                    "mean": [mean.tolist()],
                    "products": [scatter.tolist()],
                }
            )

    schema = "posts long, mean array<double>, products array<array<double>>"
    summaries = (
        embedded.select("features").mapInArrow(summarize_partition, schema).collect()
    )
    count, _, scatter = reduce(
        _merge_moments,
        ((row.posts, np.array(row.mean), np.array(row.products)) for row in summaries),
    )
    return scatter / count


def _compute_moments(features: np.ndarray) -> _Moments:
    # Shift by the first row so that the mean of a constant feature has no rounding error.
    mean = features[0] + (features - features[0]).mean(axis=0)
    deviations = features - mean
    return len(features), mean, deviations.T @ deviations


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    (count_a, mean_a, scatter_a), (count_b, mean_b, scatter_b) = first, second
    delta = mean_b - mean_a
    weight_b = count_b / (count_a + count_b)
    return (
        count_a + count_b,
        mean_a + weight_b * delta,
        scatter_a + scatter_b + count_a * weight_b * np.outer(delta, delta),
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().cast(pa.float64()).to_numpy().reshape(len(features), -1)


def project_features(axes: np.ndarray) -> Column:
    """Project ``features`` onto the columns of ``axes``.

    Uses a UDF because a large product written as column expressions generates a method too long for the JVM to compile.
    """

    def multiply(features: pa.Array) -> pa.Array:
        projected = _to_feature_matrix(features) @ axes
        return pa.FixedSizeListArray.from_arrays(projected.ravel(), axes.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(multiply, "array<double>")("features")


@dataclass(frozen=True)
class DirectionModel:
    """An embedding and the classifier fitted on it. ``version`` is set if the model was loaded from storage."""

    embedding: Embedding
    classifier: Classifier
    version: int | None = None

    @classmethod
    def from_tables(
        cls, vectors: DataFrame, weights: DataFrame, version: int | None = None
    ) -> "DirectionModel":
        rows = weights.take(2)
        if len(rows) != 1:
            raise ValueError("a model needs exactly one row of weights")
        classifier = Classifier(rows[0].intercept, tuple(rows[0].coefficients))
        return cls(
            Embedding(vectors, size=len(classifier.coefficients)), classifier, version
        )

    def score_words(self, posts: DataFrame) -> DataFrame:
        """Set ``probability`` and ``prediction`` for posts that have ``words`` and a unique ``id``."""
        return self.classifier.classify(self.embedding.embed(posts)).drop(
            "word_count", "known_count", "features"
        )

    def score(self, posts: DataFrame) -> DataFrame:
        """Set ``probability`` and ``prediction`` for posts that have a ``text`` and a unique ``id``."""
        return self.score_words(TextCleaner().transform(posts)).drop("words")
