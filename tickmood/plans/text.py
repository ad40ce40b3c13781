"""Build labelled, cleaned and embedded training data from stored posts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tickmood.functions import text
from tickmood.ml.cleaner import TextCleaner
from tickmood.ml.embedding import Embedding
from tickmood.operators import labels, vocabulary
from tickmood.operators.messages import DEFAULT_SYMBOL
from tickmood.operators.trend import extend_trend, filter_priced_quotes
from tickmood.plans.workspace import Workspace
from tickmood.schemas import INT, LONG, STRING, TIMESTAMP, TableSpec, columns
from tickmood.session import materialize
from tickmood.sources.archive import Archive

TRACKED_TERMS = ("bitcoin", "btc", "mining")

TRAINING_ROWS = TableSpec(
    "training_rows",
    columns(id=LONG, timestamp=TIMESTAMP, words=ArrayType(STRING), label=INT),
    key=("timestamp", "id"),
)


def _embed_archived_posts(archive: Archive) -> DataFrame:
    return Embedding(archive.word_vectors()).embed(
        TextCleaner().transform(archive.posts())
    )


def filter_posts_by_keywords(
    spark: SparkSession, archive_dir: str, terms: Iterable[str] = TRACKED_TERMS
) -> DataFrame:
    """Return the stored posts that contain any of ``terms`` as a whole word, with the matched terms."""
    return vocabulary.filter_by_keywords(
        Archive(spark, archive_dir).posts().select("id", "timestamp", "text"), terms
    )


def clean_tokens(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each post's lowercase tokens with stop words removed."""
    return (
        Archive(spark, archive_dir)
        .posts()
        .select("id", text.clean_tokens("text").alias("tokens"))
    )


def stem_tokens(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each post's stemmed words, using the same preprocessing as training and scoring."""
    return (
        TextCleaner()
        .transform(Archive(spark, archive_dir).posts())
        .select("id", "words")
    )


def label_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Label each post with the price direction following the minute it was published."""
    archive = Archive(spark, archive_dir)
    return labels.label_posts(
        archive.posts().select("id", "timestamp", "text"), archive.trend()
    )


def label_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return daily counts of posts per label and posts with no matching trend row, as a check before training."""
    archive = Archive(spark, archive_dir)
    return labels.compute_label_coverage(archive.posts(), archive.trend())


def holdout_split(
    spark: SparkSession, archive_dir: str, seed: int = labels.HOLDOUT_SEED
) -> DataFrame:
    """Assign the labelled posts to a deterministic 70/30 train/test split."""
    return label_posts(spark, archive_dir).select(
        "id", "label", labels.split_name("id", seed=seed).alias("split_name")
    )


def build_training_rows(
    spark: SparkSession,
    archive_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    store_dir: str | None = None,
) -> DataFrame:
    """Extend the trend with new quotes, label and clean the posts, and overwrite the training table."""
    workspace = Workspace(spark, archive_dir, store_dir)
    trend = materialize(
        extend_trend(
            workspace.archive.trend(),
            filter_priced_quotes(workspace.archive.quotes(), symbol),
        )
    )
    return (
        workspace.table(TRAINING_ROWS)
        .replace(labels.training_rows(workspace.archive.posts(), trend))
        .read()
    )


def training_vocabulary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each word in the training data with its frequency and its lift over the baseline rate of price rises."""
    archive = Archive(spark, archive_dir)
    return vocabulary.compute_word_statistics(
        labels.training_rows(archive.posts(), archive.trend())
    )


def vocabulary_size_estimate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth, which determines the size of an embedding that keeps every word."""
    return vocabulary.estimate_vocabulary_growth(
        TextCleaner().transform(Archive(spark, archive_dir).posts())
    )


def embed_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each post's three features from the archived embedding, with total and in-vocabulary word counts."""
    feature_cols = [
        col("features")[index].alias(name)
        for index, name in enumerate(["f1", "f2", "f3"])
    ]
    return _embed_archived_posts(Archive(spark, archive_dir)).select(
        "id", "word_count", "known_count", *feature_cols
    )


def unknown_word_share(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the archived embedding's hourly out-of-vocabulary rate. A rising rate signals a need to retrain."""
    return vocabulary.compute_oov_stats(
        _embed_archived_posts(Archive(spark, archive_dir))
    )
