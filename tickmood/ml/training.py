"""Train the direction model on labelled posts with ``id``, ``timestamp``, ``words`` and ``label`` columns."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickmood.ml.embedding import VECTOR_SIZE, fit_embedding
from tickmood.ml.model import DirectionModel, fit_classifier
from tickmood.ml.registry import save_model
from tickmood.operators.evaluation import compute_confusion_by_group
from tickmood.operators.labels import HOLDOUT_SEED, split_name, training_rows
from tickmood.session import cached, materialize, run_concurrently


class UntrainableError(ValueError):
    """Raised when there are too few labelled posts to fit a classifier, or they all have the same label."""


@dataclass(frozen=True)
class TrainingResult:
    """The ``model`` refitted on all posts, and the hold-out model's ``metrics`` per ``split_name``."""

    model: DirectionModel
    metrics: DataFrame


def require_both_labels(labelled_posts: DataFrame) -> None:
    """Raise ``UntrainableError`` unless both classes (up and down) are present."""
    labels = [label for (label,) in labelled_posts.select("label").distinct().collect()]
    if not labels:
        raise UntrainableError("no post lies in a minute that has a trend row")
    if len(labels) == 1:
        raise UntrainableError(
            f"every labelled post has label {labels[0]}; training needs both"
        )


def fit_model(
    labelled_posts: DataFrame, size: int = VECTOR_SIZE, l2_penalty: float = 0.0
) -> DirectionModel:
    """Fit the embedding and classifier on all of ``labelled_posts``, which is scanned several times."""
    embedding = fit_embedding(labelled_posts, size)
    with cached(
        embedding.embed(labelled_posts, stored=True).select("features", "label")
    ) as examples:
        return DirectionModel(embedding, fit_classifier(examples, l2_penalty))


def train(
    labelled_posts: DataFrame,
    size: int = VECTOR_SIZE,
    min_count: int = 0,
    seed: int = HOLDOUT_SEED,
) -> TrainingResult:
    """Fit the embedding, evaluate a classifier on a 70/30 train/test split, then refit the classifier on all posts.

    Test metrics are optimistic due to data leakage: the embedding is also trained on the test posts, and posts from
    the same minute can appear in both splits. Use ``validate_walk_forward`` for a stricter estimate.
    """
    labelled_posts = materialize(labelled_posts)
    require_both_labels(labelled_posts)
    split = split_name("id", seed=seed)
    if labelled_posts.filter(split == "train").isEmpty():
        raise UntrainableError(
            "there are so few labelled posts that the split left none for training"
        )
    embedding = fit_embedding(labelled_posts, size, min_count)
    examples = materialize(
        embedding.embed(labelled_posts).select(
            "features", "label", split.alias("split_name")
        )
    )

    fit_tasks = (
        partial(fit_classifier, df)
        for df in (examples.filter(col("split_name") == "train"), examples)
    )
    holdout_classifier, final_classifier = run_concurrently(
        labelled_posts.sparkSession, fit_tasks
    )
    confusion = compute_confusion_by_group(
        holdout_classifier.classify(examples), "split_name", always=("train", "test")
    )
    vocab_size = lit(embedding.vocabulary).cast("long").alias("vocabulary")
    metrics = confusion.select("split_name", vocab_size, "tp", "fp", "tn", "fn", "auc")
    return TrainingResult(DirectionModel(embedding, final_classifier), metrics)


def train_and_save(
    posts: DataFrame, trend: DataFrame, model_location: str, **train_kwargs: int
) -> TrainingResult:
    """Label stored posts from the stored trend, ``train`` on them and save the result as the current model."""
    result = train(training_rows(posts, trend), **train_kwargs)
    save_model(result.model, model_location)
    return result
