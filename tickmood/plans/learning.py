"""Jobs that fit, validate and save the direction model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tickmood.ml import model, promotion, training, validation
from tickmood.ml.embedding import (
    EMBEDDING_SEED,
    VECTOR_SIZE,
    Embedding,
    fit_embedding,
    count_words,
)
from tickmood.ml.registry import load_word_vectors, save_embedding, save_model
from tickmood.operators.labels import training_rows
from tickmood.plans.workspace import Workspace
from tickmood.session import materialize
from tickmood.sources.archive import Archive


def _labelled(archive: Archive) -> DataFrame:
    return training_rows(archive.posts(), archive.trend())


def train_direction_model(
    spark: SparkSession, archive_dir: str, model_location: str | None = None
) -> DataFrame:
    """Train and save the model that predicts the next minute's direction, and report its hold-out accuracy."""
    workspace = Workspace(spark, archive_dir, model_location=model_location)
    return training.train_and_save(
        workspace.archive.posts(), workspace.archive.trend(), workspace.model_location
    ).metrics


def fit_word_vectors(
    spark: SparkSession,
    archive_dir: str,
    size: int = VECTOR_SIZE,
    min_count: int = 0,
    seed: int = EMBEDDING_SEED,
    model_location: str | None = None,
) -> DataFrame:
    """Fit and save word vectors on the labelled posts, and return each word with its occurrence count and vector."""
    workspace = Workspace(spark, archive_dir, model_location=model_location)
    posts = materialize(_labelled(workspace.archive).select("id", "words"))
    save_embedding(
        fit_embedding(posts, size, min_count, seed), workspace.model_location
    )
    saved_vectors = load_word_vectors(spark, workspace.model_location)
    components = [
        col("vector")[dim].cast("double").alias(f"v{dim + 1}") for dim in range(size)
    ]
    return (
        count_words(posts)
        .join(saved_vectors, "word")
        .select("word", "occurrences", *components)
    )


def fit_classifier(
    spark: SparkSession, archive_dir: str, model_location: str | None = None
) -> DataFrame:
    """Refit and save the classifier on top of the archived embedding; report its weights and log loss.

    If either label is missing, fitting is skipped and only the post count is reported.
    """
    workspace = Workspace(spark, archive_dir, model_location=model_location)
    embedding = Embedding(workspace.archive.word_vectors())
    examples = materialize(
        embedding.embed(_labelled(workspace.archive)).select("features", "label")
    )
    names = ["intercept", "w1", "w2", "w3", "log_loss"]
    try:
        training.require_both_labels(examples)
    except training.UntrainableError:
        summary_exprs = [lit(None).cast("double")] * len(names)
    else:
        classifier = model.fit_classifier(examples)
        save_model(
            model.DirectionModel(embedding, classifier), workspace.model_location
        )
        summary_exprs = [
            lit(classifier.intercept),
            *map(lit, classifier.coefficients),
            avg(classifier.log_loss()),
        ]
    return examples.agg(
        count("*").alias("posts"),
        *(expr.alias(name) for name, expr in zip(names, summary_exprs)),
    )


def walk_forward_validation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate out-of-sample performance: for each day, train on the preceding days and test on that day."""
    return validation.validate_walk_forward(_labelled(Archive(spark, archive_dir)))


def tune_direction_model(
    spark: SparkSession, archive_dir: str, model_location: str | None = None
) -> DataFrame:
    """Tune embedding size and regularisation with three-fold cross-validation, and save the best model."""
    workspace = Workspace(spark, archive_dir, model_location=model_location)
    tuning_result = validation.tune(_labelled(workspace.archive))
    if tuning_result.model is not None:
        save_model(tuning_result.model, workspace.model_location)
    return tuning_result.scores.withColumn(
        "l2_penalty", col("l2_penalty").cast("decimal(2,1)")
    )


def promote_model_if_better(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Promote a new model only if it outperforms the archived one on the latest labelled day."""
    workspace = Workspace(spark, archive_dir)
    workspace.install_archived_model()
    return promotion.promote_if_better(
        _labelled(workspace.archive), workspace.model_location
    )
