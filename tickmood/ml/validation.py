"""Out-of-sample model validation. The text and labels of test posts never leak into training."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, posexplode
from pyspark.sql.types import DateType

from tickmood.functions import times
from tickmood.ml.embedding import VECTOR_SIZE, fit_embeddings
from tickmood.ml.model import DirectionModel, project_features, fit_classifier
from tickmood.ml.training import fit_model
from tickmood.operators.evaluation import confusion_counts, hard_auc
from tickmood.schemas import BOOLEAN, DOUBLE, INT, LONG, columns
from tickmood.session import (
    cached,
    create_local_df,
    materialize,
    materialize_partitioned,
    run_concurrently,
)


@dataclass(frozen=True)
class Tuning:
    """Grid search result: one ``scores`` row per parameter combination, and the best model refitted on all posts.

    ``model`` is None if no combination could be scored.
    """

    scores: DataFrame
    model: DirectionModel | None


def held_out_auc(
    train_df: DataFrame,
    test_df: DataFrame,
    size: int = VECTOR_SIZE,
    l2_penalties: Sequence[float] = (0.0,),
) -> list[float | None]:
    """Return the hard AUC on ``test_df`` for each penalty, using one embedding fitted on ``train_df`` only."""
    auc_by_params = compute_holdout_aucs(train_df, test_df, [size], l2_penalties)
    return [auc_by_params[size, penalty] for penalty in l2_penalties]


def compute_holdout_aucs(
    train_df: DataFrame,
    test_df: DataFrame,
    sizes: Sequence[int],
    l2_penalties: Sequence[float],
) -> dict[tuple[int, float], float | None]:
    """Return the hard AUC on ``test_df`` for each embedding size and penalty. Both inputs are read several times.

    All sizes share the same passes over the words: one to fit the embeddings, and one to embed each input.
    """
    embedding = fit_embeddings(train_df, sizes)
    offset_by_size = dict(zip(sizes, accumulate(sizes, initial=0)))
    param_grid = list(product(offset_by_size, l2_penalties))
    feature_cols = [
        F.slice("features", offset + 1, size).alias(f"size_{size}")
        for size, offset in offset_by_size.items()
    ]
    with cached(
        embedding.embed(train_df, stored=True).select("label", *feature_cols)
    ) as examples:
        classifiers = [
            fit_classifier(
                examples.select(col(f"size_{size}").alias("features"), "label"), penalty
            )
            for size, penalty in param_grid
        ]

    weights = np.zeros((embedding.size, len(param_grid)))
    for trial, (size, _) in enumerate(param_grid):
        weights[offset_by_size[size] : offset_by_size[size] + size, trial] = (
            classifiers[trial].coefficients
        )
    intercept = lit([classifier.intercept for classifier in classifiers])[col("trial")]
    counts = (
        embedding.embed(test_df, stored=True)
        .select(
            "label", posexplode(project_features(weights)).alias("trial", "weighted")
        )
        .groupBy("trial")
        .agg(*confusion_counts(intercept + col("weighted") > 0))
    )
    auc_by_trial = dict(counts.select("trial", hard_auc()).collect())
    return {params: auc_by_trial.get(trial) for trial, params in enumerate(param_grid)}


def validate_walk_forward(labelled: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Evaluate each day after the first with a model trained on all earlier days.

    ``auc`` is null unless both the training and test sets contain both classes.
    """
    day = col("utc_day")
    labelled = materialize_partitioned(
        labelled.withColumn("utc_day", times.utc_day("timestamp")), "utc_day"
    )
    daily_counts = _count_labels(labelled, "utc_day")

    def evaluate_day(index: int) -> tuple:
        test_day, test_count, test_positives = daily_counts[index]
        train_count, train_positives = (
            sum(row[field] for row in daily_counts[:index])
            for field in ("posts", "up_posts")
        )
        auc = None
        if 0 < test_positives < test_count and 0 < train_positives < train_count:
            (auc,) = held_out_auc(
                labelled.filter(day < test_day), labelled.filter(day == test_day), size
            )
        return test_day, train_count, test_count, auc

    rows = run_concurrently(
        labelled.sparkSession,
        (partial(evaluate_day, index) for index in range(1, len(daily_counts))),
    )
    schema = columns(utc_day=DateType(), train_posts=LONG, test_posts=LONG, auc=DOUBLE)
    return create_local_df(labelled.sparkSession, rows, schema)


def tune(
    labelled: DataFrame,
    sizes: Sequence[int] = (3, 10, 30),
    l2_penalties: Sequence[float] = (0.0, 0.1),
    folds: int = 3,
) -> Tuning:
    """Cross-validate every pair of embedding size and penalty; ties go to the smaller size, then penalty.

    Posts in the same minute share a label, so folds are assigned by minute. If any fold is missing a class, no
    combination is scored.
    """
    spark, fold = labelled.sparkSession, col("fold")
    labelled = materialize(
        labelled.withColumn("fold", pmod(times.bucket_number("timestamp"), lit(folds)))
    )
    fold_counts = _count_labels(labelled, "fold")
    auc_by_params: dict[tuple[int, float], float] = {}

    def evaluate_fold(test_fold: int) -> dict[tuple[int, float], float | None]:
        return compute_holdout_aucs(
            labelled.filter(fold != test_fold),
            labelled.filter(fold == test_fold),
            sizes,
            l2_penalties,
        )

    if len(fold_counts) == folds and all(
        0 < row.up_posts < row.posts for row in fold_counts
    ):
        results = run_concurrently(
            spark, (partial(evaluate_fold, test_fold) for test_fold in range(folds))
        )
        auc_by_params = {
            params: fmean(result[params] for result in results)
            for params in product(sizes, l2_penalties)
        }

    best_params = max(sorted(auc_by_params), key=auc_by_params.get, default=None)
    post_count = sum(row.posts for row in fold_counts)
    rows = [
        (*params, post_count, auc_by_params.get(params), params == best_params)
        for params in product(sizes, l2_penalties)
    ]
    schema = columns(
        vector_size=INT, l2_penalty=DOUBLE, posts=LONG, auc=DOUBLE, best=BOOLEAN
    )
    return Tuning(
        create_local_df(spark, rows, schema),
        fit_model(labelled, *best_params) if best_params else None,
    )


def _count_labels(labelled: DataFrame, group_col: str) -> list:
    """Collect the ``posts`` and ``up_posts`` counts per day or fold, sorted by ``group_col``."""
    return sorted(
        labelled.groupBy(group_col)
        .agg(count("*").alias("posts"), F.sum("label").alias("up_posts"))
        .collect()
    )
