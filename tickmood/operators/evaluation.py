"""Binary classification metrics. Inputs have a ``label`` of 0 or 1 and a ``prediction`` or ``probability``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from tickmood.functions import times
from tickmood.operators.ordered import OrderedSeries
from tickmood.operators.stamps import filter_scored

OVERALL = "all"

# Maps each confusion matrix cell to its (prediction, label) pair.
_CONFUSION_CELLS = {
    "tp": (True, 1),
    "fp": (True, 0),
    "tn": (False, 0),
    "fn": (False, 1),
}


def confusion_counts(prediction: Column, posts: Column | int = 1) -> list[Column]:
    """Build the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, weighting each row by the count ``posts``."""
    return [
        coalesce(
            F.sum(when((prediction == predicted) & (col("label") == label), posts)),
            lit(0),
        ).alias(cell)
        for cell, (predicted, label) in _CONFUSION_CELLS.items()
    ]


def hard_auc() -> Column:
    """Return the ROC AUC of binary predictions, which equals balanced accuracy; null if either class is missing."""
    tp, fp, tn, fn = map(col, _CONFUSION_CELLS)
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def compute_confusion_by_group(
    predictions: DataFrame, group_col: str, always: tuple[str, ...] = ()
) -> DataFrame:
    """Compute confusion counts and ``auc`` per value of the string column ``group_col``, plus an 'all' total.

    'all' and the groups in ``always`` get a row even if they have no posts.
    """
    counts = predictions.groupBy(group_col).agg(*confusion_counts(col("prediction")))
    zero_counts = predictions.sparkSession.range(1, numPartitions=1).select(
        explode(lit([*always, OVERALL])).alias(group_col),
        *(lit(0).alias(cell) for cell in _CONFUSION_CELLS)
    )
    return (
        counts.withColumn(group_col, explode(array(group_col, lit(OVERALL))))
        .unionByName(zero_counts)
        .groupBy(group_col)
        .agg(*(F.sum(cell).alias(cell) for cell in _CONFUSION_CELLS))
        .withColumn("auc", hard_auc())
    )


def compute_daily_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute confusion counts for posts that have a prediction, per publication day and overall."""
    return compute_confusion_by_group(
        filter_scored(labelled).withColumn(
            "span", times.utc_day("timestamp").cast("string")
        ),
        "span",
    )


def compute_exact_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the AUC of the hard predictions and the exact AUC of the probabilities.

    The exact AUC is the fraction of positive-negative pairs in which the positive has the higher probability, with
    ties counted as half. A cumulative count of negatives avoids comparing all pairs.
    """
    positives = col("ups")
    negatives = col("downs")
    counts_by_score = scored.groupBy("probability").agg(
        count_if(col("label") == 1).alias("ups"),
        count_if(col("label") == 0).alias("downs"),
    )
    ranked = OrderedSeries(counts_by_score, order=["probability"]).running(
        {"downs_so_far": (F.sum, negatives)}
    )
    predicted_positive = col("probability") > 0.5

    def sum_if(count: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    totals = ranked.agg(
        sum_if(positives, predicted_positive).alias("tp"),
        sum_if(negatives, predicted_positive).alias("fp"),
        sum_if(negatives, ~predicted_positive).alias("tn"),
        sum_if(positives, ~predicted_positive).alias("fn"),
        F.sum(positives * (col("downs_so_far") - negatives / 2)).alias("pairs_won"),
    )
    total_positives = col("tp") + col("fn")
    total_negatives = col("tn") + col("fp")
    return totals.select(
        (total_positives + total_negatives).alias("posts"),
        total_positives.alias("up_posts"),
        hard_auc().alias("auc_hard"),
        try_divide(
            col("pairs_won"), total_positives.cast("double") * total_negatives
        ).alias("auc"),
    )


def build_roc_table(scored: DataFrame) -> DataFrame:
    """Compute confusion counts at each threshold from 1% to 99% in one pass, by binning the probabilities."""
    probability = col("probability")
    nearest_percent = floor(probability * 100 + 0.5)
    # Compare directly with the nearest threshold so floating-point error in the multiplication cannot change the bin.
    highest_exceeded = when(
        probability > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    bins = scored.groupBy("label", highest_exceeded.alias("exceeded")).count()
    # An empty bin keeps all the thresholds in the result when there are no posts.
    empty_bin = scored.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("count")
    )
    return (
        bins.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn("threshold_percent", explode(sequence(lit(1), lit(99))))
        .groupBy("threshold_percent")
        .agg(
            *confusion_counts(
                col("exceeded") >= col("threshold_percent"), posts=col("count")
            )
        )
    )
