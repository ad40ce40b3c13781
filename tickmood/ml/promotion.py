"""Model promotion: deploy a candidate only if it outperforms the current model."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tickmood.functions import times
from tickmood.ml.model import DirectionModel
from tickmood.ml.registry import load_model, save_model
from tickmood.ml.training import fit_model
from tickmood.operators.evaluation import confusion_counts, hard_auc
from tickmood.schemas import BOOLEAN, DOUBLE, LONG, STRING, columns
from tickmood.session import create_local_df, materialize

_REPORT_SCHEMA = columns(
    model=STRING,
    train_posts=LONG,
    tp=LONG,
    fp=LONG,
    tn=LONG,
    fn=LONG,
    auc=DOUBLE,
    installed=BOOLEAN,
)
_NULL_METRICS = Row(tp=None, fp=None, tn=None, fn=None, auc=None)


def promote_if_better(labelled_posts: DataFrame, location: str) -> DataFrame:
    """Train a candidate on all but the latest day of posts, then evaluate it and the current model on that day.

    The candidate becomes the current model at ``location`` only if its AUC is higher. Nothing is written before that
    final step, so a rejected or failed candidate leaves the registry unchanged. If the training data does not contain
    both classes, no candidate is trained and its metrics are null. Returns one row per model.
    """
    spark = labelled_posts.sparkSession
    current_model = load_model(spark, location)
    if current_model is None:
        raise ValueError(f"there is no model at {location} to compare with")

    labelled_posts = materialize(labelled_posts)
    day = times.bucket_number("timestamp", times.DAY)
    latest_day = lit(labelled_posts.agg(F.max(day)).first()[0])
    train_posts = labelled_posts.filter(day < latest_day)
    test_posts = labelled_posts.filter(day == latest_day)
    train_count, positive_count = train_posts.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    candidate = fit_model(train_posts) if 0 < positive_count < train_count else None

    def evaluate(model: DirectionModel) -> Row:
        return (
            model.score_words(test_posts)
            .agg(*confusion_counts(col("prediction")))
            .withColumn("auc", hard_auc())
            .first()
        )

    old_metrics = evaluate(current_model)
    new_metrics = evaluate(candidate) if candidate else _NULL_METRICS
    is_better = (
        None not in (old_metrics.auc, new_metrics.auc)
        and new_metrics.auc > old_metrics.auc
    )
    if is_better:
        save_model(candidate, location)
    return create_local_df(
        spark,
        [
            ("saved", train_count, *old_metrics, not is_better),
            ("candidate", train_count, *new_metrics, is_better),
        ],
        _REPORT_SCHEMA,
    )
