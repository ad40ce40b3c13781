"""Score posts and evaluate predictions against actual price movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmood.ml.registry import read_model
from tickmood.operators import accounts, evaluation, signals, trading
from tickmood.operators.labels import label_posts, training_rows
from tickmood.operators.messages import (
    DEFAULT_SYMBOL,
    filter_valid_messages,
    decode_quotes,
    prefilter_by_symbol,
)
from tickmood.operators.stamps import filter_scored
from tickmood.operators.trend import compute_minute_trend, filter_priced_quotes
from tickmood.session import materialize
from tickmood.sources.archive import POST_TOPIC, QUOTE_TOPIC, Archive


def _score_labelled_posts(archive: Archive) -> DataFrame:
    return read_model(archive).score_words(
        training_rows(archive.posts(), archive.trend())
    )


def scored_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the stored predictions, to confirm that the live service is using a model."""
    return filter_scored(Archive(spark, archive_dir).posts()).select(
        "id", "timestamp", "prediction"
    )


def score_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score every stored post with the archived model. ``changed`` flags differences from the stored prediction."""
    archive = Archive(spark, archive_dir)
    scored = read_model(archive).score(
        archive.posts().withColumnRenamed("prediction", "stored")
    )
    return scored.select(
        "id",
        "probability",
        "prediction",
        (col("prediction") != col("stored")).alias("changed"),
    )


def evaluate_stored_predictions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Evaluate the live predictions against subsequent price movements, per day and overall."""
    archive = Archive(spark, archive_dir)
    return evaluation.compute_daily_accuracy(
        label_posts(archive.posts(), archive.trend())
    )


def evaluate_saved_model(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the archived model's exact AUC on all labelled posts, from both binary predictions and probabilities."""
    return evaluation.compute_exact_auc(
        _score_labelled_posts(Archive(spark, archive_dir))
    )


def roc_by_threshold(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the archived model's confusion matrix at 1% threshold steps, for ROC plots and threshold selection."""
    return evaluation.build_roc_table(
        _score_labelled_posts(Archive(spark, archive_dir))
    )


def minute_vote_backtest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backtest a per-minute majority vote of the stored predictions and track its running accuracy."""
    archive = Archive(spark, archive_dir)
    return signals.backtest_majority_vote(archive.posts(), archive.trend())


def signal_price_correlation(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Correlate post sentiment and volume with price movements at leads and lags of up to ten minutes."""
    archive = Archive(spark, archive_dir)
    return signals.compute_lead_lag_correlation(
        archive.posts(), filter_priced_quotes(archive.quotes(), symbol)
    )


def simulate_trading(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Simulate the profit from trading one unit on the live predictions at quoted prices, without look-ahead."""
    archive = Archive(spark, archive_dir)
    return trading.build_positions(
        archive.posts(), filter_priced_quotes(archive.quotes(), symbol)
    )


def account_track_record(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the post count, reposts received and prediction accuracy for each account on the post topic."""
    archive = Archive(spark, archive_dir)
    quotes = filter_valid_messages(
        decode_quotes(
            prefilter_by_symbol(archive.messages_to_decode(QUOTE_TOPIC), symbol)
        )
    )
    posts = read_model(archive).score(
        accounts.decode_posts_with_accounts(archive.messages_to_decode(POST_TOPIC))
    )
    return accounts.compute_account_stats(
        posts, materialize(compute_minute_trend(filter_priced_quotes(quotes, symbol)))
    )
