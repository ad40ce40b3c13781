"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, collect_records, run_sql
from tickmood.plans import (
    feeds,
    feeds_sql,
    ingest,
    ingest_sql,
    live_tables,
    live_tables_sql,
    monitoring,
    monitoring_sql,
    predictions,
    predictions_sql,
    storage,
    storage_sql,
    text,
    text_sql,
    trend,
    trend_sql,
)

EXACT_MATCH_QUERIES = {
    feeds.quarantine_quote_messages: feeds_sql.REJECTED_QUOTES,
    feeds.quarantine_post_messages: feeds_sql.REJECTED_POSTS,
    feeds.route_posts_by_terms: feeds_sql.ROUTED_POSTS,
    feeds.feed_quality_by_hour: feeds_sql.FEED_QUALITY,
    ingest.ingest_posts_unscored: ingest_sql.UNSCORED_POSTS,
    ingest.run_live_service: ingest_sql.SERVICE_MINUTES,
    live_tables.stream_trend: live_tables_sql.ON_TIME_TREND,
    live_tables.stream_label_posts: live_tables_sql.ON_TIME_LABELS,
    live_tables.stream_minute_means: live_tables_sql.MINUTE_MEANS,
    live_tables.stream_latest_quotes: live_tables_sql.LATEST_QUOTES,
    live_tables.stream_message_rates: live_tables_sql.MESSAGE_RATES,
    live_tables.stream_moving_delay: live_tables_sql.SYMBOL_DELAYS,
    live_tables.stream_sliding_signal: live_tables_sql.SLIDING_SIGNAL,
    live_tables.stream_unique_quotes: live_tables_sql.DEDUPLICATED_QUOTES,
    live_tables.stream_unique_posts: live_tables_sql.DEDUPLICATED_POSTS,
    monitoring.dashboard_quote_delay: monitoring_sql.QUOTE_DELAYS,
    monitoring.dashboard_post_delay: monitoring_sql.POST_DELAYS,
    monitoring.dashboard_quote_rate: monitoring_sql.QUOTE_RATES,
    monitoring.dashboard_post_rate: monitoring_sql.POST_RATES,
    monitoring.rate_summary: monitoring_sql.RATE_SUMMARY,
    monitoring.delay_summary: monitoring_sql.DELAY_SUMMARY,
    monitoring.delay_spikes: monitoring_sql.DELAY_SPIKES,
    monitoring.rate_delay_correlation: monitoring_sql.RATE_DELAY_CORRELATION,
    monitoring.feed_outages: monitoring_sql.OUTAGES,
    monitoring.post_delivery_lag: monitoring_sql.DELIVERY_LAG,
    predictions.scored_posts: predictions_sql.STORED_PREDICTIONS,
    predictions.score_posts: predictions_sql.POST_SCORES,
    predictions.evaluate_stored_predictions: predictions_sql.DAILY_ACCURACY,
    predictions.evaluate_saved_model: predictions_sql.MODEL_AUC,
    predictions.roc_by_threshold: predictions_sql.ROC_TABLE,
    predictions.minute_vote_backtest: predictions_sql.VOTE_BACKTEST,
    predictions.simulate_trading: predictions_sql.POSITIONS,
    predictions.account_track_record: predictions_sql.ACCOUNT_STATS,
    predictions.signal_price_correlation: predictions_sql.LEAD_LAG_CORRELATION,
    storage.write_time_partitioned_store: storage_sql.DAILY_TABLE_STATS,
    storage.scan_quote_range: storage_sql.QUOTE_RANGE,
    storage.database_append_and_scan: storage_sql.ALL_POSTS,
    storage.audit_stored_tables: storage_sql.AUDIT,
    storage.replay_quotes_into_store: storage_sql.MISSING_QUOTES,
    storage.replay_posts_into_store: storage_sql.MISSING_POSTS,
    storage.retire_old_quotes: storage_sql.QUOTE_RETENTION_SUMMARY,
    storage.backfill_predictions: storage_sql.BACKFILLED_POSTS,
    text.filter_posts_by_keywords: text_sql.KEYWORD_POSTS,
    text.clean_tokens: text_sql.CLEAN_TOKENS,
    text.stem_tokens: text_sql.STEMMED_WORDS,
    text.label_posts: text_sql.LABELLED_POSTS,
    text.label_coverage: text_sql.LABEL_COVERAGE,
    text.build_training_rows: text_sql.TRAINING_ROWS,
    text.training_vocabulary: text_sql.WORD_STATISTICS,
    text.embed_posts: text_sql.POST_FEATURES,
    text.unknown_word_share: text_sql.UNKNOWN_WORDS,
    trend.minute_mean_ask: trend_sql.MINUTE_MEANS,
    trend.refresh_trend: trend_sql.APPENDED_TREND,
    trend.refresh_trend_scheduled: trend_sql.SCHEDULED_TREND,
    trend.repair_trend: trend_sql.REPAIRED_TREND,
    trend.trend_backlog: trend_sql.TREND_BACKLOG,
    trend.rebuild_trend_by_symbol: trend_sql.SYMBOL_TREND,
    trend.trend_by_bucket_width: trend_sql.TREND_BY_WIDTH,
    trend.minute_price_bars: trend_sql.PRICE_BARS,
    trend.late_quote_effect: trend_sql.LATE_QUOTE_EFFECT,
    trend.grace_period_effect: trend_sql.GRACE_PERIOD_EFFECT,
    trend.price_move_after_post: trend_sql.PRICE_MOVES,
}

WALL_CLOCK_QUERIES = {
    ingest.ingest_quotes: ingest_sql.INGESTED_QUOTES,
    ingest.ingest_posts_scored: ingest_sql.SCORED_POSTS,
    ingest.restart_with_model: ingest_sql.POSTS_AROUND_ROLLOUT,
}


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward, empty):
    """Yield a future of result rows per selected case. Jobs mostly wait on data this small, so run them concurrently."""
    archives = {"sample": sample, "awkward": awkward, "empty": empty}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["job"], archives[params["archive_dir"]]) for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            lambda job, archive_dir: collect_records(job(spark, archive_dir)), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_MATCH_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_sql(results, archive_dir, job):
    assert_same_rows(
        results[job, archive_dir].result(),
        run_sql(archive_dir, EXACT_MATCH_QUERIES[job]),
    )


@pytest.mark.parametrize("job", WALL_CLOCK_QUERIES, ids=lambda job: job.__name__)
def test_ingest_matches_sql_except_processing_time(results, archive_dir, job):
    stored_rows = results[job, archive_dir].result()
    for row in stored_rows:
        was_processed = row.get("prediction", True) is not None
        assert (row.pop("processedat") is not None) == was_processed
    assert_same_rows(stored_rows, run_sql(archive_dir, WALL_CLOCK_QUERIES[job]))
