"""DuckDB SQL equivalents of the plans in ``tickmood.plans.live_tables``, using their default arguments."""

from tickmood.plans.shared_sql import build_query, trend_sql

_ON_TIME_TREND = trend_sql(
    '(SELECT * FROM valid_quotes WHERE appendedat <= "timestamp" + INTERVAL 60 SECOND)'
)

ON_TIME_TREND = build_query(f"SELECT * FROM ({_ON_TIME_TREND})")

ON_TIME_LABELS = build_query(f"""
    SELECT msg_offset, p."timestamp", text, CAST(asktrend AS INTEGER) AS label
    FROM valid_posts p JOIN ({_ON_TIME_TREND}) t ON t."timestamp" = date_trunc('minute', p."timestamp")
    WHERE symbol = 'BTCUSDT' AND appendedat <= p."timestamp" + INTERVAL 10 MINUTE""")

MINUTE_MEANS = build_query("""
    SELECT symbol, date_trunc('minute', "timestamp") AS "timestamp", count(*) AS quotes, avg(askprice) AS avgaskprice
    FROM valid_quotes GROUP BY 1, 2""")

LATEST_QUOTES = build_query(
    """
    SELECT symbol, msg_offset, "timestamp", askprice, askqty, bidprice, bidqty FROM valid_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, msg_offset DESC) = 1"""
)

MESSAGE_RATES = build_query("""
    SELECT date_trunc('minute', "time") AS "time", count(*) FILTER (feed = 'quotes') AS no_prices,
           count(*) FILTER (feed = 'posts') AS no_tweets
    FROM feed_timings WHERE "time" IS NOT NULL GROUP BY 1""")

SYMBOL_DELAYS = build_query("""
    SELECT id, symbol, "timestamp" AS "time",
           avg(epoch_us(processedat) - epoch_us("timestamp"))
               OVER (PARTITION BY symbol ORDER BY id ROWS 90 PRECEDING) / 1e6 AS delta_prices
    FROM stored_quotes""")

SLIDING_SIGNAL = build_query(
    """
    SELECT date_trunc('minute', "timestamp") - to_minutes(back) AS window_start, count(*) AS posts,
           avg(CAST(up AS INTEGER)) AS up_share
    FROM (SELECT *, unnest(range(5)) AS back FROM valid_posts JOIN text_scores USING (text)) GROUP BY 1"""
)

DEDUPLICATED_QUOTES = build_query(
    """
    SELECT msg_offset, symbol, update_id, "timestamp", askprice FROM valid_quotes
    QUALIFY update_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY symbol, update_id)"""
)

DEDUPLICATED_POSTS = build_query(
    """
    SELECT msg_offset, post_id, "timestamp", receivedat, text FROM valid_posts
    QUALIFY post_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY post_id)"""
)

# The exact counts that stream_frequent_words estimates.
HOURLY_TOKEN_COUNTS = build_query("""
    SELECT date_trunc('hour', "timestamp") AS "timestamp", token, count(*) AS uses
    FROM valid_posts JOIN token_uses USING (text) GROUP BY 1, 2""")
