"""DuckDB SQL equivalents of the plans in ``tickmood.plans.monitoring``, using their default arguments."""

from tickmood.plans.shared_sql import pearson_sql, build_query

_QUOTES_IN_RANGE = """feed_timings WHERE feed = 'quotes' AND "time" BETWEEN '2024-03-04 05:50' AND '2024-03-07 23:55'"""
_POSTS_IN_RANGE = """feed_timings WHERE feed = 'posts' AND "time" BETWEEN '2024-02-27 14:15' AND '2024-03-07 23:55'"""

_MINUTE_STATS = """
    SELECT feed, date_trunc('minute', "time") AS bucket, count(*) AS rate, count(delay) AS measured,
           sum(delay) / count(delay) AS mean_delay, max(delay) AS max_delay
    FROM feed_timings WHERE "time" IS NOT NULL GROUP BY 1, 2"""

QUOTE_DELAYS = build_query(f"""
    SELECT id, "time", avg(delay) OVER (ORDER BY "time", id ROWS 90 PRECEDING) / 1e6 AS delta_prices
    FROM {_QUOTES_IN_RANGE} ORDER BY "time", id""")

POST_DELAYS = build_query(f"""
    SELECT id, "time", avg(delay) OVER (ORDER BY "time", id ROWS 9 PRECEDING) / 1e6 AS delta_tweets
    FROM {_POSTS_IN_RANGE} ORDER BY "time", id""")

QUOTE_RATES = build_query(f"""
    SELECT date_trunc('minute', "time") AS "time", count(*) AS no_prices
    FROM {_QUOTES_IN_RANGE} GROUP BY 1 ORDER BY 1""")

POST_RATES = build_query(f"""
    SELECT date_trunc('minute', "time") AS "time", count(*) AS no_tweets
    FROM {_POSTS_IN_RANGE} GROUP BY 1 ORDER BY 1""")

RATE_SUMMARY = build_query(
    """
    SELECT feed, CAST(sum(rate) AS BIGINT) AS messages, count(*) AS minute_count, avg(rate) AS mean_rate,
           max(rate) AS peak_rate, first(bucket ORDER BY rate DESC, bucket) AS peak_time
    FROM feed_minutes GROUP BY feed""",
    feed_minutes=_MINUTE_STATS,
)

DELAY_SUMMARY = build_query(
    """
    SELECT feed, count(id) AS messages, count(delay) AS measured, avg(delay) / 1e6 AS mean_delay,
           max(delay) / 1e6 AS max_delay
    FROM (VALUES ('quotes'), ('posts')) feeds(feed) LEFT JOIN feed_timings USING (feed) GROUP BY feed"""
)

DELAY_SPIKES = build_query(
    """
    SELECT feed, min(bucket) AS start_time, count(*) AS minute_count, CAST(sum(measured) AS BIGINT) AS measured,
           max(max_delay) / 1e6 AS max_delay
    FROM (SELECT *, bucket - to_minutes(row_number() OVER (PARTITION BY feed ORDER BY bucket)) AS run
          FROM feed_minutes WHERE mean_delay > 2000000)
    GROUP BY feed, run""",
    feed_minutes=_MINUTE_STATS,
)

RATE_DELAY_CORRELATION = build_query(
    f"""
    SELECT feed, CAST(bucket AS DATE) AS utc_day, count(*) AS minute_count,
           {pearson_sql("rate", "mean_delay")} AS correlation
    FROM feed_minutes WHERE measured > 0 GROUP BY 1, 2""",
    feed_minutes=_MINUTE_STATS,
)

OUTAGES = build_query("""
    SELECT *, (epoch_us(resumed_at) - epoch_us(last_seen)) / 1e6 AS gap_seconds
    FROM (SELECT feed, lag("time") OVER (PARTITION BY feed ORDER BY "time") AS last_seen, "time" AS resumed_at
          FROM feed_timings WHERE "time" IS NOT NULL)
    WHERE gap_seconds > 120""")

DELIVERY_LAG = build_query("""
    SELECT *, sum(posts) OVER (ORDER BY lag_seconds) / sum(posts) OVER () AS cumulative_share
    FROM (SELECT CAST(floor((epoch_us(receivedat) - epoch_us("timestamp")) / 1e6) AS BIGINT) AS lag_seconds,
                 count(*) AS posts
          FROM stored_posts WHERE receivedat IS NOT NULL GROUP BY 1)""")

# The exact delays whose quantiles delay_percentiles estimates.
HOURLY_DELAYS = build_query("""
    SELECT feed, date_trunc('hour', "time") AS "timestamp", list(delay / 1e6 ORDER BY delay) AS delays
    FROM feed_timings WHERE delay IS NOT NULL GROUP BY 1, 2""")
