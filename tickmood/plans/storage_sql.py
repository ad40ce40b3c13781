"""DuckDB SQL equivalents of the plans in ``tickmood.plans.storage``, using their default arguments."""

from tickmood.plans.shared_sql import build_query


def _duplicate_count_sql(table: str, check_name: str, columns: str) -> str:
    distinct_count_sql = (
        f"SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})"
    )
    return f"SELECT '{table}', '{check_name}', count(*) - ({distinct_count_sql}) FROM {table}"


def _failure_count_sql(table: str, check_name: str, condition: str) -> str:
    return f"SELECT '{table}', '{check_name}', count(*) FROM {table} WHERE {condition}"


DAILY_TABLE_STATS = build_query("""
    SELECT table_name, CAST("timestamp" AS DATE) AS utc_day, count(*) AS row_count, min("timestamp") AS first_time,
           max("timestamp") AS last_time, min(id) AS min_id, max(id) AS max_id
    FROM (SELECT 'price_quotes' AS table_name, id, "timestamp" FROM stored_quotes
          UNION ALL SELECT 'social_posts', id, "timestamp" FROM stored_posts
          UNION ALL SELECT 'trend_history', id, "timestamp" FROM stored_trend)
    GROUP BY 1, 2""")

QUOTE_RANGE = build_query(
    """
    SELECT * FROM stored_quotes
    WHERE symbol = 'BTCUSDT' AND "timestamp" BETWEEN '2024-03-05 14:00' AND '2024-03-07 00:00'"""
)

ALL_POSTS = build_query("SELECT * FROM stored_posts")

AUDIT = build_query(
    "SELECT * FROM findings f(table_name, check_name, bad_rows)",
    findings=" UNION ALL ".join(
        [
            _duplicate_count_sql("price_quotes", "repeated_key", '"timestamp", id'),
            _duplicate_count_sql(
                "price_quotes", "repeated_content", "* EXCLUDE (id, processedat)"
            ),
            _failure_count_sql("price_quotes", "unstamped", "processedat IS NULL"),
            _failure_count_sql(
                "price_quotes", "negative_delay", 'processedat < "timestamp"'
            ),
            _failure_count_sql(
                "price_quotes",
                "bad_price",
                "NOT (isfinite(askprice) AND askprice > 0 AND isfinite(bidprice) AND bidprice > 0)",
            ),
            _failure_count_sql(
                "price_quotes", "long_symbol", "length(rtrim(symbol, ' ')) > 15"
            ),
            _duplicate_count_sql("social_posts", "repeated_key", '"timestamp", id'),
            _duplicate_count_sql(
                "social_posts",
                "repeated_content",
                "* EXCLUDE (id, processedat, prediction)",
            ),
            _failure_count_sql("social_posts", "unstamped", "processedat IS NULL"),
            _failure_count_sql(
                "social_posts", "negative_delay", "processedat < receivedat"
            ),
            _duplicate_count_sql("trend_history", "repeated_key", '"timestamp"'),
            """SELECT 'trend_history', 'wrong_flag', count(*)
               FROM stored_trend a JOIN stored_trend b ON b."timestamp" = a."timestamp" + INTERVAL 1 MINUTE
               WHERE a.asktrend <> (b.avgaskprice >= a.avgaskprice)""",
        ]
    ),
)

MISSING_QUOTES = build_query("""
    SELECT min(msg_offset) AS msg_offset, "timestamp", askprice, askqty, bidprice, bidqty, symbol
    FROM (SELECT * REPLACE (rtrim(symbol, ' ') AS symbol) FROM valid_quotes)
    ANTI JOIN stored_quotes USING ("timestamp", askprice, askqty, bidprice, bidqty, symbol)
    GROUP BY ALL""")

MISSING_POSTS = build_query(
    """
    SELECT msg_offset, "timestamp", receivedat, text
    FROM valid_posts ANTI JOIN stored_posts USING ("timestamp", text)
    QUALIFY row_number() OVER (PARTITION BY "timestamp", text ORDER BY msg_offset) = 1"""
)

BACKFILLED_POSTS = build_query("""
    SELECT id, "timestamp", processedat, coalesce(p.prediction, up) AS prediction, p.prediction IS NULL AS backfilled
    FROM stored_posts p JOIN text_scores USING (text)""")

QUOTE_RETENTION_SUMMARY = build_query(
    """
    SELECT symbol, CAST("timestamp" AS DATE) AS utc_day, count(*) FILTER (NOT goes) AS kept_quotes,
           count(DISTINCT date_trunc('minute', "timestamp")) FILTER (goes) AS summary_rows,
           count(*) FILTER (goes) AS retired_quotes, favg(askprice) FILTER (isfinite(askprice)) AS avgaskprice
    FROM judged GROUP BY 1, 2""",
    judged="""
        SELECT *, "timestamp" < '2024-03-06' AND NOT (symbol = 'BTCUSDT' AND coalesce(
                      "timestamp" >= (SELECT max("timestamp") FROM stored_trend) + INTERVAL 1 MINUTE, true)) AS goes
        FROM stored_quotes""",
)
