"""DuckDB reference queries for ``tickmood.plans.ingest``. Columns that hold wall-clock times are omitted."""

from tickmood.plans.shared_sql import build_query, trend_sql

INGESTED_QUOTES = build_query(
    """
    SELECT msg_offset, "timestamp", askprice, askqty, bidprice, bidqty, symbol FROM valid_quotes"""
)

UNSCORED_POSTS = build_query("""
    SELECT msg_offset, "timestamp", receivedat, text, CAST(NULL AS BOOLEAN) AS prediction,
           CAST(NULL AS TIMESTAMP) AS processedat
    FROM valid_posts""")

SCORED_POSTS = build_query("""
    SELECT msg_offset, "timestamp", receivedat, text, up AS prediction
    FROM valid_posts JOIN text_scores USING (text)""")

POSTS_AROUND_ROLLOUT = build_query("""
    SELECT msg_offset, "timestamp", CASE WHEN appendedat >= '2024-03-08 06:00' THEN up END AS prediction
    FROM valid_posts JOIN text_scores USING (text)""")

SERVICE_MINUTES = build_query(
    """
    SELECT * FROM (SELECT date_trunc('minute', "timestamp") AS "timestamp", count(*) FILTER (up IS NULL) AS quotes,
                          count(up) AS posts, count(*) FILTER (up) AS up_posts
                   FROM arrivals GROUP BY 1)
    LEFT JOIN (SELECT * EXCLUDE (symbol) FROM live_trend) USING ("timestamp")""",
    arrivals="""
        SELECT "timestamp", up FROM valid_posts JOIN text_scores USING (text)
        UNION ALL SELECT "timestamp", NULL FROM valid_quotes""",
    live_trend=trend_sql(
        "(SELECT * REPLACE ('' AS symbol) FROM valid_quotes WHERE rtrim(symbol, ' ') = 'BTCUSDT')"
    ),
)
