"""DuckDB SQL equivalents of the ``tickmood.plans.trend`` plans with their default arguments."""

from tickmood.plans.shared_sql import build_query, trend_sql

_PENDING_QUOTES = """
    SELECT * FROM tracked_quotes
    WHERE "timestamp" < TIMESTAMP '2024-03-07 23:58:00'
      AND coalesce("timestamp" >= (SELECT max("timestamp") FROM stored_trend) + INTERVAL 1 MINUTE, true)"""


def _trend_after_run_sql(table: str, run_date: str) -> str:
    visible_quotes_sql = f"""(
        SELECT * FROM tracked_quotes
        WHERE coalesce(processedat, "timestamp") <= TIMESTAMP '{run_date} 00:00:30' AND "timestamp" < TIMESTAMP '{run_date}'
          AND coalesce("timestamp" >= (SELECT max("timestamp") FROM {table}) + INTERVAL 1 MINUTE, true))"""
    return f"""
        SELECT * FROM {table}
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '{run_date} 00:00:30' AS run_at FROM ({trend_sql(visible_quotes_sql)})"""


def _grace_period_effect_sql(seconds: int) -> str:
    is_on_time = f'appendedat <= "timestamp" + INTERVAL {seconds} SECOND'
    return f"""
        SELECT {seconds} AS grace_seconds, (SELECT count(*) FROM valid_quotes WHERE NOT {is_on_time}) AS late_quotes,
               count(*) AS trend_rows, count(*) FILTER (live.asktrend IS NULL) AS missing_rows,
               count(*) FILTER (live.asktrend <> whole.asktrend) AS wrong_flags
        FROM ({trend_sql("valid_quotes")}) whole
        LEFT JOIN ({trend_sql(f"(SELECT * FROM valid_quotes WHERE {is_on_time})")}) live USING (symbol, "timestamp")
        HAVING EXISTS (FROM valid_quotes)"""


MINUTE_MEANS = build_query("""
    SELECT symbol, date_trunc('minute', "timestamp") AS "timestamp", count(*) AS quotes, avg(askprice) AS avgaskprice
    FROM priced_quotes GROUP BY 1, 2""")

APPENDED_TREND = build_query(
    f"SELECT * EXCLUDE (symbol) FROM ({trend_sql('pending')})", pending=_PENDING_QUOTES
)

SCHEDULED_TREND = build_query(
    'SELECT "timestamp", asktrend, avgaskprice, run_at FROM run_4',
    run_0='SELECT CAST(NULL AS TIMESTAMP) AS "timestamp" WHERE false',
    run_1=_trend_after_run_sql("run_0", "2024-03-05"),
    run_2=_trend_after_run_sql("run_1", "2024-03-06"),
    run_3=_trend_after_run_sql("run_2", "2024-03-07"),
    run_4=_trend_after_run_sql("run_3", "2024-03-08"),
)

REPAIRED_TREND = build_query(
    """
    SELECT "timestamp", coalesce(r.asktrend, s.asktrend) AS asktrend,
           coalesce(r.avgaskprice, s.avgaskprice) AS avgaskprice,
           CASE WHEN s.id IS NULL THEN 'inserted' WHEN r.symbol IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
           coalesce(r.asktrend <> s.asktrend, false) AS flipped
    FROM recomputed r FULL JOIN stored_trend s USING ("timestamp")""",
    recomputed=trend_sql("tracked_quotes"),
)

TREND_BACKLOG = build_query(
    """
    SELECT *, CAST(trunc(date_diff('second', mark, TIMESTAMP '2024-03-07 23:58:20') / 60) AS BIGINT) AS minutes_behind
    FROM (SELECT (SELECT max("timestamp") FROM stored_trend) AS mark, count(*) AS pending_quotes,
                 count(DISTINCT date_trunc('minute', "timestamp")) AS pending_minutes
          FROM pending)""",
    pending=_PENDING_QUOTES,
)

SYMBOL_TREND = build_query(f"SELECT * FROM ({trend_sql('priced_quotes')})")

TREND_BY_WIDTH = build_query(
    " UNION ALL ".join(
        f"SELECT symbol, {minutes} AS width_minutes, * EXCLUDE (symbol) FROM ({trend_sql('priced_quotes', minutes)})"
        for minutes in (5, 15, 60)
    )
)

PRICE_BARS = build_query("""
    SELECT symbol, date_trunc('minute', q."timestamp") AS "timestamp",
           first(askprice ORDER BY q."timestamp", id) AS open_ask, max(askprice) AS high_ask, min(askprice) AS low_ask,
           last(askprice ORDER BY q."timestamp", id) AS close_ask,
           avg(CAST(askprice AS DECIMAL(28, 8)) - CAST(bidprice AS DECIMAL(28, 8))) AS mean_spread, count(*) AS quotes
    FROM priced_quotes q WHERE isfinite(bidprice) GROUP BY 1, 2""")

LATE_QUOTE_EFFECT = build_query("""
    SELECT symbol, bucket AS "timestamp", count(*) AS quotes, count(*) FILTER (late) AS late_quotes,
           avg(askprice) FILTER (late IS NOT TRUE) AS mean_at_close, avg(askprice) AS final_mean
    FROM (SELECT *, date_trunc('minute', "timestamp") AS bucket, processedat >= bucket + INTERVAL 1 MINUTE AS late
          FROM priced_quotes)
    GROUP BY 1, 2 HAVING bool_or(late)""")

GRACE_PERIOD_EFFECT = build_query(
    " UNION ALL ".join(map(_grace_period_effect_sql, (1, 10, 60, 600, 3600)))
)

PRICE_MOVES = build_query(
    """
    SELECT *, ask_after >= ask_before AS moved_up
    FROM (SELECT p.id, p."timestamp",
                 CASE WHEN a.quoted >= p."timestamp" - INTERVAL 5 MINUTE THEN a.ask END AS ask_before,
                 CASE WHEN b.quoted >= p."timestamp" - INTERVAL 4 MINUTE THEN b.ask END AS ask_after
          FROM stored_posts p
          ASOF LEFT JOIN asks a ON p."timestamp" >= a.quoted
          ASOF LEFT JOIN asks b ON p."timestamp" + INTERVAL 1 MINUTE >= b.quoted)""",
    asks='SELECT "timestamp" AS quoted, arg_max(askprice, id) AS ask FROM tracked_quotes GROUP BY 1',
)
