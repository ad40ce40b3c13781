"""DuckDB reference queries for ``tickmood.plans.feeds``, excluding results with JSON text, whose format can vary."""

from tickmood.plans.shared_sql import build_query


def _feed_quality_sql(feed: str, source_table: str, dedup_key: str, grace: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, date_trunc('hour', appendedat) AS "timestamp", count(*) AS messages,
               count(reason) AS rejected,
               count(*) FILTER (reason IS NULL AND appendedat > m."timestamp" + INTERVAL {grace}) AS late,
               count(*) FILTER (reason IS NULL AND appendedat < m."timestamp") AS early,
               count({dedup_key}) FILTER (reason IS NULL AND delivery > 1) AS repeated
        FROM (SELECT *, row_number() OVER (PARTITION BY reason, {dedup_key} ORDER BY appendedat) AS delivery
              FROM {source_table}) m
        GROUP BY 2"""


REJECTED_QUOTES = build_query(
    "SELECT msg_offset, reason, value FROM checked_quotes WHERE reason IS NOT NULL"
)

REJECTED_POSTS = build_query(
    "SELECT msg_offset, reason, value FROM checked_posts WHERE reason IS NOT NULL"
)

FEED_QUALITY = build_query(
    _feed_quality_sql(
        "quotes", "checked_quotes", "update_id || ' ' || symbol", "60 SECOND"
    )
    + " UNION ALL "
    + _feed_quality_sql("posts", "checked_posts", "post_id", "10 MINUTE")
)

ROUTED_POSTS = build_query(
    r"""
    SELECT topic, msg_offset, list(term ORDER BY term) AS terms, text, appendedat AS receivedat
    FROM texts JOIN routes ON list_bool_and([
        regexp_matches(lower(text), if(part[1] IN ('#', '$', '@'), '\', '(^|[^\pL\pN_])') || part || '($|[^\pL\pN_])')
        FOR part IN string_split(term, ' ')])
    GROUP BY ALL""",
    texts="""
        SELECT *, json_extract_string(body, '$.text') AS text FROM post_bodies
        WHERE json_type(body, '$.text') = 'VARCHAR'""",
    routes="""
        SELECT topic, unnest(tracked) AS term
        FROM (VALUES ('coin', ['bitcoin']), ('tags', ['#btc', '$btc', '@keplumu_1']),
                     ('phrases', ['bitcoin price', 'bitcoin cash', '#bitcoin rising'])) AS t(topic, tracked)""",
)
