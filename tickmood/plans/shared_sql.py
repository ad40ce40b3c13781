"""Shared DuckDB CTEs and SQL helpers for the ``*_sql`` modules.

Each archive table must be registered as a view of the same name. Output timestamps are timezone-naive UTC.
"""

import re

from tickmood.functions import porter
from tickmood.functions.text import STOP_WORDS

_STOP_WORDS_SQL = ", ".join("'" + word.replace("'", "''") + "'" for word in STOP_WORDS)

# During stemming, a y that acts as a consonant is encoded as Y.
_SYLLABLE = "[aeiouy][^aeiouy]"
_SHORT_STEM = "[^aeiouy]+[aeiouy][^aeiouywxY]"


def _suffix_step_sql(
    source: str, suffix_rules: dict[str, str], stem_pattern: str, unless: str = "false"
) -> str:
    replacements = ", ".join(
        f"'{suffix}': '{replacement}'" for suffix, replacement in suffix_rules.items()
    )
    return f"""
        SELECT token,
               CASE WHEN suffix <> '' AND regexp_matches(base, '{stem_pattern}') AND NOT ({unless})
                    THEN base || (MAP {{{replacements}}})[suffix] ELSE w END AS w
        FROM (SELECT *, regexp_extract(w, '({"|".join(suffix_rules)})$') AS suffix,
                     left(w, length(w) - length(suffix)) AS base
              FROM {source})"""


def _json_number_sql(key: str) -> str:
    value = f"TRY_CAST(json_extract_string(body, '$.{key}') AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _json_integer_sql(key: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that extracts a quoted or unquoted integer from the JSON column ``body``."""
    return f"TRY_CAST(regexp_extract(json_extract_string(body, '$.{key}'), '^-?[0-9]+$') AS {sql_type})"


def _epoch_seconds_sql(key: str) -> str:
    """Build SQL that parses epoch seconds from the JSON column ``body`` into a timestamp."""
    value = f"TRY_CAST(json_extract_string(body, '$.{key}') AS DECIMAL(24, 12))"
    return f"""CASE WHEN {value} >= 0 AND {value} < 253402300800
                    THEN make_timestamp(CAST(floor({value} * 1000000) AS BIGINT)) END"""


def _epoch_millis_sql(key: str) -> str:
    """Build SQL that parses epoch milliseconds from the JSON column ``body`` into a timestamp."""
    value = _json_integer_sql(key)
    return f"CASE WHEN {value} BETWEEN 0 AND 253402300799999 THEN make_timestamp({value} * 1000) END"


def _message_bodies_sql(topic: str) -> str:
    return f"""
        SELECT msg_offset, timezone('UTC', appendedat) AS appendedat, value,
               CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\\s*[{{]') THEN raw END AS body
        FROM (SELECT *, TRY(decode(value)) AS raw FROM {topic})"""


def trend_sql(quotes: str, minutes: int = 1) -> str:
    """Build a query that computes each symbol's trend from the relation ``quotes``."""
    return f"""
        WITH sums AS (
            SELECT symbol, time_bucket(INTERVAL {minutes} MINUTE, "timestamp") AS bucket, count(*) AS n,
                   sum(CAST(askprice AS DECIMAL(28, 8))) AS total, avg(askprice) AS mean
            FROM {quotes} GROUP BY ALL)
        SELECT a.symbol, a.bucket AS "timestamp", b.total * a.n >= a.total * b.n AS asktrend, a.mean AS avgaskprice
        FROM sums a JOIN sums b ON b.symbol = a.symbol AND b.bucket = a.bucket + INTERVAL {minutes} MINUTE"""


def pearson_sql(left: str, right: str) -> str:
    """Build a Pearson correlation expression that returns null instead of NaN when either input is constant."""
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


# Listed in dependency order: each CTE may reference only earlier ones.
_SHARED_CTES = {
    "stored_quotes": """
        SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', processedat) AS processedat,
                          rtrim(symbol, ' ') AS symbol)
        FROM price_quotes""",
    "stored_posts": """
        SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', receivedat) AS receivedat,
                          timezone('UTC', processedat) AS processedat)
        FROM social_posts""",
    "stored_trend": """SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM trend_history""",
    "priced_quotes": "SELECT * FROM stored_quotes WHERE isfinite(askprice)",
    "tracked_quotes": "SELECT * FROM priced_quotes WHERE symbol = 'BTCUSDT'",
    "labelled_posts": """
        SELECT p.*, CAST(t.asktrend AS INTEGER) AS label
        FROM stored_posts p JOIN stored_trend t
          ON p."timestamp" >= t."timestamp" AND p."timestamp" < t."timestamp" + INTERVAL 1 MINUTE""",
    "feed_timings": """
        SELECT 'quotes' AS feed, id, "timestamp" AS "time", epoch_us(processedat) - epoch_us("timestamp") AS delay
        FROM stored_quotes
        UNION ALL
        SELECT 'posts', id, receivedat, epoch_us(processedat) - epoch_us(receivedat) FROM stored_posts""",
    "quote_bodies": _message_bodies_sql("quote_messages"),
    "checked_quotes": f"""
        SELECT *, CASE WHEN body IS NULL THEN 'malformed' WHEN "timestamp" IS NULL THEN 'timestamp'
                       WHEN askprice IS NULL THEN 'askprice' WHEN askqty IS NULL THEN 'askqty'
                       WHEN bidprice IS NULL THEN 'bidprice' WHEN bidqty IS NULL THEN 'bidqty'
                       WHEN symbol IS NULL OR length(symbol) > 15 THEN 'symbol' END AS reason
        FROM (SELECT *, {_epoch_seconds_sql("timestamp")} AS "timestamp",
                     {_json_number_sql("a")} AS askprice, {_json_number_sql("A")} AS askqty,
                     {_json_number_sql("b")} AS bidprice, {_json_number_sql("B")} AS bidqty,
                     CASE WHEN json_type(body, '$.s') = 'VARCHAR' THEN json_extract_string(body, '$.s') END AS symbol,
                     CASE WHEN json_type(body, '$.u') <> 'VARCHAR' THEN {_json_integer_sql("u")} END AS update_id
              FROM quote_bodies)""",
    "valid_quotes": "SELECT * FROM checked_quotes WHERE reason IS NULL",
    "post_bodies": _message_bodies_sql("post_messages"),
    "checked_posts": f"""
        SELECT *, CASE WHEN body IS NULL THEN 'malformed' WHEN "timestamp" IS NULL THEN 'timestamp'
                       WHEN text IS NULL THEN 'text' END AS reason
        FROM (SELECT *, {_epoch_millis_sql("timestamp_ms")} AS "timestamp", {_epoch_seconds_sql("receivedat")} AS receivedat,
                     coalesce({_json_integer_sql("id_str")}, {_json_integer_sql("id")}) AS post_id,
                     CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN json_extract_string(body, '$.text') END
                         AS text
              FROM post_bodies)""",
    "valid_posts": "SELECT * FROM checked_posts WHERE reason IS NULL",
    "text_tokens": f"""
        SELECT text, list_filter(regexp_split_to_array(lower(text), '[ \\t-\\r]'),
                                 lambda token: token NOT IN ('', {_STOP_WORDS_SQL})) AS tokens
        FROM (SELECT text FROM stored_posts UNION SELECT text FROM valid_posts)""",
    "token_uses": "SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM text_tokens",
    "stem_start": "SELECT DISTINCT token, regexp_replace(token, '(^|[aeiouy])y', '\\1Y', 'g') AS w FROM token_uses",
    "stem_1a": _suffix_step_sql("stem_start", porter.PLURALS, ""),
    "stem_1b": f"""
        SELECT token,
               CASE WHEN w LIKE '%eed' THEN regexp_replace(w, '({_SYLLABLE}.*ee)d$', '\\1')
                    WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
                    WHEN regexp_matches(base, '(at|bl|iz|^{_SHORT_STEM})$') THEN base || 'e'
                    WHEN lower(base[-1]) = lower(base[-2]) AND regexp_matches(base, '[^aeiouylsz]$') THEN base[:-2]
                    ELSE base END AS w
        FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM stem_1a)""",
    "stem_1c": "SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\\1i') AS w FROM stem_1b",
    "stem_2": _suffix_step_sql("stem_1c", porter.DOUBLE_SUFFIXES, _SYLLABLE),
    "stem_3": _suffix_step_sql("stem_2", porter.DERIVATIONS, _SYLLABLE),
    "stem_4": _suffix_step_sql(
        "stem_3",
        porter.ENDINGS,
        f"{_SYLLABLE}.*{_SYLLABLE}",
        unless="regexp_matches(w, '[^st]ion$')",
    ),
    "stem_5a": f"""
        SELECT token, CASE WHEN regexp_full_match(w, '{_SHORT_STEM}e') THEN w
                           ELSE regexp_replace(w, '({_SYLLABLE}.*)e$', '\\1') END AS w
        FROM stem_4""",
    "stem_5b": f"""
        SELECT token, CASE WHEN w LIKE '%ll' AND regexp_matches(w, '{_SYLLABLE}.*{_SYLLABLE}') THEN w[:-2]
                           ELSE w END AS w
        FROM stem_5a""",
    "word_uses": """
        SELECT text, place, CASE WHEN length(token) <= 2 THEN token ELSE replace(w, 'Y', 'y') END AS word
        FROM token_uses JOIN stem_5b USING (token)""",
    "text_words": """
        SELECT text, coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS words
        FROM text_tokens LEFT JOIN word_uses USING (text) GROUP BY text""",
    "text_features": """
        SELECT text, count(word) AS word_count, count(vector) AS known_count,
               coalesce(sum(CAST(vector[1] AS DOUBLE)) / count(word), 0) AS f1,
               coalesce(sum(CAST(vector[2] AS DOUBLE)) / count(word), 0) AS f2,
               coalesce(sum(CAST(vector[3] AS DOUBLE)) / count(word), 0) AS f3
        FROM text_tokens LEFT JOIN word_uses USING (text) LEFT JOIN word_vectors USING (word) GROUP BY text""",
    "text_scores": """
        SELECT text, 1 / (1 + exp(-log_odds)) AS probability, log_odds > 0 AS up
        FROM (SELECT text, (SELECT intercept + coefficients[1] * f1 + coefficients[2] * f2 + coefficients[3] * f3
                            FROM model_weights) AS log_odds
              FROM text_features)""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Prefix ``select`` with a WITH clause containing the shared CTEs and ``extra_ctes`` that it depends on."""
    required_ctes, referencing_sql = [], select
    for name, body in reversed({**_SHARED_CTES, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", referencing_sql):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({body})")
            referencing_sql += f" {body}"
    return "WITH " + ",\n".join(required_ctes) + "\n" + select
