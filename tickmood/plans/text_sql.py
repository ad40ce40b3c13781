"""DuckDB SQL equivalents of the ``tickmood.plans.text`` plans with their default arguments."""

from tickmood.plans.shared_sql import build_query, trend_sql

KEYWORD_POSTS = build_query(r"""
    SELECT id, "timestamp", text,
           list_sort(list_intersect(regexp_extract_all(lower(text), '[\pL\pN_]+'), ['bitcoin', 'btc', 'mining']))
               AS terms
    FROM stored_posts WHERE len(terms) > 0""")

CLEAN_TOKENS = build_query(
    "SELECT id, tokens FROM stored_posts JOIN text_tokens USING (text)"
)

STEMMED_WORDS = build_query(
    "SELECT id, words FROM stored_posts JOIN text_words USING (text)"
)

LABELLED_POSTS = build_query(
    'SELECT id, "timestamp", text, label = 1 AS nextminasktrend, label FROM labelled_posts'
)

LABEL_COVERAGE = build_query("""
    SELECT CAST(bucket AS DATE) AS utc_day, count(*) AS posts,
           count(*) FILTER (fate = 'up') AS up_posts, count(*) FILTER (fate = 'down') AS down_posts,
           count(*) FILTER (fate = 'waiting') AS waiting_posts, count(*) FILTER (fate = 'gap') AS gap_posts,
           count(DISTINCT bucket) FILTER (fate = 'gap') AS gap_minutes
    FROM (SELECT bucket,
                 CASE WHEN asktrend THEN 'up' WHEN NOT asktrend THEN 'down'
                      WHEN bucket <= (SELECT max("timestamp") FROM stored_trend) THEN 'gap' ELSE 'waiting' END AS fate
          FROM (SELECT date_trunc('minute', "timestamp") AS bucket FROM stored_posts)
          LEFT JOIN stored_trend ON "timestamp" = bucket)
    GROUP BY 1""")

TRAINING_ROWS = build_query(
    """
    SELECT id, p."timestamp", words, CAST(asktrend AS INTEGER) AS label
    FROM stored_posts p JOIN text_words USING (text)
    JOIN whole_trend t ON t."timestamp" = date_trunc('minute', p."timestamp")""",
    whole_trend=f"""
        SELECT "timestamp", asktrend FROM stored_trend
        UNION ALL
        SELECT "timestamp", asktrend FROM ({trend_sql("tracked_quotes")})
        WHERE coalesce("timestamp" > (SELECT max("timestamp") FROM stored_trend), true)""",
)

WORD_STATISTICS = build_query("""
    SELECT *, up_posts / posts / (SELECT nullif(avg(label), 0) FROM labelled_posts) AS lift
    FROM (SELECT word, count(*) AS occurrences, count(DISTINCT id) AS posts,
                 count(DISTINCT id) FILTER (label = 1) AS up_posts
          FROM labelled_posts JOIN word_uses USING (text) GROUP BY word)""")

POST_FEATURES = build_query("""
    SELECT id, CAST(word_count AS INTEGER) AS word_count, CAST(known_count AS INTEGER) AS known_count, f1, f2, f3
    FROM stored_posts JOIN text_features USING (text)""")

UNKNOWN_WORDS = build_query("""
    SELECT date_trunc('hour', "timestamp") AS "timestamp", count(*) AS posts,
           CAST(sum(f.word_count) AS BIGINT) AS word_count,
           CAST(sum(f.word_count - known_count) AS BIGINT) AS unknown_count,
           sum(f.word_count - known_count) / nullif(sum(f.word_count), 0) AS unknown_share,
           count(*) FILTER (known_count = 0) AS blind_posts
    FROM stored_posts JOIN text_features f USING (text) GROUP BY 1""")

# The exact counts that vocabulary_size_estimate approximates.
VOCABULARY_SIZES = build_query("""
    SELECT utc_day, count(word) AS word_count, count(DISTINCT word) AS day_vocabulary,
           CAST(sum(count(DISTINCT word) FILTER (is_new)) OVER (ORDER BY utc_day) AS BIGINT) AS total_vocabulary
    FROM (SELECT *, utc_day = min(utc_day) OVER (PARTITION BY word) AS is_new
          FROM (SELECT CAST("timestamp" AS DATE) AS utc_day, word FROM stored_posts LEFT JOIN word_uses USING (text)))
    GROUP BY utc_day ORDER BY utc_day""")
