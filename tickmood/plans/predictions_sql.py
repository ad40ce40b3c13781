"""DuckDB SQL equivalents of the plans in ``tickmood.plans.predictions``, using their default arguments."""

from tickmood.plans.shared_sql import pearson_sql, build_query, trend_sql


def _confusion_counts_sql(predicted_up: str) -> str:
    return f"""
        count(*) FILTER ({predicted_up} AND label = 1) AS tp, count(*) FILTER ({predicted_up} AND label = 0) AS fp,
        count(*) FILTER (NOT {predicted_up} AND label = 0) AS tn, count(*) FILTER (NOT {predicted_up} AND label = 1) AS fn"""


def _account_id_sql(json_path: str) -> str:
    digits = f"regexp_extract(CAST(json_extract(body, '$.{json_path}.id') AS VARCHAR), '^-?[0-9]+$')"
    return f"TRY_CAST({digits} AS BIGINT)"


_MEAN_RECALL = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"
_LABELLED_SCORES = (
    "SELECT label, probability FROM labelled_posts JOIN text_scores USING (text)"
)

STORED_PREDICTIONS = build_query(
    'SELECT id, "timestamp", prediction FROM stored_posts WHERE prediction IS NOT NULL'
)

POST_SCORES = build_query("""
    SELECT id, probability, up AS prediction, up <> p.prediction AS changed
    FROM stored_posts p JOIN text_scores USING (text)""")

DAILY_ACCURACY = build_query(f"""
    SELECT *, {_MEAN_RECALL} AS auc
    FROM (SELECT coalesce(utc_day, 'all') AS span, {_confusion_counts_sql("prediction")}
          FROM (SELECT *, strftime("timestamp", '%Y-%m-%d') AS utc_day FROM labelled_posts)
          WHERE prediction IS NOT NULL GROUP BY ROLLUP (utc_day))""")

# Compute AUC from the rank sum of the positive class (Mann-Whitney U), using average ranks for ties.
MODEL_AUC = build_query(
    f"""
    SELECT posts, tp + fn AS up_posts, {_MEAN_RECALL} AS auc_hard,
           (rank_sum - up_posts * (up_posts + 1) / 2) / nullif(up_posts * (posts - up_posts), 0) AS auc
    FROM (SELECT count(*) AS posts, {_confusion_counts_sql("probability > 0.5")}, sum(mean_rank * label) AS rank_sum
          FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
                FROM judged WINDOW by_score AS (ORDER BY probability)))""",
    judged=_LABELLED_SCORES,
)

ROC_TABLE = build_query(
    f"""
    SELECT CAST(threshold AS INTEGER) AS threshold_percent, {_confusion_counts_sql("probability > threshold / 100")}
    FROM (SELECT *, unnest(range(1, 100)) AS threshold FROM (SELECT * FROM judged UNION ALL SELECT NULL, NULL))
    GROUP BY 1""",
    judged=_LABELLED_SCORES,
)

VOTE_BACKTEST = build_query("""
    SELECT *, avg(CAST(hit AS INTEGER)) OVER (ORDER BY "timestamp") AS running_hit_rate
    FROM (SELECT date_trunc('minute', "timestamp") AS "timestamp", count(*) AS votes,
                 count(*) FILTER (prediction) AS up_votes, up_votes >= votes / 2 AS called_up,
                 called_up = (max(label) = 1) AS hit
          FROM labelled_posts WHERE prediction IS NOT NULL GROUP BY 1)""")

LEAD_LAG_CORRELATION = build_query(
    f"""
    SELECT CAST(offset_minutes AS INTEGER) AS offset_minutes, count(move) AS minute_count,
           {pearson_sql("mood", "move")} AS mood_correlation, {pearson_sql("volume", "abs(move)")} AS volume_correlation
    FROM range(-10, 11) offsets(offset_minutes) LEFT JOIN paired USING (offset_minutes) GROUP BY 1""",
    means="""
        SELECT date_trunc('minute', "timestamp") AS bucket, avg(CAST(askprice AS DECIMAL(28, 8))) AS mean
        FROM tracked_quotes GROUP BY 1""",
    moves="""
        SELECT a.bucket, b.mean / a.mean - 1 AS move
        FROM means a JOIN means b ON b.bucket = a.bucket + INTERVAL 1 MINUTE WHERE a.mean <> 0""",
    moods="""
        SELECT date_trunc('minute', "timestamp") AS bucket, count(*) AS volume, avg(CAST(prediction AS INTEGER)) AS mood
        FROM stored_posts WHERE prediction IS NOT NULL GROUP BY 1""",
    paired="""
        SELECT date_diff('minute', p.bucket, m.bucket) AS offset_minutes, mood, volume, move
        FROM moods p
        JOIN moves m ON m.bucket BETWEEN p.bucket - INTERVAL 10 MINUTE AND p.bucket + INTERVAL 10 MINUTE""",
)

POSITIONS = build_query(
    """
    SELECT * EXCLUDE (gain), CAST(gain AS DOUBLE) AS profit,
           CASE WHEN gain IS NOT NULL THEN CAST(sum(gain) OVER (ORDER BY opened_at) AS DOUBLE) END AS total_profit
    FROM (SELECT *, (CAST(close_price AS DECIMAL(28, 8)) - CAST(open_price AS DECIMAL(28, 8)))
                    * if(side = 'long', 1, -1) AS gain
          FROM held)""",
    calls="""
        SELECT date_trunc('minute', processedat) + INTERVAL 1 MINUTE AS traded_in,
               if(avg(CAST(prediction AS INTEGER)) >= 0.5, 'long', 'short') AS side
        FROM stored_posts WHERE processedat IS NOT NULL AND prediction IS NOT NULL GROUP BY 1""",
    first_quotes="""
        SELECT *, date_trunc('minute', "timestamp") AS traded_in FROM tracked_quotes
        WHERE isfinite(bidprice) AND askprice > 0 AND bidprice > 0
        QUALIFY row_number() OVER (PARTITION BY traded_in ORDER BY "timestamp", id) = 1""",
    turns="""
        SELECT "timestamp" AS opened_at, side, if(side = 'long', askprice, bidprice) AS open_price
        FROM calls JOIN first_quotes USING (traded_in)
        QUALIFY side IS DISTINCT FROM lag(side) OVER (ORDER BY traded_in)""",
    held="""
        SELECT *, lead(opened_at) OVER (ORDER BY opened_at) AS closed_at,
               lead(open_price) OVER (ORDER BY opened_at) AS close_price
        FROM turns""",
)

ACCOUNT_STATS = build_query(
    """
    SELECT account_id, screen_name, coalesce(posts, 0) AS posts, coalesce(reposts, 0) AS reposts_received,
           coalesce(labelled, 0) AS labelled, coalesce(hits, 0) AS hits, hits / nullif(labelled, 0) AS hit_rate
    FROM authors FULL JOIN (SELECT reposted AS account_id, count(*) AS reposts FROM first_posts GROUP BY 1)
         USING (account_id)
    WHERE account_id IS NOT NULL""",
    first_posts=f"""
        SELECT msg_offset, date_trunc('minute', "timestamp") AS "timestamp", text,
               {_account_id_sql("user")} AS account_id, {_account_id_sql("retweeted_status.user")} AS reposted,
               CASE WHEN json_type(body, '$.user.screen_name') = 'VARCHAR'
                    THEN json_extract_string(body, '$.user.screen_name') END AS screen_name
        FROM valid_posts QUALIFY post_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY post_id)""",
    live_trend=trend_sql(
        "(SELECT * REPLACE ('' AS symbol) FROM valid_quotes WHERE rtrim(symbol, ' ') = 'BTCUSDT')"
    ),
    authors="""
        SELECT account_id, arg_max_null(screen_name, msg_offset) AS screen_name, count(*) AS posts,
               count(asktrend) AS labelled, count(*) FILTER (up = asktrend) AS hits
        FROM first_posts JOIN text_scores USING (text) LEFT JOIN live_trend USING ("timestamp") GROUP BY 1""",
)
