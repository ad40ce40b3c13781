"""Those results of ``tickmood.llm.queries`` that DuckDB SQL can state, over views named like the tables."""

import string

from tickmood.llm.frames import WORD_PATTERN


def _words(pattern: str) -> str:
    lowercase_expr = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_expr}, '{pattern}')"


TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0) AS BIGINT) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""

BENCHMARK_HITS = f"""
    WITH texts AS (SELECT doc_id, {_words(WORD_PATTERN)} AS w FROM documents),
    windows AS (
        SELECT DISTINCT item_id, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
        FROM (SELECT item_id, {_words(WORD_PATTERN)} AS w FROM benchmark) WHERE len(w) > 0),
    stretches AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)),
    runs AS (SELECT doc_id, place, ahead[:width] AS run FROM stretches, (SELECT DISTINCT len(run) width FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
        FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM runs JOIN windows USING (run))
        GROUP BY 1)
    SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

TEXTS_WITHOUT_BOILERPLATE = """
    WITH numbered AS (
        SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS pieces FROM documents)),
    trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered),
    boilerplate AS (
        SELECT source, content, true AS goes
        FROM trimmed JOIN (SELECT source, count(*) AS total FROM documents GROUP BY 1) USING (source)
        WHERE content <> '' GROUP BY source, content, total
        HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) > 0.02 * total),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
               count(*) AS n_lines, count(goes) AS n_removed
        FROM trimmed LEFT JOIN boilerplate USING (source, content) GROUP BY 1)
    SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
