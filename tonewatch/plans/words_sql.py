"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.words`."""

from tonewatch.plans.shared_sql import (
    LATEST_BY_MODEL,
    DISTINCT_MESSAGES,
    WORDS,
    to_utc,
    to_utc_date,
    with_terms,
)

WORD_COUNTS = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({WORDS}) AS word FROM messages) GROUP BY word"""

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM ({WORD_COUNTS}) QUALIFY rank <= 10"""

TOP_WORDS_BY_CLASS = f"""
SELECT model, prediction,
       (row_number() OVER (PARTITION BY model, prediction ORDER BY count DESC, word))::INT AS rank,
       word, count, count / sum(count) OVER (PARTITION BY model, word) AS class_share
FROM (SELECT model, prediction, word, count(*) AS count
      FROM (SELECT model, prediction, unnest({WORDS}) AS word FROM {LATEST_BY_MODEL})
      WHERE lower(word) NOT IN (SELECT word FROM stop_words)
      GROUP BY ALL)
QUALIFY rank <= 10"""

_ALL_TEXTS = (
    f"(SELECT text FROM phrases UNION ALL SELECT text FROM {DISTINCT_MESSAGES})"
)

NEAREST_WORDS = """
WITH usable AS (
    SELECT word, vector::DOUBLE[] AS v FROM word_vectors
    WHERE len(list_filter(vector, lambda x: x <> 0)) > 0
),
units AS (
    SELECT word, list_transform(v, lambda x: x / length)::DOUBLE[50] AS v
    FROM (SELECT *, sqrt(list_dot_product(v, v)) AS length FROM usable)
),
nearest AS (
    SELECT word,
        min_by({'neighbour': neighbour, 'cosine': cosine}, (-round(cosine, 9), neighbour), 10)
            AS found
    FROM (
        SELECT a.word, b.word AS neighbour, array_dot_product(a.v, b.v) AS cosine
        FROM units a JOIN units b ON a.word <> b.word
    )
    GROUP BY word
)
SELECT word, generate_subscripts(found, 1)::INT AS rank, unnest(found, recursive := true)
FROM nearest
"""

VOCABULARY_SIZES = f"""
WITH counts AS (
    SELECT count(*) AS n FROM (SELECT unnest(terms) AS term FROM {with_terms(_ALL_TEXTS)})
    GROUP BY term)
SELECT min_count, count(n) AS vocabulary, coalesce(sum(n), 0)::BIGINT AS occurrences,
       coalesce(sum(n), 0) / (SELECT sum(n) FROM counts) AS coverage
FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS min_count) LEFT JOIN counts ON n >= min_count
GROUP BY min_count"""

DAILY_COVERAGE = f"""
WITH cleaned AS (FROM {with_terms(DISTINCT_MESSAGES)}),
known AS (
    SELECT message_id, count(*) AS hits
    FROM (SELECT message_id, unnest(terms) AS word FROM cleaned) JOIN word_vectors USING (word)
    GROUP BY message_id),
sized AS (
    SELECT {to_utc_date("received_at")} AS day, len(terms) AS n, coalesce(hits, 0) AS hits
    FROM cleaned LEFT JOIN known USING (message_id))
SELECT day, count(*) AS messages, sum(n)::BIGINT AS terms, sum(n - hits)::BIGINT AS unknown_terms,
       sum(n - hits) / nullif(sum(n), 0) AS unknown_share,
       count(*) FILTER (hits = 0) AS blind_messages
FROM sized GROUP BY day"""

UNKNOWN_TERMS = f"""
SELECT (row_number() OVER (ORDER BY messages DESC, term))::INT AS rank, *
FROM (SELECT term, count(DISTINCT message_id) AS messages, count(*) AS occurrences,
             {to_utc("min(received_at)")} AS first_seen
      FROM (SELECT message_id, received_at, unnest(terms) AS term FROM {with_terms(DISTINCT_MESSAGES)})
      WHERE term <> '' AND term NOT IN (SELECT word FROM word_vectors)
      GROUP BY term)
QUALIFY rank <= 100"""
