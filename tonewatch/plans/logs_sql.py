"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.logs`."""

from tonewatch.plans.shared_sql import (
    COMBINED_LOGS,
    COMPARISON,
    DECIMAL_PATTERN,
    LATEST_BY_MODEL,
    DISTINCT_MESSAGES,
    WORDS,
    select_latest,
    sentiment_counts,
    split_line,
    to_utc,
    to_utc_date,
)

_PARSED_LINES = rf"""(
    SELECT model, file_name, line_no, fields[2] AS text,
           try_strptime(fields[1], '%Y-%m-%dT%H:%M:%S.%gZ') AS logged_at,
           try_cast(fields[3] AS DOUBLE) AS prediction,
           logged_at IS NOT NULL AND regexp_full_match(fields[3], {DECIMAL_PATTERN})
               AND regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z') AS ok
    FROM (SELECT *, {split_line(",", 3)} AS fields FROM log_lines WHERE is_committed))"""

VALID_LOG_LINES = (
    f"SELECT model, logged_at, text, prediction FROM {_PARSED_LINES} WHERE ok"
)

SKIPPED_LOG_LINES = f"""
SELECT model, count(*) AS lines, count(*) FILTER (NOT ok) AS skipped
FROM {_PARSED_LINES} GROUP BY model"""

PAIRED_LOG_LINES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model, text ORDER BY logged_at, file_name, line_no)
              AS occurrence
    FROM {_PARSED_LINES} WHERE ok)
SELECT text, occurrence, a.logged_at, a.prediction AS logreg_class, b.prediction AS forest_class
FROM numbered a JOIN numbered b USING (text, occurrence)
WHERE a.model = 'logreg' AND b.model = 'forest'"""

MODEL_COMPARISON = (
    f"SELECT * REPLACE ({to_utc('logged_at')} AS logged_at) FROM {COMPARISON}"
)

LATEST_COMPARISONS = f"""
SELECT (row_number() OVER (ORDER BY logged_at DESC, message_id DESC))::INT AS rank, *
FROM ({MODEL_COMPARISON}) QUALIFY rank <= 20"""

COMPARISON_WORD_COUNTS = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({WORDS}) AS word FROM {COMPARISON})
GROUP BY word"""

CLASS_PAIRS = f"""
SELECT logreg_class, forest_class, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM {COMPARISON} GROUP BY logreg_class, forest_class"""

_CHANCE_AGREEMENT = " + ".join(
    f"avg((logreg_class = {k})::INT) * avg((forest_class = {k})::INT)" for k in range(3)
)

DAILY_AGREEMENT = f"""
SELECT day, messages, agreement, (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM (SELECT {to_utc_date("logged_at")} AS day, count(*) AS messages,
             avg((logreg_class = forest_class)::INT) AS agreement, {_CHANCE_AGREEMENT} AS chance
      FROM {COMPARISON} GROUP BY day)"""

DISPUTED_TEXTS = f"""
SELECT (row_number() OVER (ORDER BY disputed DESC, text))::INT AS rank, *
FROM (SELECT coalesce(text, '') AS text, count(*) FILTER (logreg_class <> forest_class) AS disputed,
             count(*) AS messages
      FROM {COMPARISON} GROUP BY 1 HAVING disputed > 0)
QUALIFY rank <= 20"""

TOPIC_SENTIMENT = f"""
SELECT *, (positive - negative) / (negative + neutral + positive) AS net,
       sum(positive - negative) OVER week / sum(negative + neutral + positive) OVER week AS net_7d
FROM (SELECT topic, {to_utc_date("received_at")} AS day, {sentiment_counts("prediction")}
      FROM {select_latest("logreg_log")} JOIN {DISTINCT_MESSAGES} USING (message_id) GROUP BY ALL)
WINDOW week AS (
    PARTITION BY topic ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LOG_AUDIT = f"""
WITH per_message AS (
    SELECT model, message_id, count(*) AS n, count(DISTINCT logged_at) AS times,
           count(DISTINCT prediction) AS classes, count(*) OVER (PARTITION BY message_id) AS logs
    FROM {COMBINED_LOGS} GROUP BY model, message_id)
SELECT model, coalesce(sum(n), 0)::BIGINT AS log_rows, count(message_id) AS messages,
       coalesce(sum(n - times), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (times > 1) AS replayed,
       count(*) FILTER (classes > 1) AS changed, count(*) FILTER (logs = 1) AS only_here
FROM (SELECT unnest(['logreg', 'forest']) AS model) LEFT JOIN per_message USING (model)
GROUP BY model"""

LOG_GAPS = f"""
WITH in_order AS (
    SELECT message_id, received_at, unnest(['logreg', 'forest']) AS model,
           row_number() OVER (ORDER BY received_at, message_id) AS place
    FROM {DISTINCT_MESSAGES}),
missed AS (
    SELECT *, place - row_number() OVER (PARTITION BY model ORDER BY place) AS run
    FROM in_order ANTI JOIN {COMBINED_LOGS} USING (model, message_id))
SELECT model, arg_min(message_id, place) AS first_id, arg_max(message_id, place) AS last_id,
       {to_utc("min(received_at)")} AS first_at, {to_utc("max(received_at)")} AS last_at,
       count(*) AS messages
FROM missed GROUP BY model, run"""

BATCH_HISTORY = f"""
SELECT model, {to_utc("logged_at")} AS logged_at, batch_rows, gap_seconds,
       batch_rows / gap_seconds AS rows_per_second
FROM (SELECT model, logged_at, count(*) AS batch_rows,
             (epoch_us(logged_at)
              - lag(epoch_us(logged_at)) OVER (PARTITION BY model ORDER BY logged_at)) / 1e6
             AS gap_seconds
      FROM {COMBINED_LOGS} GROUP BY model, logged_at)"""

COMPACTED_LOGS = f"""
SELECT model, message_id, {to_utc_date("logged_at")} AS day, {to_utc("logged_at")} AS logged_at, text,
       prediction, source_rows
FROM {LATEST_BY_MODEL}
JOIN (SELECT model, message_id, count(*) AS source_rows FROM {COMBINED_LOGS} GROUP BY ALL)
USING (model, message_id)"""
