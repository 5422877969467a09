"""DuckDB reference SQL for the final output of the queries in :mod:`tonewatch.plans.streams`."""

from tonewatch.plans.shared_sql import (
    DISTINCT_MESSAGES,
    WORDS,
    f1_scores,
    unpivot_models,
    with_predictions,
    sentiment_counts,
    to_utc,
    to_utc_date,
)

LOGREG_LOG = f"""
SELECT message_id, coalesce(text, '') AS text, logreg_class AS prediction
FROM {with_predictions("messages")}"""

# Omits logged_at, which is the wall-clock time of the run.
BOTH_MODELS_LOGS = f"""
SELECT model, message_id, coalesce(text, '') AS text, prediction
FROM {unpivot_models(with_predictions("messages"))}"""

DEDUPLICATED_FOREST_LOG = f"""
SELECT message_id, coalesce(text, '') AS text, forest_class AS prediction
FROM {with_predictions(DISTINCT_MESSAGES)}"""

DISPUTED_WORD_COUNTS = f"""
SELECT word, count(*) AS count, count(*) FILTER (logreg_class <> forest_class) AS disputed
FROM (SELECT logreg_class, forest_class, unnest({WORDS}) AS word FROM {with_predictions("messages")})
GROUP BY word"""

_LABELLED_MESSAGES = f"""(
    SELECT text, label, {to_utc_date("received_at")} AS day
    FROM {DISTINCT_MESSAGES} JOIN message_labels USING (message_id) WHERE label IN (0, 1, 2))"""

DAILY_F1 = f"""
SELECT model, day, n AS messages, f1 FROM {f1_scores(unpivot_models(with_predictions(_LABELLED_MESSAGES)), "model, day")}"""

HOURLY_SENTIMENT = f"""
SELECT date_trunc('hour', {to_utc("sent_at")}) AS window_start, topic,
       {sentiment_counts("logreg_class")}
FROM {with_predictions(DISTINCT_MESSAGES)}
WHERE abs(epoch_us(sent_at) - epoch_us(received_at)) <= 24 * 3600 * 1e6
GROUP BY ALL"""

TRENDING_WORDS = f"""
WITH halves AS (
    SELECT time_bucket(INTERVAL 30 MINUTES, {to_utc("received_at")}) AS half, unnest({WORDS}) AS word
    FROM {DISTINCT_MESSAGES}),
counts AS (
    SELECT window_start, word, count(*) AS count
    FROM (SELECT unnest([half, half - INTERVAL 30 MINUTES]) AS window_start, word FROM halves
          WHERE lower(word) NOT IN (SELECT word FROM stop_words))
    GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INT AS rank,
       word, count
FROM counts QUALIFY rank <= 10"""
