"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.scoring`."""

from tonewatch.plans.shared_sql import (
    DISTINCT_MESSAGES,
    select_latest,
    with_predictions,
    sentiment_counts,
    to_utc_date,
)

_SCORED_MESSAGES = with_predictions(DISTINCT_MESSAGES)

MESSAGE_VECTORS = f"""
SELECT message_id, len(terms)::INT AS terms, known_terms::INT AS known_terms, vector
FROM {_SCORED_MESSAGES}"""

LOGREG_PREDICTIONS = f"""
SELECT message_id, logreg_class AS prediction, logreg_p[1] AS p0, logreg_p[2] AS p1,
       logreg_p[3] AS p2
FROM {_SCORED_MESSAGES}"""

FOREST_PREDICTIONS = f"""
SELECT message_id, forest_class AS prediction, forest_p[1] AS p0, forest_p[2] AS p1,
       forest_p[3] AS p2
FROM {_SCORED_MESSAGES}"""

HASHTAG_SENTIMENT = rf"""
SELECT hashtag, count(*) AS messages, {sentiment_counts("logreg_class")}
FROM (SELECT DISTINCT message_id, logreg_class,
             lower(unnest(regexp_extract_all(text, '#(\w+)', 1))) AS hashtag
      FROM {_SCORED_MESSAGES})
GROUP BY hashtag"""

CLASS_CHANGES = f"""
SELECT prediction AS old_class, forest_class AS new_class, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share
FROM {with_predictions(select_latest("forest_log"))} GROUP BY prediction, forest_class"""

ARCHIVE_CLASSES = f"""
SELECT message_id, {to_utc_date("received_at")} AS day, logreg_class, forest_class FROM {_SCORED_MESSAGES}"""

COMPLETED_LOG = f"""
SELECT message_id, prediction, 'logged' AS origin FROM {select_latest("logreg_log")}
UNION ALL
SELECT message_id, logreg_class, 'backfilled'
FROM {_SCORED_MESSAGES} ANTI JOIN logreg_log USING (message_id)"""

PROBABILITIES_PER_MODEL = f"""
SELECT unnest(['logreg', 'forest']) AS model, message_id,
       unnest([logreg_class, forest_class]) AS prediction,
       unnest([logreg_p, forest_p]) AS probabilities
FROM {with_predictions(DISTINCT_MESSAGES)}"""
