"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.quality`."""

from tonewatch.plans.shared_sql import (
    EXAMPLES,
    LATEST_BY_MODEL,
    DISTINCT_MESSAGES,
    f1_scores,
    unpivot_models,
    with_predictions,
    to_utc_date,
    with_terms,
)

_LABELLED_PREDICTIONS = f"""(
    SELECT * FROM {LATEST_BY_MODEL} JOIN message_labels USING (message_id)
    WHERE label IN (0, 1, 2))"""
_LABELLED_PREDICTIONS_WITH_TOPIC = (
    f"(FROM {_LABELLED_PREDICTIONS} JOIN {DISTINCT_MESSAGES} USING (message_id))"
)
_CORPUS_PREDICTIONS = unpivot_models(with_predictions(EXAMPLES))

LOGGED_F1 = (
    f"SELECT model, n AS messages, f1 FROM {f1_scores(_LABELLED_PREDICTIONS, 'model')}"
)

CLASS_METRICS = f"""
SELECT *, correct / greatest(predicted, 1) AS precision, correct / greatest(actual, 1) AS recall,
       2 * correct / (actual + predicted) AS f1
FROM (SELECT model, class AS label, count(*) FILTER (truth = class) AS actual,
             count(*) FILTER (prediction = class) AS predicted,
             count(*) FILTER (truth = class AND prediction = class) AS correct
      FROM (SELECT model, label AS truth, prediction,
                   unnest(list_distinct([label, prediction])) AS class
            FROM {_LABELLED_PREDICTIONS})
      GROUP BY model, class)"""

F1_BY_TOPIC = f"""
SELECT model, topic, n AS messages, correct / n AS accuracy, f1
FROM {f1_scores(_LABELLED_PREDICTIONS_WITH_TOPIC, "model, topic")}"""

CORPUS_PREDICTIONS = (
    f"SELECT model, item_id, label, prediction FROM {_CORPUS_PREDICTIONS}"
)

CORPUS_F1 = f"""
SELECT model, n AS examples, correct, f1 FROM {f1_scores(_CORPUS_PREDICTIONS, "model")}"""

CORPUS_CONFUSION = f"""
SELECT model, label, prediction, count(*) AS examples FROM {_CORPUS_PREDICTIONS} GROUP BY ALL"""

WORST_ERRORS = f"""
SELECT (row_number() OVER (ORDER BY round(confidence, 9) DESC, item_id, label, prediction))::INT
       AS rank, *
FROM (SELECT item_id, label, logreg_class AS prediction, list_max(logreg_p) AS confidence
      FROM {with_predictions(EXAMPLES)} WHERE logreg_class <> label)
QUALIFY rank <= 50"""

_LABELLED_MESSAGES = f"""(
    FROM {DISTINCT_MESSAGES} JOIN message_labels USING (message_id) WHERE label IN (0, 1, 2))"""

CALIBRATION = f"""
SELECT model, least(floor(round(confidence * 10, 8)), 9) / 10 AS band_start, count(*) AS messages,
       avg(confidence) AS mean_confidence, avg((label = prediction)::DOUBLE) AS accuracy
FROM (SELECT *, list_max(if(model = 'logreg', logreg_p, forest_p)) AS confidence
      FROM {unpivot_models(with_predictions(_LABELLED_MESSAGES))})
GROUP BY ALL"""

INFLUENTIAL_TERMS = f"""
WITH scores AS (
    SELECT word, class.label, list_dot_product(class.weights, vector::DOUBLE[]) AS score
    FROM (SELECT *, unnest((SELECT list(w) FROM logreg_weights w)) AS class FROM word_vectors)),
pulls AS (SELECT word, label, score - avg(score) OVER (PARTITION BY word) AS pull FROM scores),
totals AS (
    SELECT label, word, count(*) AS occurrences, pull, sum(pull / length) AS influence
    FROM (SELECT len(terms) AS length, unnest(terms) AS word FROM {with_terms(DISTINCT_MESSAGES)})
    JOIN pulls USING (word)
    GROUP BY ALL)
SELECT label::DOUBLE AS label,
       (row_number() OVER (PARTITION BY label ORDER BY round(influence, 6) DESC, word))::INT
       AS rank, word, occurrences, pull, influence
FROM totals QUALIFY rank <= 20"""

_UNNEST_VECTOR = "generate_subscripts(vector, 1) AS dimension, unnest(vector) AS value"

DAILY_DRIFT = f"""
WITH baseline AS (
    SELECT dimension, avg(value) AS centre, var_pop(value) AS variance
    FROM (SELECT {_UNNEST_VECTOR} FROM {with_predictions("phrases")})
    GROUP BY dimension HAVING variance > 1e-20),
days AS (
    SELECT day, dimension, count(*) AS messages, avg(value) AS mean,
           lag(mean) OVER (PARTITION BY dimension ORDER BY day) AS earlier
    FROM (SELECT {to_utc_date("received_at")} AS day, {_UNNEST_VECTOR} FROM {with_predictions(DISTINCT_MESSAGES)})
    GROUP BY day, dimension)
SELECT day, messages, sqrt(avg((mean - centre) ^ 2 / variance)) AS from_baseline,
       sqrt(avg((mean - earlier) ^ 2 / variance)) AS from_day_before
FROM days LEFT JOIN baseline USING (dimension)
GROUP BY day, messages"""
