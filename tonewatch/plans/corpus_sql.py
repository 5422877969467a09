"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.corpus`."""

from tonewatch.plans.shared_sql import DECIMAL_PATTERN, EXAMPLES, split_line, with_terms

PARSED_LINES = rf"""
SELECT file_name, line_no, ok, if(ok, id, NULL) AS item_id,
       if(ok AND is_phrase, fields[2], NULL) AS text,
       if(ok AND NOT is_phrase, try_cast(fields[2] AS DOUBLE), NULL) AS label
FROM (SELECT *, {split_line("|", 2)} AS fields,
             ends_with(file_name, 'dictionary.txt') AS is_phrase,
             if(regexp_full_match(fields[1], '[+-]?\d+'), try_cast(fields[1] AS BIGINT), NULL)
             AS id,
             id IS NOT NULL AND (is_phrase OR regexp_full_match(fields[2], {DECIMAL_PATTERN})) AS ok
      FROM corpus_lines
      WHERE line_no > 1 AND (is_phrase OR ends_with(file_name, 'sentiment_labels.txt')))"""

DELIVERED_CORPUS = f"""
WITH parsed AS ({PARSED_LINES})
SELECT item_id, phrase.text, rating.label
FROM parsed phrase JOIN parsed rating USING (item_id)
WHERE phrase.text IS NOT NULL AND rating.label IN (0, 1, 2)"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line, if(ok, 'invalid_label', 'malformed') AS reason
FROM ({PARSED_LINES}) JOIN corpus_lines USING (file_name, line_no)
WHERE NOT ok OR label NOT IN (0, 1, 2)"""

LABELLED_PHRASES = (
    "SELECT item_id, text, label FROM phrases JOIN phrase_labels USING (item_id)"
)

LABEL_FINDINGS = """
SELECT 'phrase_null_id' AS finding, count(*) AS count FROM phrases WHERE item_id IS NULL
UNION ALL SELECT 'label_null_id', count(*) FROM phrase_labels WHERE item_id IS NULL
UNION ALL SELECT 'phrase_unmatched', count(item_id)
          FROM phrases ANTI JOIN phrase_labels USING (item_id)
UNION ALL SELECT 'label_unmatched', count(item_id)
          FROM phrase_labels ANTI JOIN phrases USING (item_id)
UNION ALL SELECT 'phrase_repeated_id', count(item_id)
          FROM (SELECT item_id FROM phrases GROUP BY item_id HAVING count(*) > 1)
UNION ALL SELECT 'label_repeated_id', count(item_id)
          FROM (SELECT item_id FROM phrase_labels GROUP BY item_id HAVING count(*) > 1)
UNION ALL SELECT 'label_invalid', count(*)
          FROM phrase_labels WHERE label IS NULL OR label NOT IN (0, 1, 2)
UNION ALL SELECT 'label_conflict', count(item_id)
          FROM (SELECT item_id FROM phrase_labels WHERE label IN (0, 1, 2)
                GROUP BY item_id HAVING count(DISTINCT label) > 1)
UNION ALL SELECT 'joined_rows', count(*) FROM phrases JOIN phrase_labels USING (item_id)"""

SPLIT_EXAMPLES = f"""
SELECT item_id, text, label,
       if(('0x' || md5('42:' || item_id)[:8])::BIGINT % 10000 < 9000, 'train', 'test') AS side
FROM {EXAMPLES}"""

CLASS_PROFILE = f"""
SELECT label, count(*) AS examples, count(*) / sum(count(*)) OVER () AS share,
       avg(len(terms)) AS mean_terms, max(len(terms))::INT AS max_terms,
       count(*) FILTER (len([term FOR term IN terms IF term <> '']) = 0) AS without_terms,
       list_unique(flatten(list(terms)))::BIGINT AS distinct_terms
FROM {with_terms(EXAMPLES)} GROUP BY label"""
