"""Shared fragments for the DuckDB reference SQL that the Spark queries are tested against.

They prioritise readability over performance and share no code with the Spark implementation.
"""


def strip_punctuation(text: str = "text") -> str:
    return f"regexp_replace(coalesce({text}, ''), '[''.,()!`]', '', 'g')"


def tokens(text: str) -> str:
    return rf"regexp_split_to_array(trim({text}, ' '), '\W+')"


def remove_stop_words(token_list: str) -> str:
    """Filter out stop words. Requires the ``stop_list`` column added by :func:`with_stop_list`."""
    return f"list_filter({token_list}, lambda item: NOT list_contains(stop_list, lower(item)))"


def with_stop_list(relation: str, condition: str = "true") -> str:
    stop_list = f"SELECT coalesce(list(word), []) FROM stop_words WHERE {condition}"
    return f"(SELECT *, ({stop_list}) AS stop_list FROM {relation})"


def with_terms(relation: str) -> str:
    terms = remove_stop_words(tokens(strip_punctuation()))
    return f"(SELECT * EXCLUDE (stop_list), {terms} AS terms FROM {with_stop_list(relation)})"


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def to_utc_date(timestamp: str) -> str:
    return f"{to_utc(timestamp)}::DATE"


def select_latest(log_table: str) -> str:
    return f"""(
        SELECT * FROM {log_table}
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY logged_at DESC) = 1)"""


def with_predictions(relation: str) -> str:
    """Add ``terms``, ``known_terms`` and ``vector`` to the relation, along with each saved
    classifier's prediction (``<model>_class``) and class probabilities (``<model>_p``).
    """
    return f"""(
    WITH RECURSIVE
    unscored AS MATERIALIZED (FROM {relation}),
    texts AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY text) AS text_id, text, terms
        FROM {with_terms("(SELECT DISTINCT coalesce(text, '') AS text FROM unscored)")}),
    found AS (
        SELECT text_id, list(vector::DOUBLE[]) AS vectors
        FROM (SELECT text_id, unnest(terms) AS word FROM texts) JOIN word_vectors USING (word)
        GROUP BY text_id),
    embedded AS MATERIALIZED (
        SELECT text_id, coalesce(len(vectors), 0) AS known_terms,
               [coalesce(list_sum([one[i] FOR one IN vectors]) / len(terms), 0)
                FOR i IN range(1, 51)] AS vector
        FROM texts LEFT JOIN found USING (text_id)),
    scores AS (
        SELECT text_id, [class.intercept + list_dot_product(class.weights, vector)
                         FOR class IN classes] AS score
        FROM (SELECT *, (SELECT list(w ORDER BY label) FROM logreg_weights w) AS classes
              FROM embedded)),
    logreg AS (
        SELECT text_id, list_position(score, list_max(score)) - 1 AS logreg_class,
               [exp(s) / list_sum([exp(other) FOR other IN score]) FOR s IN score] AS logreg_p
        FROM scores),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_id, unnest(nodes) AS node
        FROM forest_trees),
    walk AS (
        SELECT text_id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node_id
        FROM texts
        UNION ALL
        SELECT text_id, tree_id,
               if(vector[node.feature + 1] <= node.threshold, node.left_node, node.right_node)
        FROM walk JOIN tree_nodes USING (tree_id, node_id) JOIN embedded USING (text_id)
        WHERE node.feature >= 0),
    leaves AS (
        SELECT text_id, list(node.counts ORDER BY tree_id) AS reached
        FROM walk JOIN tree_nodes USING (tree_id, node_id)
        WHERE node.feature < 0
        GROUP BY text_id),
    forest AS (
        SELECT text_id,
               [list_sum([leaf[k] / list_sum(leaf) FOR leaf IN reached]) / len(reached)
                FOR k IN [1, 2, 3]] AS forest_p
        FROM leaves)
    SELECT unscored.*, terms, known_terms, vector, logreg_p, forest_p,
           logreg_class::DOUBLE AS logreg_class,
           (list_position(forest_p, list_max(forest_p)) - 1)::DOUBLE AS forest_class
    FROM unscored JOIN texts ON coalesce(unscored.text, '') = texts.text
    JOIN embedded USING (text_id) JOIN logreg USING (text_id) JOIN forest USING (text_id))"""


def unpivot_models(relation: str) -> str:
    """Unpivot :func:`with_predictions` output to one (``model``, ``prediction``) row per model."""
    return f"""(
        SELECT *, unnest(['logreg', 'forest']) AS model,
               unnest([logreg_class, forest_class]) AS prediction
        FROM {relation})"""


def f1_scores(relation: str, group_by: str) -> str:
    """Compute ``n``, ``correct`` and weighted ``f1`` per group from ``label`` and ``prediction``."""
    weighted_f1_sum = " + ".join(
        f"""2 * count(*) FILTER (label = {k}) * count(*) FILTER (label = {k} AND prediction = {k})
            / greatest(count(*) FILTER (label = {k}) + count(*) FILTER (prediction = {k}), 1)"""
        for k in range(3)
    )
    return f"""(
        SELECT {group_by}, count(*) AS n, count(*) FILTER (label = prediction) AS correct,
               ({weighted_f1_sum}) / count(*) AS f1
        FROM {relation} GROUP BY ALL)"""


def sentiment_counts(prediction_col: str) -> str:
    return f"""count(*) FILTER ({prediction_col} = 0) AS negative,
               count(*) FILTER ({prediction_col} = 1) AS neutral,
               count(*) FILTER ({prediction_col} = 2) AS positive"""


def split_line(separator: str, num_fields: int) -> str:
    """Split ``line`` into a list of unquoted fields. All fields are empty unless the line has
    exactly ``num_fields`` of them."""
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|)'
    line_pattern = f"[{separator}]".join([field_pattern] * num_fields)
    raw_fields = ", ".join(
        f"regexp_extract(line, '^{line_pattern}$', {i + 1})" for i in range(num_fields)
    )
    return f"""[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN [{raw_fields}]]"""


WORDS = r"regexp_extract_all(text, '\w+')"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM messages)"
EXAMPLES = "(SELECT * FROM phrases JOIN phrase_labels USING (item_id) WHERE label IN (0, 1, 2))"
COMBINED_LOGS = """(
    SELECT 'logreg' AS model, * FROM logreg_log UNION ALL SELECT 'forest', * FROM forest_log)"""
LATEST_BY_MODEL = f"""(
    SELECT 'logreg' AS model, * FROM {select_latest("logreg_log")}
    UNION ALL SELECT 'forest', * FROM {select_latest("forest_log")})"""
COMPARISON = f"""(
    SELECT message_id, a.logged_at, a.text, a.prediction AS logreg_class,
           b.prediction AS forest_class
    FROM {select_latest("logreg_log")} a JOIN {select_latest("forest_log")} b USING (message_id))"""
