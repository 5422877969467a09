"""DuckDB equivalents of the queries that can be fully expressed in SQL."""

# Lowercase ASCII letters only.
_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_ASCII_LOWER_TEMPLATE.format(_TRIMMED_LINE)} AS key FROM lines),
repeated AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(repeated.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (repeated.key IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN repeated ON keyed.key = repeated.key
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(embedding) > 0
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id,
        regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER text <= greatest(n - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlaps_of AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlaps_of JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.b FROM reached JOIN links ON links.a = reached.other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
FROM sizes
"""

# Assumes URLs need no percent-encoding. All captures have the same timestamp, so each capture
# history is ordered by page_id.
ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        regexp_extract(
            lower(coalesce(nullif(url, ''), 'about:blank')),
            '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^:/?#]*)(:\d*)?([^?#]*)\??([^#]*)',
            ['host', 'port', 'path', 'query']
        ) AS parts
    FROM pages
),
owned AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to,
        split(trim(regexp_replace(parts.host, '^www\d*\.', ''), '.'), '.') AS labels
    FROM payloads
),
keyed AS (
    SELECT *, concat(
        array_to_string(list_reverse(labels), ','),
        CASE WHEN parts.port NOT IN (':', ':80', ':443') THEN parts.port END,
        ')',
        coalesce(nullif(parts.path, ''), '/'),
        '?' || nullif(array_to_string(list_sort(split(parts.query, '&')), '&'), '')
    ) AS url_key
    FROM owned
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    url_key,
    row_number() OVER (ORDER BY url_key, page_id) - 1 AS position,
    row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_number
FROM keyed
"""

INFILLED_TEXTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        len(units) AS n, sha256('42:' || doc_id) AS digest,
        list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(digest, i, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
        array_to_string(units[1:cuts[1]], '') AS head,
        array_to_string(units[cuts[1] + 1:cuts[2]], '') AS middle,
        array_to_string(units[cuts[2] + 1:n], '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        ELSE concat('<S>', tail, '<P>', head, '<M>', middle) END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
