"""DuckDB reference queries for the expected output of the text jobs. Model-dependent columns
are omitted."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{_UPPER}', '{_LOWER}')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# DuckDB has no CRC-32, so the training document ids must be supplied in a ``training`` table.
WORD_COUNT_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_NON_SPACE}), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""

TEXTS_WITHOUT_REPEATS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_NON_SPACE}) AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS w, least(len(w), 10) AS size
    FROM benchmark),
sought AS (
    SELECT item_id, size,
           unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS content
    FROM items WHERE size > 0),
windows AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS place,
           unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS content
    FROM texts, (SELECT DISTINCT size FROM sought)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM windows JOIN sought USING (size, content))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_SPACE}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) s
    FROM texts WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (s)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS original
    FROM pages),
referring AS (
    SELECT * EXCLUDE (original),
           if(payload_bytes >= 100, nullif(original, page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""
