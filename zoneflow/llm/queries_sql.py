"""Brute-force DuckDB equivalents of the :mod:`zoneflow.llm.queries` expressible in SQL."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""

REPEATED_BYTES = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 399)) AS position,
           unnest([md5_number(substr(digits, 2 * i + 1, 800)) FOR i IN range(n_bytes - 399)]) bytes
    FROM texts),
repeated AS (SELECT doc_id, position FROM windows QUALIFY count(*) OVER (PARTITION BY bytes) > 1),
words AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+') AS spaced,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS w
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 49)) AS word,
           unnest([md5_number(array_to_string(w[i:i + 50], ' '))
                   FOR i IN range(1, len(w) - 49)]) AS run
    FROM words),
repeated_runs AS (SELECT doc_id, word FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1),
numbered_runs AS (
    SELECT doc_id, word,
           count(*) FILTER (step > 51) OVER (PARTITION BY doc_id ORDER BY word) AS passage
    FROM (SELECT *, word - lag(word) OVER (PARTITION BY doc_id ORDER BY word) AS step
          FROM repeated_runs)),
passages AS MATERIALIZED (
    SELECT doc_id, strlen(array_to_string(spaced[:opening], '')) - strlen(w[opening]) AS position,
           strlen(array_to_string(spaced[:closing], '')) AS until
    FROM (SELECT doc_id, min(word) AS opening, max(word) + 50 AS closing
          FROM numbered_runs GROUP BY doc_id, passage)
    JOIN words USING (doc_id)),
versions(cuts_passages) AS (VALUES (false), (true)),
covered AS (
    SELECT doc_id, cuts_passages, position, position + 400 AS until FROM repeated, versions
    UNION ALL
    SELECT doc_id, true, position, until FROM passages),
gaps AS (
    SELECT *, max(until) OVER (PARTITION BY doc_id, cuts_passages ORDER BY position
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM covered),
cuts AS (
    SELECT doc_id, cuts_passages, max(until) AS tail,
           list([coalesce(covered_until, 0), position] ORDER BY position)
               FILTER (covered_until IS NULL OR covered_until < position) AS parts
    FROM gaps GROUP BY doc_id, cuts_passages),
remains AS MATERIALIZED (
    SELECT doc_id, cuts_passages, n_bytes, coalesce(len(parts), 0) AS n_spans,
           concat(array_to_string([digits[2 * p[1] + 1:2 * p[2]] FOR p IN parts], ''),
                  substr(digits, 2 * coalesce(tail, 0) + 1)) AS kept,
           array_to_string([
               concat(CASE WHEN digits[2 * p[1] + 1] IN ('8', '9', 'A', 'B')
                           THEN regexp_extract(digits[:2 * p[1]], '[C-F].([89AB].)*$') END,
                      digits[2 * p[1] + 1:2 * p[2]],
                      regexp_extract(digits[2 * p[2] + 1:], '^([89AB].)*'))
               FOR p IN list_append(parts, [coalesce(tail, 0), n_bytes])], '') AS whole_characters
    FROM texts CROSS JOIN versions LEFT JOIN cuts USING (doc_id, cuts_passages))
SELECT doc_id, n_bytes, n_bytes - strlen(kept) // 2 AS n_removed, n_spans,
       sha256(unhex(kept)) AS kept_sha256, decode(unhex(whole_characters)) AS text,
       coalesce(n_passages, 0) AS n_passages, decode(unhex(clean)) AS clean_text
FROM remains
JOIN (SELECT doc_id, whole_characters AS clean FROM remains WHERE cuts_passages) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_passages FROM passages GROUP BY doc_id) USING (doc_id)
WHERE NOT cuts_passages"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""
