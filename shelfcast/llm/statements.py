"""DuckDB reference queries for the expected output of corpus jobs, favouring clarity over speed."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT row_number() OVER () AS nth, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (
    PARTITION BY nth ORDER BY length(rules.host || rules.path) DESC, length(rules.host) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT nth, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT nth,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY nth ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (
    SELECT nth, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (nth) GROUP BY ALL),
common AS (
    SELECT x.nth AS a, y.nth AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.nth = a JOIN sizes y ON y.nth = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)),
reached(nth, other) AS (
    SELECT nth, nth FROM texts
    UNION SELECT nth, b FROM reached JOIN links ON a = other)
SELECT own.doc_id, own.n_shingles, min(found.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN sizes own USING (nth) JOIN sizes found ON found.nth = other
GROUP BY own.nth, own.doc_id, own.n_shingles
"""
