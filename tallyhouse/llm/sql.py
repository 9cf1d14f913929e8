"""DuckDB reference queries that tests use to check the corpus jobs expressible in plain SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION SELECT 'item', item_id, text FROM benchmark),
    shingles AS (
        SELECT DISTINCT kind, id,
               unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)])
                   AS shingle
        FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)),
    items AS (
        SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
        FROM shingles WHERE kind = 'item')
    SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles,
           count(*) / item_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE kind = 'document'
    GROUP BY id, item_id, item_shingles
    HAVING 5 * count(*) >= 4 * item_shingles
"""

# The rule that each page matches directly under the default policy, before alias resolution.
URL_RULE_MATCHES_SQL = """
    WITH rules(domain, prefix) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT *, (SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
               WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
    FROM parts
"""
