"""DuckDB reference implementations of the :mod:`txrisk.llm.queries` expressible in SQL. Used only by tests."""

import string

_LOWER_ASCII_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORDS_EXPR = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(action, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(action, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

BENCHMARK_OVERLAPS = f"""
WITH items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
word_rows AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
passages AS (
    SELECT doc_id, place, following[1 : size] AS passage
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
                  AS following
        FROM word_rows), (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS covered
        FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
