"""SQL over the stored tables that states what some jobs return, to test them with."""

from __future__ import annotations

#: What each of five text filters removes at every place of every order, per language.
FILTER_AUDIT = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
    FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
), failures AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, unnest(['A', 'B', 'C', 'D', 'E']) AS name,
           unnest([len(words) < 100, 100 * len(list_distinct(words)) < 80 * len(words),
                   100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
                   regexp_matches(text, '[#$%&*|]'), first_id < doc_id]) AS fails, doc_id
    FROM words LEFT JOIN labels USING (doc_id)
), documents_failing AS (
    SELECT part, doc_id, any_value(good) AS good, any_value(toxic) AS toxic,
           coalesce(string_agg(name, '' ORDER BY name) FILTER (fails), '') AS failed
    FROM failures GROUP BY part, doc_id
), counted AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM documents_failing GROUP BY part, failed
), names AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM names a, names b, names c, names d, names e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS name, filter_order[:step - 1] AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), judged AS (
    SELECT *, contains(failed, name) AS fails, before <> '' AND regexp_matches(failed, '[' || before || ' ]') AS earlier
    FROM steps, counted
), report AS (
    SELECT part, filter_order, step, name, coalesce(sum(n) FILTER (NOT fails AND NOT earlier), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails AND NOT earlier), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails AND earlier), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed = name), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT earlier), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT earlier), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, name
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley
FROM report
"""
