-- Names under different keys that share at least half of their letter pairs; every name against every other.
WITH name AS (SELECT commodity_desc AS name FROM staged_observations WHERE commodity_desc IS NOT NULL UNION SELECT commodity_desc FROM feed_responses WHERE commodity_desc IS NOT NULL),
text AS (SELECT name, ' ' || lower(trim(name, ' ')) || ' ' AS t FROM name),
side AS (SELECT name, translate(name, ' ,&()', '') AS key, list_distinct(list_transform(range(1, length(t)), lambda i: substr(t, i, 2))) AS pairs,
    (SELECT count(*) FROM staged_observations s WHERE s.commodity_desc = text.name) AS n FROM text),
both_sides AS (SELECT a.name AS name_a, b.name AS name_b, a.key AS key_a, b.key AS key_b, a.n AS n_rows_a, b.n AS n_rows_b,
    len(list_intersect(a.pairs, b.pairs)) AS shared, len(a.pairs) + len(b.pairs) AS pairs FROM side a JOIN side b ON a.name < b.name AND a.key <> b.key)
SELECT name_a, name_b, key_a, key_b, shared / (pairs - shared) AS similarity, n_rows_a, n_rows_b FROM both_sides WHERE shared >= 0.5 * (pairs - shared)
