-- Planned national slices still lacking a usable response.
WITH d AS (SELECT * FROM (SELECT DISTINCT field, unnest(CAST(json_extract(body, '$."' || field || '"') AS VARCHAR[])) AS value
FROM param_domains WHERE json_valid(body) AND json_type(json_extract(body, '$."' || field || '"')) = 'ARRAY') WHERE value IS NOT NULL),
grid AS (SELECT c.value AS commodity_desc, y.year FROM (SELECT value FROM d WHERE field = 'commodity_desc') c,
         (SELECT DISTINCT TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS year FROM d
          WHERE field = 'year' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')) y WHERE y.year >= 2015),
r AS (SELECT DISTINCT response_id, commodity_desc, year, status, fetched_at, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY' END, false) AS ok FROM feed_responses WHERE state_alpha = 'US'),
s AS (SELECT commodity_desc, year, count(*) AS n_attempts, arg_max(struct_pack(v := status), (fetched_at, response_id)).v AS last_status, bool_or(ok) AS done FROM r GROUP BY ALL)
SELECT g.commodity_desc, g.year, coalesce(s.n_attempts, 0) AS n_attempts, s.last_status
FROM grid g LEFT JOIN s ON s.commodity_desc = g.commodity_desc AND s.year = g.year
WHERE NOT coalesce(s.done, false)
