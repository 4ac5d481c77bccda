-- The latest count of every planned slice, and what to do with the slice.
WITH d AS (SELECT * FROM (SELECT DISTINCT field, unnest(CAST(json_extract(body, '$."' || field || '"') AS VARCHAR[])) AS value
FROM param_domains WHERE json_valid(body) AND json_type(json_extract(body, '$."' || field || '"')) = 'ARRAY') WHERE value IS NOT NULL),
grid AS (SELECT c.value AS commodity_desc, y.year FROM (SELECT value FROM d WHERE field = 'commodity_desc') c,
         (SELECT DISTINCT TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS year FROM d
          WHERE field = 'year' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')) y WHERE y.year >= 2015),
usable AS (SELECT *, CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.count') AS BIGINT) AS n FROM count_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.count') IN ('UBIGINT', 'BIGINT') AND state_alpha = 'US'),
latest AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY commodity_desc, year ORDER BY counted_at DESC, count_id DESC) = 1)
SELECT grid.commodity_desc, grid.year, n AS n_rows, CASE WHEN n IS NULL THEN 'uncounted' WHEN n >= 50000 THEN 'oversize' ELSE 'fetch' END AS decision
FROM grid LEFT JOIN latest USING (commodity_desc, year)
