-- Every known commodity with every known year from 2015.
WITH d AS (SELECT * FROM (SELECT DISTINCT field, unnest(CAST(json_extract(body, '$."' || field || '"') AS VARCHAR[])) AS value
FROM param_domains WHERE json_valid(body) AND json_type(json_extract(body, '$."' || field || '"')) = 'ARRAY') WHERE value IS NOT NULL),
grid AS (SELECT c.value AS commodity_desc, y.year FROM (SELECT value FROM d WHERE field = 'commodity_desc') c,
         (SELECT DISTINCT TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) AS year FROM d
          WHERE field = 'year' AND regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')) y WHERE y.year >= 2015)
SELECT commodity_desc, year FROM grid
