-- Staged rows per commodity key and per slice, with their share of all rows.
SELECT CASE WHEN grouping(commodity_desc) = 1 THEN 'key' ELSE 'slice' END AS level, commodity_key, commodity_desc, year, state_alpha,
  count(*) AS n_rows, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM staged_observations) AS share
FROM staged_observations GROUP BY GROUPING SETS ((commodity_key), (commodity_key, commodity_desc, year, state_alpha))
