-- Distinct commodity names with row counts.
SELECT commodity_desc AS value, count(*) AS n_rows FROM staged_observations WHERE commodity_desc IS NOT NULL GROUP BY commodity_desc
