-- Raw commodity names with keys, exclusion and collisions.
WITH names AS (
  SELECT DISTINCT commodity_desc FROM (
    SELECT commodity_desc FROM staged_observations UNION ALL SELECT commodity_desc FROM feed_responses)
  WHERE commodity_desc IS NOT NULL),
keyed AS (SELECT commodity_desc, regexp_replace(commodity_desc, '[ ,&()]', '', 'g') AS commodity_key FROM names)
SELECT commodity_desc, commodity_key,
       commodity_key IN (SELECT commodity_key FROM commodity_exclusions) AS excluded,
       CAST(count(*) OVER (PARTITION BY commodity_key) AS INTEGER) AS names_sharing_key
FROM keyed
