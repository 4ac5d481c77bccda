-- Year-over-year change of each series.
WITH y AS (
  SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, arg_max(struct_pack(v := value), (load_time IS NOT NULL, load_time, id)).v AS value
  FROM landing_observations WHERE value IS NOT NULL AND year IS NOT NULL GROUP BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year)
SELECT c.short_desc, c.domaincat_desc, c.location_desc, c.prodn_practice_desc, c.util_practice_desc, c.source_desc, c.reference_period_desc, c.year, c.value, p.value AS prior_value,
       CAST(c.value AS DOUBLE) - CAST(p.value AS DOUBLE) AS change,
       CASE WHEN p.value <> 0 THEN 100.0 * (CAST(c.value AS DOUBLE) - CAST(p.value AS DOUBLE)) / CAST(p.value AS DOUBLE) END AS pct_change
FROM y c JOIN y p ON c.short_desc IS NOT DISTINCT FROM p.short_desc AND c.domaincat_desc IS NOT DISTINCT FROM p.domaincat_desc AND c.location_desc IS NOT DISTINCT FROM p.location_desc AND c.prodn_practice_desc IS NOT DISTINCT FROM p.prodn_practice_desc AND c.util_practice_desc IS NOT DISTINCT FROM p.util_practice_desc AND c.source_desc IS NOT DISTINCT FROM p.source_desc AND c.reference_period_desc IS NOT DISTINCT FROM p.reference_period_desc AND p.year = c.year - 1
