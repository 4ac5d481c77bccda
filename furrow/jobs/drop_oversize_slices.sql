-- Staged rows of slices below 50000 rows.
SELECT s.doc_id, s.value_text, s.cv_percent_text, s.source_desc, s.sector_desc, s.group_desc, s.commodity_desc, s.class_desc, s.prodn_practice_desc, s.util_practice_desc, s.statisticcat_desc, s.unit_desc, s.short_desc, s.domain_desc, s.domaincat_desc, s.agg_level_desc, s.location_desc, s.country_code, s.country_name, s.state_alpha, s.state_ansi, s.state_fips_code, s.state_name, s.asd_code, s.asd_desc, s.county_ansi, s.county_code, s.county_name, s.congr_district_code, s.region_desc, s.watershed_code, s.watershed_desc, s.zip_5, s.year, s.freq_desc, s.begin_code, s.end_code, s.reference_period_desc, s.week_ending, s.load_time, s.commodity_key FROM staged_observations s
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT commodity_desc, year, state_alpha FROM staged_observations
                 WHERE commodity_desc IS NOT NULL AND year IS NOT NULL AND state_alpha IS NOT NULL
                 GROUP BY ALL HAVING count(*) >= 50000) b
  WHERE b.commodity_desc = s.commodity_desc AND b.year = s.year AND b.state_alpha = s.state_alpha)
