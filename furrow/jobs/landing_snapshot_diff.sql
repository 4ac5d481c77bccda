-- New national snapshot against the published table, by id.
WITH n AS (SELECT
  county_name,
  watershed_desc,
  statisticcat_desc,
  group_desc,
  CASE WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?inf(inity)?') THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FLOAT) END AS value,
  freq_desc,
  TRY_CAST(NULLIF(regexp_extract(trim(zip_5, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS zip_5,
  short_desc,
  state_name,
  state_fips_code,
  commodity_desc,
  load_time,
  agg_level_desc,
  week_ending,
  domaincat_desc,
  begin_code,
  state_alpha,
  location_desc,
  congr_district_code,
  state_ansi,
  country_name,
  asd_code,
  domain_desc,
  end_code,
  prodn_practice_desc,
  doc_id AS id,
  reference_period_desc,
  asd_desc,
  watershed_code,
  CASE WHEN regexp_full_match(trim(cv_percent_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(cv_percent_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?inf(inity)?') THEN TRY_CAST(trim(cv_percent_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FLOAT) END AS cv_percentage,
  county_code,
  region_desc,
  util_practice_desc,
  county_ansi,
  TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS year,
  unit_desc,
  class_desc,
  sector_desc,
  source_desc,
  country_code
  FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) AND commodity_key IS NOT NULL AND commodity_key NOT IN (SELECT commodity_key FROM commodity_exclusions) AND value_text IS NOT NULL AND NOT contains(value_text, '(') AND cv_percent_text IS NOT NULL AND NOT contains(cv_percent_text, '(') AND state_alpha = 'US' AND TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) >= 2015)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN n.county_name IS NOT DISTINCT FROM o.county_name AND n.watershed_desc IS NOT DISTINCT FROM o.watershed_desc AND n.statisticcat_desc IS NOT DISTINCT FROM o.statisticcat_desc AND n.group_desc IS NOT DISTINCT FROM o.group_desc AND n.value IS NOT DISTINCT FROM o.value AND n.freq_desc IS NOT DISTINCT FROM o.freq_desc AND n.zip_5 IS NOT DISTINCT FROM o.zip_5 AND n.short_desc IS NOT DISTINCT FROM o.short_desc AND n.state_name IS NOT DISTINCT FROM o.state_name AND n.state_fips_code IS NOT DISTINCT FROM o.state_fips_code AND n.commodity_desc IS NOT DISTINCT FROM o.commodity_desc AND n.load_time IS NOT DISTINCT FROM o.load_time AND n.agg_level_desc IS NOT DISTINCT FROM o.agg_level_desc AND n.week_ending IS NOT DISTINCT FROM o.week_ending AND n.domaincat_desc IS NOT DISTINCT FROM o.domaincat_desc AND n.begin_code IS NOT DISTINCT FROM o.begin_code AND n.state_alpha IS NOT DISTINCT FROM o.state_alpha AND n.location_desc IS NOT DISTINCT FROM o.location_desc AND n.congr_district_code IS NOT DISTINCT FROM o.congr_district_code AND n.state_ansi IS NOT DISTINCT FROM o.state_ansi AND n.country_name IS NOT DISTINCT FROM o.country_name AND n.asd_code IS NOT DISTINCT FROM o.asd_code AND n.domain_desc IS NOT DISTINCT FROM o.domain_desc AND n.end_code IS NOT DISTINCT FROM o.end_code AND n.prodn_practice_desc IS NOT DISTINCT FROM o.prodn_practice_desc AND n.reference_period_desc IS NOT DISTINCT FROM o.reference_period_desc AND n.asd_desc IS NOT DISTINCT FROM o.asd_desc AND n.watershed_code IS NOT DISTINCT FROM o.watershed_code AND n.cv_percentage IS NOT DISTINCT FROM o.cv_percentage AND n.county_code IS NOT DISTINCT FROM o.county_code AND n.region_desc IS NOT DISTINCT FROM o.region_desc AND n.util_practice_desc IS NOT DISTINCT FROM o.util_practice_desc AND n.county_ansi IS NOT DISTINCT FROM o.county_ansi AND n.year IS NOT DISTINCT FROM o.year AND n.unit_desc IS NOT DISTINCT FROM o.unit_desc AND n.class_desc IS NOT DISTINCT FROM o.class_desc AND n.sector_desc IS NOT DISTINCT FROM o.sector_desc AND n.source_desc IS NOT DISTINCT FROM o.source_desc AND n.country_code IS NOT DISTINCT FROM o.country_code THEN 'unchanged' ELSE 'changed' END AS change
FROM n FULL OUTER JOIN landing_observations o ON n.id = o.id
