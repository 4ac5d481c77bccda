-- Typed landing rows of every usable staged record.
SELECT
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
FROM staged_observations
WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) AND commodity_key IS NOT NULL AND commodity_key NOT IN (SELECT commodity_key FROM commodity_exclusions) AND value_text IS NOT NULL AND NOT contains(value_text, '(') AND cv_percent_text IS NOT NULL AND NOT contains(cv_percent_text, '(')
