-- Staged rows per commodity key and fate.
SELECT commodity_key, fate, count(*) AS n_rows FROM (SELECT commodity_key, CASE WHEN coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL THEN 'placeholder' WHEN commodity_key IS NULL OR commodity_key IN (SELECT commodity_key FROM commodity_exclusions) THEN 'excluded' WHEN state_alpha IS NULL OR state_alpha <> 'US' THEN 'not_national' WHEN TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) IS NULL OR TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) < 2015 THEN 'before_2015' WHEN value_text IS NULL THEN 'null_value' WHEN cv_percent_text IS NULL THEN 'null_cv' WHEN contains(value_text, '(') THEN 'flagged_value' WHEN contains(cv_percent_text, '(') THEN 'flagged_cv' ELSE 'kept' END AS fate FROM staged_observations) GROUP BY ALL
