-- National rows, values and statistics per commodity and year.
SELECT commodity_desc, year, count(*) AS n_rows, count(value) AS n_with_value, count(DISTINCT short_desc) AS n_series
FROM (SELECT commodity_desc, short_desc, TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS year, CASE WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?inf(inity)?') THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FLOAT) END AS value
      FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) AND commodity_key IS NOT NULL AND commodity_key NOT IN (SELECT commodity_key FROM commodity_exclusions) AND value_text IS NOT NULL AND NOT contains(value_text, '(') AND cv_percent_text IS NOT NULL AND NOT contains(cv_percent_text, '(') AND state_alpha = 'US' AND TRY_CAST(NULLIF(regexp_extract(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) >= 2015)
GROUP BY ALL
