-- Record and placeholder counts per commodity key.
SELECT commodity_key, count(*) FILTER (WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)) AS n_rows, count(*) FILTER (WHERE coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) AS n_placeholders FROM staged_observations GROUP BY commodity_key
