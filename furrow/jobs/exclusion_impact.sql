-- Staged rows and names each excluded key removes.
SELECT e.commodity_key, e.list_entries, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_names, 0) AS n_names
FROM (SELECT commodity_key, CAST(count(*) AS INTEGER) AS list_entries FROM commodity_exclusions GROUP BY commodity_key) e
LEFT JOIN (SELECT commodity_key, count(*) AS n_rows, count(DISTINCT commodity_desc) AS n_names
           FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) GROUP BY commodity_key) s
ON s.commodity_key = e.commodity_key
