-- Missing and blank values per field.
SELECT 'value_text' AS field, count(*) AS n_rows, count(*) FILTER (WHERE value_text IS NULL) AS n_null, count(*) FILTER (WHERE value_text IS NOT NULL AND trim(value_text, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'cv_percent_text' AS field, count(*) AS n_rows, count(*) FILTER (WHERE cv_percent_text IS NULL) AS n_null, count(*) FILTER (WHERE cv_percent_text IS NOT NULL AND trim(cv_percent_text, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'source_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE source_desc IS NULL) AS n_null, count(*) FILTER (WHERE source_desc IS NOT NULL AND trim(source_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'sector_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE sector_desc IS NULL) AS n_null, count(*) FILTER (WHERE sector_desc IS NOT NULL AND trim(sector_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'group_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE group_desc IS NULL) AS n_null, count(*) FILTER (WHERE group_desc IS NOT NULL AND trim(group_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'commodity_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE commodity_desc IS NULL) AS n_null, count(*) FILTER (WHERE commodity_desc IS NOT NULL AND trim(commodity_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'class_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE class_desc IS NULL) AS n_null, count(*) FILTER (WHERE class_desc IS NOT NULL AND trim(class_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'prodn_practice_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE prodn_practice_desc IS NULL) AS n_null, count(*) FILTER (WHERE prodn_practice_desc IS NOT NULL AND trim(prodn_practice_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'util_practice_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE util_practice_desc IS NULL) AS n_null, count(*) FILTER (WHERE util_practice_desc IS NOT NULL AND trim(util_practice_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'statisticcat_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE statisticcat_desc IS NULL) AS n_null, count(*) FILTER (WHERE statisticcat_desc IS NOT NULL AND trim(statisticcat_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'unit_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE unit_desc IS NULL) AS n_null, count(*) FILTER (WHERE unit_desc IS NOT NULL AND trim(unit_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'short_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE short_desc IS NULL) AS n_null, count(*) FILTER (WHERE short_desc IS NOT NULL AND trim(short_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'domain_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE domain_desc IS NULL) AS n_null, count(*) FILTER (WHERE domain_desc IS NOT NULL AND trim(domain_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'domaincat_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE domaincat_desc IS NULL) AS n_null, count(*) FILTER (WHERE domaincat_desc IS NOT NULL AND trim(domaincat_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'agg_level_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE agg_level_desc IS NULL) AS n_null, count(*) FILTER (WHERE agg_level_desc IS NOT NULL AND trim(agg_level_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'location_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE location_desc IS NULL) AS n_null, count(*) FILTER (WHERE location_desc IS NOT NULL AND trim(location_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'country_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE country_code IS NULL) AS n_null, count(*) FILTER (WHERE country_code IS NOT NULL AND trim(country_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'country_name' AS field, count(*) AS n_rows, count(*) FILTER (WHERE country_name IS NULL) AS n_null, count(*) FILTER (WHERE country_name IS NOT NULL AND trim(country_name, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'state_alpha' AS field, count(*) AS n_rows, count(*) FILTER (WHERE state_alpha IS NULL) AS n_null, count(*) FILTER (WHERE state_alpha IS NOT NULL AND trim(state_alpha, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'state_ansi' AS field, count(*) AS n_rows, count(*) FILTER (WHERE state_ansi IS NULL) AS n_null, count(*) FILTER (WHERE state_ansi IS NOT NULL AND trim(state_ansi, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'state_fips_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE state_fips_code IS NULL) AS n_null, count(*) FILTER (WHERE state_fips_code IS NOT NULL AND trim(state_fips_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'state_name' AS field, count(*) AS n_rows, count(*) FILTER (WHERE state_name IS NULL) AS n_null, count(*) FILTER (WHERE state_name IS NOT NULL AND trim(state_name, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'asd_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE asd_code IS NULL) AS n_null, count(*) FILTER (WHERE asd_code IS NOT NULL AND trim(asd_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'asd_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE asd_desc IS NULL) AS n_null, count(*) FILTER (WHERE asd_desc IS NOT NULL AND trim(asd_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'county_ansi' AS field, count(*) AS n_rows, count(*) FILTER (WHERE county_ansi IS NULL) AS n_null, count(*) FILTER (WHERE county_ansi IS NOT NULL AND trim(county_ansi, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'county_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE county_code IS NULL) AS n_null, count(*) FILTER (WHERE county_code IS NOT NULL AND trim(county_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'county_name' AS field, count(*) AS n_rows, count(*) FILTER (WHERE county_name IS NULL) AS n_null, count(*) FILTER (WHERE county_name IS NOT NULL AND trim(county_name, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'congr_district_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE congr_district_code IS NULL) AS n_null, count(*) FILTER (WHERE congr_district_code IS NOT NULL AND trim(congr_district_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'region_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE region_desc IS NULL) AS n_null, count(*) FILTER (WHERE region_desc IS NOT NULL AND trim(region_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'watershed_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE watershed_code IS NULL) AS n_null, count(*) FILTER (WHERE watershed_code IS NOT NULL AND trim(watershed_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'watershed_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE watershed_desc IS NULL) AS n_null, count(*) FILTER (WHERE watershed_desc IS NOT NULL AND trim(watershed_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'zip_5' AS field, count(*) AS n_rows, count(*) FILTER (WHERE zip_5 IS NULL) AS n_null, count(*) FILTER (WHERE zip_5 IS NOT NULL AND trim(zip_5, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'year' AS field, count(*) AS n_rows, count(*) FILTER (WHERE year IS NULL) AS n_null, count(*) FILTER (WHERE year IS NOT NULL AND trim(year, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'freq_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE freq_desc IS NULL) AS n_null, count(*) FILTER (WHERE freq_desc IS NOT NULL AND trim(freq_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'begin_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE begin_code IS NULL) AS n_null, count(*) FILTER (WHERE begin_code IS NOT NULL AND trim(begin_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'end_code' AS field, count(*) AS n_rows, count(*) FILTER (WHERE end_code IS NULL) AS n_null, count(*) FILTER (WHERE end_code IS NOT NULL AND trim(end_code, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'reference_period_desc' AS field, count(*) AS n_rows, count(*) FILTER (WHERE reference_period_desc IS NULL) AS n_null, count(*) FILTER (WHERE reference_period_desc IS NOT NULL AND trim(reference_period_desc, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'week_ending' AS field, count(*) AS n_rows, count(*) FILTER (WHERE week_ending IS NULL) AS n_null, count(*) FILTER (WHERE week_ending IS NOT NULL AND trim(week_ending, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
UNION ALL
SELECT 'load_time' AS field, count(*) AS n_rows, count(*) FILTER (WHERE load_time IS NULL) AS n_null, count(*) FILTER (WHERE load_time IS NOT NULL AND trim(load_time, ' ') = '') AS n_blank FROM staged_observations WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL)
