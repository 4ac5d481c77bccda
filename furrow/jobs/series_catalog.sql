-- Published series with years, rows and values.
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       count(*) AS n_rows, count(value) AS n_with_value
FROM landing_observations GROUP BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc
