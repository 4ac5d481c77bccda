-- Changes further from the series' median change than 5 times the median distance from it.
WITH known AS (SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, value FROM landing_observations WHERE isfinite(value) AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY load_time DESC NULLS LAST, id DESC) = 1),
change AS (SELECT *, lag(year) OVER w AS prior_year, lag(value) OVER w AS prior_value, value::DOUBLE - (lag(value) OVER w)::DOUBLE AS change FROM known WINDOW w AS (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc ORDER BY year)),
usual AS (SELECT *, median(change) OVER s AS median_change, count(*) OVER s AS n FROM change WHERE prior_year IS NOT NULL WINDOW s AS (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc)),
spread AS (SELECT *, median(abs(change - median_change)) OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc) AS spread FROM usual)
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, value, prior_year, prior_value, change, median_change, spread FROM spread WHERE n >= 3 AND abs(change - median_change) > 5 * spread
