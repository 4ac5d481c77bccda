-- Known years, and up to 10 missing ones between them on a straight line.
WITH known AS (SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, value FROM landing_observations WHERE isfinite(value) AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY load_time DESC NULLS LAST, id DESC) = 1),
pair AS (SELECT *, lead(year) OVER w AS next_year, lead(value) OVER w AS next_value FROM known WINDOW w AS (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc ORDER BY year))
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, value::DOUBLE AS value, false AS filled FROM known
UNION ALL
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, (year + step)::INT, value::DOUBLE + (next_value::DOUBLE - value::DOUBLE) * step / (next_year - year), true
FROM (SELECT *, unnest(range(1, next_year - year)) AS step FROM pair WHERE next_year - year BETWEEN 2 AND 11)
