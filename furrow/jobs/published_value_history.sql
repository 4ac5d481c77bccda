-- Periods in which a series-year kept its value, from one load to the next.
WITH load AS (SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, load_time, value FROM landing_observations WHERE load_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, load_time ORDER BY id DESC) = 1),
step AS (SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS opens FROM load WINDOW w AS (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY load_time)),
period AS (SELECT *, sum(opens::INT) OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY load_time) AS no FROM step)
SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, any_value(value) AS value, min(load_time) AS valid_from,
  lead(min(load_time)) OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year ORDER BY no) AS valid_to, count(*) AS n_loads
FROM period GROUP BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, reference_period_desc, year, no
